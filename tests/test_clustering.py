import numpy as np
import pytest

from cadenza.operators import pca
from cadenza.schema import Z_FEATURES


def points_frame(spark, mat):
    rows = [(f"t{i}", *map(float, v)) for i, v in enumerate(mat)]
    return spark.createDataFrame(rows, "track_id string, " + ", ".join(f"{c} double" for c in Z_FEATURES))


def numpy_kmeans(x, k, rng):
    """Reference k-means++ with Lloyd iterations, for comparison."""
    c = [x[rng.integers(len(x))]]
    for _ in range(1, k):
        d = ((x[:, None, :] - np.array(c)[None]) ** 2).sum(-1).min(1)
        c.append(x[rng.choice(len(x), p=d / d.sum())])
    c = np.array(c)
    for _ in range(300):
        lab = ((x[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
        new = np.array([x[lab == j].mean(0) if (lab == j).any() else c[j] for j in range(k)])
        if np.allclose(new, c):
            break
        c = new
    return ((x - c[lab]) ** 2).sum()


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(4, 10)) * 6
    x = np.vstack([c + rng.normal(size=(50, 10)) for c in centres])
    return x, points_frame(spark, x)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(200, 10)) @ rng.normal(size=(10, 10))
    x -= x.mean(0)
    df = points_frame(spark, x)
    comps, values = pca.components(pca.covariance(df))
    ev, evec = np.linalg.eigh(np.cov(x.T, bias=True))
    top = evec[:, ::-1][:, :2].T
    for ours, ref in zip(comps, top):
        ref = ref if ref[np.argmax(np.abs(ref))] > 0 else -ref
        assert np.allclose(ours, ref, atol=1e-8)
    proj = pca.project(df, comps).toPandas().set_index("track_id").loc[[f"t{i}" for i in range(len(x))]]
    assert np.allclose(proj[["pc1", "pc2"]].to_numpy(), x @ comps.T)
    ratios = [r.explained_variance_ratio for r in pca.explained_variance(spark, values).collect()]
    assert ratios[0] >= ratios[1] and sum(ratios) <= 1.0
