"""Principal components of the scaled features.

The 10 x 10 covariance matrix is one aggregation pass (sums of products);
only that matrix reaches the Spark driver, where it is diagonalised. Projection is
an unrolled dot product per row.
"""

from __future__ import annotations

from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.numeric import dot
from cadenza.schema import Z_FEATURES


def covariance(df: DataFrame, columns: list[str] = Z_FEATURES) -> np.ndarray:
    """Population covariance matrix of the columns."""
    pairs = list(combinations_with_replacement(range(len(columns)), 2))
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.sum(c).alias(f"s{i}") for i, c in enumerate(columns)],
        *[F.sum(F.col(columns[i]) * F.col(columns[j])).alias(f"p{i}_{j}") for i, j in pairs],
    ).first()
    n = row["n"] or 0
    d = len(columns)
    cov = np.zeros((d, d))
    if n == 0:
        return cov
    mean = np.array([row[f"s{i}"] for i in range(d)]) / n
    for i, j in pairs:
        cov[i, j] = cov[j, i] = row[f"p{i}_{j}"] / n - mean[i] * mean[j]
    return cov


def components(cov: np.ndarray, k: int = 2) -> tuple[np.ndarray, np.ndarray]:
    """The top-k eigenvectors (rows), each signed so that its largest-magnitude
    loading is positive, and all eigenvalues in descending order."""
    values, vectors = np.linalg.eigh(cov)
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    top = vectors[:, :k].T.copy()
    for r in top:
        if r[np.argmax(np.abs(r))] < 0:
            r *= -1
    return top, values


def project(df: DataFrame, comps: np.ndarray, key: str = "track_id", columns: list[str] = Z_FEATURES) -> DataFrame:
    """(key, pc1, pc2, ...) projections of each row."""
    cols = [F.col(c) for c in columns]
    return df.select(key, *[dot(cols, [F.lit(float(w)) for w in comp]).alias(f"pc{i + 1}") for i, comp in enumerate(comps)])


def explained_variance(spark, values: np.ndarray, k: int = 2) -> DataFrame:
    """(component, explained_variance_ratio) for the first k components."""
    total = float(values.clip(min=0).sum())
    rows = [(i + 1, float(max(values[i], 0.0) / total) if total > 0 else 0.0) for i in range(k)]
    return spark.createDataFrame(rows, "component int, explained_variance_ratio double")
