import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from cadenza.operators import recommend, similarity
from cadenza.schema import TRACK_INFO, Z_FEATURES


def tracks_from(spark, vectors, names=None):
    rows = []
    for i, v in enumerate(vectors):
        z = list(map(float, v)) + [0.0] * (len(Z_FEATURES) - len(v))
        rows.append((f"t{i}", (names or [f"song {i}" for _ in vectors])[i], "artist", "pop", 50.0, i, *z))
    schema = "track_id string, track_name string, track_artist string, playlist_genre string, track_popularity double, row_no long, " + ", ".join(
        f"{c} double" for c in Z_FEATURES
    )
    return spark.createDataFrame(rows, schema)


def seeds_for(spark, pairs):
    return spark.createDataFrame(pairs, "query_id long, track_id string")


def reqs(spark, rows):
    return spark.createDataFrame(rows, "query_id long, n int")


def test_seed_never_returned_and_twin_ranks_first(spark):
    tracks = tracks_from(spark, [[1, 2, 3], [1, 2, 3], [3, 2, 1], [-1, 0, 0]])
    vectors = recommend.scoring_vectors(tracks)
    got = recommend.similar_tracks(reqs(spark, [(1, 10)]), seeds_for(spark, [(1, "t0")]), vectors).orderBy("rank").collect()
    assert [r.track_id for r in got] == ["t1", "t2", "t3"]
    assert got[0].similarity_score == 1.0 and all(r.track_id != "t0" for r in got)


def test_list_length_rules(spark):
    tracks = tracks_from(spark, [[1, 0], [0, 1], [1, 1]])
    vectors = recommend.scoring_vectors(tracks)
    rq = reqs(spark, [(1, None), (2, 0), (3, 1), (4, -2)])
    sd = seeds_for(spark, [(1, "t0"), (2, "t0"), (3, "t0"), (4, "t0")])
    got = recommend.similar_tracks(rq, sd, vectors).groupBy("query_id").count().collect()
    assert sorted((r.query_id, r["count"]) for r in got) == [(1, 2), (3, 1)]


def test_zero_profile_scores_zero_in_row_order(spark):
    tracks = tracks_from(spark, [[1, 2], [-1, -2], [3, 1], [0, 5]])
    vectors = recommend.scoring_vectors(tracks)
    resolved = spark.createDataFrame([(9, 1, "t0", 0), (9, 2, "t1", 1)], "user_id long, pos int, track_id string, row_no long")
    profiles = recommend.user_profiles(resolved, tracks)
    got = recommend.profile_recommendations(profiles, resolved, vectors, 10).orderBy("rank").collect()
    assert [(r.track_id, r.similarity_score) for r in got] == [("t2", 0.0), ("t3", 0.0)]


def test_one_like_profile_equals_similar_tracks(spark):
    rng = np.random.default_rng(1)
    tracks = tracks_from(spark, rng.normal(size=(40, 10)).tolist())
    vectors = recommend.scoring_vectors(tracks)
    resolved = spark.createDataFrame([(1, 1, "t5", 5)], "user_id long, pos int, track_id string, row_no long")
    prof = recommend.profile_recommendations(recommend.user_profiles(resolved, tracks), resolved, vectors, 10)
    sim = recommend.similar_tracks(reqs(spark, [(1, 10)]), seeds_for(spark, [(1, "t5")]), vectors)
    assert sorted(tuple(r)[1:] for r in prof.collect()) == sorted(tuple(r)[1:] for r in sim.collect())


def brute_neighbors(mat, k):
    unit = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    s = unit @ unit.T
    out = {}
    for i in range(len(mat)):
        order = sorted((j for j in range(len(mat)) if j != i), key=lambda j: (-round(s[i, j], 9), j))
        out[i] = [(j, round(s[i, j], 4)) for j in order[:k]]
    return out


def test_item_neighbors_match_brute_force_and_similar_tracks(spark, monkeypatch):
    from cadenza.operators import similarity

    monkeypatch.setattr(similarity, "BLOCK_ROWS", 12)
    monkeypatch.setattr(similarity, "SCORES_AT_ONCE", 60)
    rng = np.random.default_rng(2)
    mat = rng.normal(size=(120, 10))
    mat[7] = mat[3]
    tracks = tracks_from(spark, mat.tolist())
    vectors = recommend.scoring_vectors(tracks)
    got = recommend.item_neighbors(vectors, 5).collect()
    table = {}
    for r in got:
        table.setdefault(int(r.track_id[1:]), []).append((r.rank, int(r.neighbor_id[1:]), r.similarity_score))
    want = brute_neighbors(mat, 5)
    for i, lst in table.items():
        assert [(j, s) for _, j, s in sorted(lst)] == [(j, pytest.approx(s, abs=1e-4)) for j, s in want[i]]
    # every track of every one of the 10 blocks has its full list
    assert len(table) == 120 and all(len(v) == 5 for v in table.values())
    sim = recommend.similar_tracks(reqs(spark, [(1, 5)]), seeds_for(spark, [(1, "t3")]), vectors).orderBy("rank").collect()
    assert [int(r.track_id[1:]) for r in sim] == [j for j, _ in want[3]]


def test_approx_neighbors_recall(spark):
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 10)) * 3
    mat = np.vstack([c + rng.normal(size=(60, 10)) for c in centres])
    tracks = tracks_from(spark, mat.tolist())
    vectors = recommend.scoring_vectors(tracks)
    approx = recommend.approx_item_neighbors(vectors, 10, rows_per_cell=40, probes=4).collect()
    want = brute_neighbors(mat, 10)
    got = {}
    for r in approx:
        got.setdefault(int(r.track_id[1:]), set()).add(int(r.neighbor_id[1:]))
    assert all(len(v) == 10 for v in got.values()) and len(got) == len(mat)
    recall = np.mean([len(got[i] & {j for j, _ in want[i]}) / 10 for i in want])
    assert recall >= 0.9
    unit = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    for r in approx[:200]:
        i, j = int(r.track_id[1:]), int(r.neighbor_id[1:])
        assert math.isclose(r.similarity_score, round(float(unit[i] @ unit[j]), 4), abs_tol=1e-4)


def test_profile_lists_leave_out_own_tracks_and_stay_full(spark):
    rng = np.random.default_rng(6)
    mat = rng.normal(size=(60, 10))
    tracks = tracks_from(spark, mat.tolist())
    vectors = recommend.scoring_vectors(tracks)
    liked = {1: [1, 2, 1], 2: [9], 3: list(range(45))}
    resolved = spark.createDataFrame(
        [(u, p, f"t{t}", t) for u, ts in liked.items() for p, t in enumerate(ts, 1)], "user_id long, pos int, track_id string, row_no long"
    )
    got = recommend.profile_recommendations(recommend.user_profiles(resolved, tracks), resolved, vectors, 10).orderBy("rank").collect()
    unit = mat / np.linalg.norm(mat, axis=1, keepdims=True)
    for user, ts in liked.items():
        score = unit @ mat[ts].mean(0)
        best = sorted(set(range(60)) - set(ts), key=lambda j: -score[j])[:10]
        assert [r.track_id for r in got if r.user_id == user] == [f"t{j}" for j in best]


def test_requests_for_one_seed_get_their_own_lengths(spark):
    rng = np.random.default_rng(8)
    vectors = recommend.scoring_vectors(tracks_from(spark, rng.normal(size=(50, 10)).tolist()))
    asked = reqs(spark, [(1, 3), (2, 1000), (3, 1)])
    got = recommend.similar_tracks(asked, seeds_for(spark, [(1, "t4"), (2, "t4"), (3, "t8")]), vectors).orderBy("rank").collect()
    lists = {q: [r.track_id for r in got if r.query_id == q] for q in (1, 2, 3)}
    assert [len(lists[q]) for q in (1, 2, 3)] == [3, 49, 1]
    assert lists[1] == lists[2][:3]


def test_best_of_many_candidates_equal_a_full_sort():
    rng = np.random.default_rng(3)
    u = rng.normal(size=(9000, 4))
    u[2000:2600] = u[0]  # equal candidates, which row_no must decide between
    u /= np.linalg.norm(u, axis=1)[:, None]
    row_no, want = rng.permutation(len(u)), rng.integers(1, 40, size=50)
    row, column, score = similarity._nearest(u[:50], u, row_no, want)
    for i in range(50):
        scores = u @ u[i]
        best = np.lexsort((row_no, -np.round(scores, 9)))[: want[i]]
        assert column[row == i].tolist() == best.tolist() and np.allclose(score[row == i], scores[best])
