import pytest

from cadenza.operators import metrics, reports


def lists(spark, rows):
    return spark.createDataFrame(rows, "query_id long, rank int, track_id string, track_name string, track_artist string, playlist_genre string, track_popularity double, similarity_score double")


def test_empty_list_metrics(spark):
    requests = spark.createDataFrame([(1,), (2,)], "query_id long")
    ls = lists(spark, [(1, 1, "a", "x", "A", "pop", 1.0, 0.9), (1, 2, "b", "y", "A", "rock", 1.0, 0.8)])
    genres = spark.createDataFrame([(1, "pop"), (2, "unknown")], "query_id long, seed_genre string")
    got = {r.query_id: r for r in metrics.seed_list_metrics(requests, ls, genres).collect()}
    assert got[2].n_results == 0 and got[2].genre_consistency is None and got[2].artist_diversity == 0.0 and got[2].mean_score is None
    assert got[1].genre_consistency == 0.5 and got[1].unique_artists == 1 and got[1].artist_diversity == 0.5


def test_score_stats_round_halves_to_even(spark):
    ls = lists(spark, [(1, 1, "a", "x", "A", "pop", 1.0, 0.9022), (1, 2, "b", "y", "B", "pop", 1.0, 0.9023)])
    r = metrics.score_stats(ls).collect()[0]
    assert (r.mean_score, r.median_score, r.min_score, r.max_score) == (0.9022, 0.9022, 0.9022, 0.9023)
    single = metrics.score_stats(ls.where("rank = 1")).collect()[0]
    assert single.std_score is None


def test_labels_cut_at_22_code_points(spark):
    ls = lists(spark, [(1, 1, "a", "x" * 22, "A", "pop", 1.0, 0.7), (1, 2, "b", "é" * 23, "B", "pop", 1.0, 0.6999)])
    got = {r.rank: r for r in metrics.score_labels(ls).collect()}
    assert got[1].label == "x" * 22 and got[1].strong is True
    assert got[2].label == "é" * 22 + "…" and got[2].strong is False


def test_histogram_max_in_last_bin_and_constant_widened(spark):
    df = spark.createDataFrame([(0.0,), (5.0,), (10.0,)], "v double")
    rows = reports.histogram(df, "v", 4).orderBy("bin").collect()
    assert [r.n for r in rows] == [1, 0, 1, 1] and rows[-1].hi == 10.0
    const = reports.histogram(spark.createDataFrame([(3.0,), (3.0,)], "v double"), "v", 2).orderBy("bin").collect()
    assert [(r.lo, r.hi, r.n) for r in const] == [(2.5, 3.0, 0), (3.0, 3.5, 2)]


def test_correlation_with_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0, 5.0), (2.0, 4.0, 5.0), (3.0, 7.0, 5.0)], "danceability double, energy double, loudness double")
    got = {(r.a, r.b): r.r for r in reports.correlation_matrix(df, ["danceability", "energy", "loudness"]).collect()}
    assert got[("danceability", "loudness")] is None and got[("loudness", "loudness")] is None
    assert got[("danceability", "danceability")] == 1.0
    assert got[("danceability", "energy")] == pytest.approx(got[("energy", "danceability")])
