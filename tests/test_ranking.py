import random
import statistics

from cadenza.operators import ordinal, popularity, ranking


def test_one_far_key_leaves_buckets_even(spark):
    keys = [*range(999), 10**15]
    df = spark.createDataFrame([(k,) for k in keys], "k long")
    sizes = [r["count"] for r in ordinal.even_buckets(df, "k").groupBy("_bucket").count().collect()]
    assert len(sizes) >= 4 and max(sizes) <= 2 * len(keys) / len(sizes) + 1
    numbered = ordinal.dense_ordinal(df, "k").orderBy("k").collect()
    assert [r.row_no for r in numbered] == list(range(1000))


def test_numbering_of_no_rows_and_one_row(spark):
    df = spark.createDataFrame([(7,)], "k long")
    assert [tuple(r) for r in ordinal.dense_ordinal(df, "k").collect()] == [(7, 0)]
    assert ordinal.dense_ordinal(df.limit(0), "k").collect() == []


def test_lists_of_very_different_lengths(spark):
    rng = random.Random(5)
    genres = ["pop", "rock", "rap"]
    tracks = [(i, f"t{i}", f"n{i}", "a", rng.choice(genres), rng.choice([None, 0.0, 0.0, 50.0, 99.0])) for i in range(400)]
    catalog = spark.createDataFrame(tracks, "row_no long, track_id string, track_name string, track_artist string, playlist_genre string, track_popularity double")
    asked = [(1, None, 3), (2, None, 100_000), (3, None, 0), (4, None, None), (5, "pop", 1), (6, "pop", 100_000), (7, "none", 5)]
    requests = spark.createDataFrame(asked, "query_id long, genre string, n int")
    order = sorted(tracks, key=lambda t: (t[5] is None, -(t[5] or 0), t[0]))
    left_out = [(1, order[0][1]), (1, order[0][1]), (1, order[2][1]), (2, order[5][1]), (1, "unknown")]
    exclusions = spark.createDataFrame(left_out, "query_id long, track_id string")
    got = {}
    for lists in (popularity.popular_top_n(catalog, requests, exclusions, 10), popularity.genre_top_n(catalog, requests, exclusions, 10)):
        assert "NestedLoop" not in lists._jdf.queryExecution().toString()
        for r in lists.orderBy("query_id", "rank").collect():
            got.setdefault(r.query_id, []).append((r.rank, r.track_id))
    for query, genre, n in asked:
        own = [t[1] for t in order if genre in (None, t[4]) and (query, t[1]) not in left_out]
        assert got.get(query, []) == list(enumerate(own[: 10 if n is None else n], 1))


def test_group_quantiles(spark):
    rng = random.Random(6)
    rows = [(g, rng.choice([0.5, rng.random()])) for g in "aab" for _ in range(301)] + [("one", 0.25), ("none", None), ("a", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.low, r.mid) for r in ranking.group_quantiles(df, "g", "v", {"low": 0.25, "mid": 0.5}).collect()}
    assert got["one"] == (0.25, 0.25) and got["none"] == (None, None) and len(got) == 4
    for g in "ab":
        values = [v for h, v in rows if h == g and v is not None]
        want = statistics.quantiles(values, n=4, method="inclusive")
        assert abs(got[g][0] - want[0]) < 1e-12 and abs(got[g][1] - want[1]) < 1e-12
