import math

import pytest
from pyspark.sql import functions as F

from cadenza.operators import cleaning, profiling, scaling
from cadenza.plans.catalog import build_catalog
from cadenza.sources.tables import ingest_export
from tests.helpers import export_rows


def catalog(spark, rows):
    return cleaning.clean_catalog(ingest_export(export_rows(spark, rows)))


def test_first_line_fixes_genre(spark):
    df = catalog(spark, [{"track_id": "a", "playlist_genre": "pop"}, {"track_id": "a", "playlist_genre": "rock"}])
    assert [(r.track_id, r.playlist_genre) for r in df.collect()] == [("a", "pop")]


def test_incomplete_line_is_dropped_before_dedup(spark):
    df = catalog(spark, [{"track_id": "a", "track_name": None}, {"track_id": "a", "track_name": "kept", "playlist_genre": "rock"}])
    assert [(r.track_name, r.playlist_genre) for r in df.collect()] == [("kept", "rock")]


def test_median_counts_repeated_tracks(spark):
    rows = [{"track_id": "a", "tempo": 1.0}] * 3 + [{"track_id": "b", "tempo": 9.0}, {"track_id": "c", "tempo": None}]
    df = catalog(spark, rows)
    assert {r.track_id: r.tempo for r in df.collect()}["c"] == 1.0


def test_even_count_median_is_mean_of_middle(spark):
    rows = [{"track_id": str(i), "tempo": v} for i, v in enumerate([1.0, 2.0, 3.0, 10.0, None])]
    df = catalog(spark, rows)
    assert {r.track_id: r.tempo for r in df.collect()}["4"] == 2.5


def test_clip_keeps_nulls_and_nan_becomes_null(spark):
    df = catalog(
        spark,
        [
            {"track_id": "a", "energy": -0.2, "key": float("nan")},
            {"track_id": "b", "energy": 1.3},
            {"track_id": "c", "energy": float("nan"), "track_popularity": None},
        ],
    )
    got = {r.track_id: r for r in df.collect()}
    assert got["a"].energy == 0.0 and got["b"].energy == 1.0
    # NaN counts as missing, so c is filled with the median of -0.2 and 1.3, then clipped.
    assert math.isclose(got["c"].energy, 0.55)
    assert got["a"].key is None and got["c"].track_popularity is None


def test_row_no_follows_line_order(spark):
    df = catalog(spark, [{"track_id": t} for t in ["x", "y", "x", "z"]])
    assert [(r.row_no, r.track_id) for r in df.orderBy("row_no").collect()] == [(0, "x"), (1, "y"), (2, "z")]


def test_duplicate_lines_count_once(spark):
    raw = export_rows(spark, [{"track_id": "a", "tempo": 1.0}, {"track_id": "b", "tempo": 5.0}, {"track_id": "c", "tempo": None}])
    doubled = raw.unionByName(raw.where(F.col("track_id") == "a"))
    lines = ingest_export(doubled)
    report = {r.item: r.value for r in cleaning.cleaning_report(lines, cleaning.median_fill_values(lines)).collect()}
    assert report["rows_in"] == 3 and report["median_tempo"] == 3.0 and report["filled_tempo"] == 1


def test_scaling_uses_population_deviation(spark):
    rows = [{"track_id": str(i), "tempo": v, "energy": 0.1} for i, v in enumerate([1.0, 2.0, 3.0])]
    clean = catalog(spark, rows)
    scaled = scaling.apply_scaler(clean, scaling.fit_scaler(clean)).orderBy("row_no").collect()
    assert [round(r.z_tempo, 4) for r in scaled] == [-1.2247, 0.0, 1.2247]
    assert [r.z_energy for r in scaled] == [0.0, 0.0, 0.0]


def test_missing_feature_column_is_rejected(spark):
    with pytest.raises(ValueError):
        scaling.select_features(spark.createDataFrame([(1,)], "track_id int"), ["tempo"])


def test_catalog_tables_are_built_when_asked_for(spark):
    catalog = build_catalog(export_rows(spark, [{}, {"track_id": "t0"}]))
    assert catalog.lines.count() == 2 and set(vars(catalog)) == {"lines"}
    assert catalog.tracks.count() == 1 and "grams" not in vars(catalog)
    catalog.lines.unpersist()


def test_distinct_counts_take_lines_delivered_twice_once(spark):
    rows = [{"line_no": 1}, {"line_no": 2, "track_id": "t0"}, {"line_no": 3, "playlist_genre": None}, {"line_no": 4, "playlist_genre": None}]
    lines = export_rows(spark, rows)
    found = {r.playlist_genre: (r.lines, r.n_tracks, r.n_playlists) for r in profiling.approx_distinct_counts(lines.union(lines)).collect()}
    assert found == {"pop": (2, 1, 1), None: (2, 2, 1)}
