"""Physical plans: pruning reaches the scan, lists are cut inside each
block, and no row-at-a-time Python runs in the scoring path."""

import os

from pyspark.sql import functions as F

from cadenza.operators import cleaning, profiling, recommend
from cadenza.plans.catalog import build_catalog, catalog_for
from cadenza.sources.tables import ingest_export, read_export, read_seed_requests, table_path


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scan_reads_only_needed_columns(spark, sf_dir):
    # The raw read is never cached itself, so its scan shows in the plan even
    # when the ingested lines of this folder are cached by earlier jobs.
    lines = read_export(spark, table_path(sf_dir, "playlist_tracks"))
    plan = plan_of(profiling.genre_counts(lines))
    schema = plan[plan.index("ReadSchema") :].split("\n")[0]
    assert "playlist_genre" in schema and "track_name" not in schema and "tempo" not in schema


def test_catalog_numbering_has_no_global_window(spark, sf_dir):
    lines = ingest_export(read_export(spark, table_path(sf_dir, "playlist_tracks")))
    plan = cleaning.clean_catalog(lines)._jdf.queryExecution().optimizedPlan().toString()
    windows = [line for line in plan.split("\n") if "Window [" in line]
    assert windows and all("_bucket" in line for line in windows)


def test_profiles_shuffle_only_their_own_columns(spark, sf_dir):
    lines = build_catalog(read_export(spark, table_path(sf_dir, "playlist_tracks"))).lines
    plan = plan_of(profiling.approx_distinct_counts(lines))
    assert "playlist_genre" in plan and "tempo" not in plan and "track_album_name" not in plan


def test_tracks_are_not_joined_to_all_cells(spark, sf_dir):
    plan = plan_of(recommend.approx_item_neighbors(catalog_for(spark, sf_dir).vectors.limit(3000)))
    assert "NestedLoopJoin" not in plan and "CartesianProduct" not in plan
