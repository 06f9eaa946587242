"""The whole batch in one run, with all results published together.

Every result is written under a folder of its own run. The manifest, which lists the
results, is published last and takes the place of the one before. Readers find tables
through the manifest, so they see the results of one run and never a mix of two, and a run
that ended early is never seen.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from cadenza.plans import jobs
from cadenza.plans.catalog import source_state
from cadenza.session import results_dir
from cadenza.sources.published import publish

RESULTS = [
    "ingest_playlist_export", "table_shape", "head_preview", "null_profile", "duplicate_counts", "numeric_summary",
    "genre_counts", "clean_catalog", "cleaning_report", "range_audit", "catalog_summary", "popularity_histogram",
    "tempo_histogram", "correlation_matrix", "top_correlations", "density_by_genre", "grid_mean_popularity", "box_stats",
    "genre_median_order", "feature_stats", "build_scaled_catalog", "scaler_state", "label_encode_genre",
    "label_dictionary", "popular_top_n", "genre_top_n", "item_neighbors", "similar_tracks", "explain_top_match",
    "knn_similar_tracks", "user_profile", "taste_profile_recommendations", "kmeans_elbow", "cluster_catalog",
    "cluster_sizes", "cluster_profiles", "pca_project", "pca_variance", "cluster_recommendations", "seed_list_metrics",
    "holdout_evaluation", "seed_coverage", "niche_audit", "same_artist_bias", "top_seed_per_genre", "model_comparison",
    "score_labels", "rec_genre_share", "comparison_long", "profile_long", "recommendation_export",
]


def write_all(spark: SparkSession, data_dir: str, folder: str, names: list[str] = RESULTS) -> DataFrame:
    """Run the named jobs, write their results under `folder` and publish the manifest
    there. Returns the manifest: result, rows and path.

    Fails, and publishes nothing, if the tables change while it runs, as the results would
    then not belong together.
    """
    folder = folder.rstrip("/")
    before = source_state(spark, data_dir)
    run = f"{folder}/runs/{uuid.uuid4().hex}"
    written = []
    for name in names:
        path = f"{run}/{name}"
        getattr(jobs, name)(spark, data_dir).write.parquet(path)
        written.append((name, spark.read.parquet(path).count(), path))
    if source_state(spark, data_dir) != before:
        raise RuntimeError(f"tables in {data_dir} changed during the run")
    manifest = spark.createDataFrame(written, "result string, rows long, path string").coalesce(1)
    publish(spark, f"{folder}/manifest", manifest.write.parquet)
    return spark.read.parquet(f"{folder}/manifest")


def read_result(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """A result of the last complete run that was written under `folder`."""
    row = spark.read.parquet(f"{folder.rstrip('/')}/manifest").where(f"result = '{name}'").first()
    if row is None:
        raise ValueError(f"the last run has no result {name}")
    return spark.read.parquet(row.path)


def full_catalog_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batch result on a data folder, saved for later sessions; one row per result
    with the number of its rows."""
    return write_all(spark, data_dir, f"{results_dir(spark, data_dir)}/full_catalog_run").select("result", "rows")
