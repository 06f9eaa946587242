"""Evaluations of the recommenders: model comparison, edge-case audits and
explanations of top matches. Seeds are request tables, so every audit runs
the same recommenders as the request jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.numeric import exact_ratio, score_units
from cadenza.operators import metrics
from cadenza.schema import FEATURES, TRACK_INFO, z

EXPLAINED = ["danceability", "energy", "valence", "acousticness", "tempo"]


def explain_top_match(lists: DataFrame, seeds: DataFrame, catalog: DataFrame, features: list[str] = EXPLAINED) -> DataFrame:
    """Seed value, rank-1 value and their absolute difference per feature."""
    top = lists.where(F.col("rank") == 1).select("query_id", F.col("track_id").alias("_match"))
    vals = catalog.select("track_id", *features)
    joined = (
        top.join(seeds.select("query_id", F.col("track_id").alias("_seed")), "query_id")
        .join(vals.select(F.col("track_id").alias("_seed"), *[F.col(f).alias(f"s_{f}") for f in features]), "_seed")
        .join(vals.select(F.col("track_id").alias("_match"), *[F.col(f).alias(f"m_{f}") for f in features]), "_match")
    )
    rows = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("feature"),
                    F.col(f"s_{f}").alias("seed_value"),
                    F.col(f"m_{f}").alias("match_value"),
                    F.abs(F.col(f"s_{f}") - F.col(f"m_{f}")).alias("abs_diff"),
                )
                for f in features
            ]
        )
    ).alias("_r")
    return joined.select("query_id", rows).select("query_id", "_r.*")


def profile_long(profiles: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """(user_id, feature, value, direction, strength) per profile feature."""
    rows = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), F.col(z(f)).alias("value")) for f in features])).alias("_r")
    return profiles.select("user_id", rows).select(
        "user_id",
        "_r.feature",
        "_r.value",
        F.when(F.col("_r.value") >= 0, "up").otherwise("down").alias("direction"),
        F.least(F.floor(F.abs(F.col("_r.value")) * 6), F.lit(12)).cast("int").alias("strength"),
    )


def model_metrics(model: str, lists: DataFrame, seed_genres: DataFrame, scored: bool) -> DataFrame:
    """Per (model, seed) metrics of non-empty lists, 4 places, in
    ten-thousandths so that the model means can be rounded exactly."""
    counts = metrics.list_counts(lists, seed_genres)
    with_genre = counts.join(seed_genres, "query_id", "left")
    per_seed = with_genre.select(
        "query_id",
        F.when(F.col("seed_genre") != "unknown", score_units(exact_ratio(F.col("_same"), F.col("_len"), 4))).alias("gc"),
        score_units(exact_ratio(F.col("unique_artists"), F.col("_len"), 4)).alias("ad"),
        score_units(exact_ratio(F.col("unique_genres"), F.col("_len"), 4)).alias("gd"),
    )
    if scored:
        means = metrics.score_stats(lists).select("query_id", score_units(F.col("mean_score")).alias("sim"))
        per_seed = per_seed.join(means, "query_id", "left")
    else:
        per_seed = per_seed.withColumn("sim", F.lit(None).cast("long"))
    return per_seed.withColumn("model", F.lit(model))


def compare_models(per_seed: DataFrame) -> DataFrame:
    """Mean over seeds of each metric per model (NULLs skipped), 3 places."""

    def mean3(c: str):
        # Values are ten-thousandths, so 3 places is a whole count of tens.
        return exact_ratio(F.sum(c), F.count(c) * 10, 0) / F.lit(1000.0)

    return per_seed.groupBy("model").agg(
        mean3("gc").alias("avg_genre_consistency"),
        mean3("ad").alias("avg_artist_diversity"),
        mean3("gd").alias("avg_genre_diversity"),
        mean3("sim").alias("avg_similarity"),
    )


def comparison_long(comparison: DataFrame) -> DataFrame:
    """(model, metric, value) with NULL values as 0."""
    metric_names = ["avg_genre_consistency", "avg_artist_diversity", "avg_genre_diversity"]
    rows = F.explode(F.array(*[F.struct(F.lit(m).alias("metric"), F.coalesce(F.col(m), F.lit(0.0)).alias("value")) for m in metric_names]))
    return comparison.select("model", rows.alias("_r")).select("model", "_r.metric", "_r.value")


def seed_coverage(requests: DataFrame, seeds: DataFrame, lists: DataFrame) -> DataFrame:
    """(query_id, match_kind, n_results) per request; 'none' when unresolved."""
    counts = lists.groupBy("query_id").agg(F.count(F.lit(1)).alias("_c"))
    return (
        requests.select("query_id")
        .join(seeds.select("query_id", "match_kind"), "query_id", "left")
        .join(counts, "query_id", "left")
        .select(
            "query_id",
            F.coalesce("match_kind", F.lit("none")).alias("match_kind"),
            F.coalesce("_c", F.lit(0)).cast("int").alias("n_results"),
        )
    )


def first_track(catalog: DataFrame, condition) -> DataFrame:
    """The lowest-row_no catalog track meeting a condition (one row or none)."""
    best = catalog.where(condition).agg(F.min(F.struct("row_no", *TRACK_INFO)).alias("_b"))
    return best.where(F.col("_b").isNotNull()).select("_b.*")
