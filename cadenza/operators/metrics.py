"""Evaluation metrics of recommendation lists.

Lists are tables keyed by (query_id, rank); every metric is a groupBy over
them, joined from the request table where requests with empty lists need a
row. Averages of 4-place scores are taken on whole ten-thousandths with exact
decimals, so a mean or median that lands on a half rounds half-to-even
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.functions.numeric import exact_ratio, score_units, units_to_score
from cadenza.functions.text import shorten


def _units(lists: DataFrame) -> DataFrame:
    return lists.withColumn("_k", score_units(F.col("similarity_score")))


def list_counts(lists: DataFrame, seed_genres: DataFrame | None = None, key: str = "query_id") -> DataFrame:
    """Per key: list length, same-genre rows, distinct artists and genres."""
    base = lists if seed_genres is None else lists.join(seed_genres, key, "left")
    same = [F.count_if(F.col("playlist_genre") == F.col("seed_genre")).alias("_same")] if seed_genres is not None else []
    return base.groupBy(key).agg(
        F.count(F.lit(1)).alias("_len"),
        F.count_distinct("track_artist").alias("unique_artists"),
        F.count_distinct("playlist_genre").alias("unique_genres"),
        *same,
    )


def score_stats(lists: DataFrame, key: str = "query_id") -> DataFrame:
    """Mean, sample deviation, min, max and median of each list's 4-place
    scores, each rounded half-to-even to 4 places from the exact value."""
    k = F.col("_k").cast("decimal(38,0)")
    agg = _units(lists).groupBy(key).agg(
        F.count(F.lit(1)).alias("_c"),
        F.sum(k).alias("_s"),
        F.sum(k * k).alias("_ss"),
        F.min("similarity_score").alias("min_score"),
        F.max("similarity_score").alias("max_score"),
        F.percentile(F.col("_k").cast("double"), F.lit(0.5)).alias("_med"),
    )
    c = F.col("_c").cast("decimal(38,0)")
    var_units = F.try_divide(c * F.col("_ss") - F.col("_s") * F.col("_s"), c * (c - F.lit(1)))
    return agg.select(
        key,
        (exact_ratio(F.col("_s"), F.col("_c"), 0) / F.lit(10000.0)).alias("mean_score"),
        F.when(F.col("_c") > 1, F.bround(F.sqrt(var_units.cast("double")) / F.lit(10000.0), 4)).alias("std_score"),
        "min_score",
        "max_score",
        units_to_score(F.col("_med")).alias("median_score"),
    )


def genre_consistency(requests: DataFrame, lists: DataFrame, seed_genres: DataFrame) -> DataFrame:
    """Share of each request's list in the seed's genre (NULL when the list
    is empty or the seed genre is unknown)."""
    counts = list_counts(lists, seed_genres)
    joined = requests.select("query_id").join(counts, "query_id", "left").join(seed_genres, "query_id", "left")
    value = F.when((F.col("seed_genre") != "unknown") & (F.col("_len") > 0), exact_ratio(F.col("_same"), F.col("_len"), 4))
    return joined.select("query_id", value.alias("genre_consistency"))


def diversity(requests: DataFrame, lists: DataFrame) -> DataFrame:
    """Distinct artists and genres of each request's list, and each over the
    list length; an empty list gives zeros."""
    counts = list_counts(lists)
    joined = requests.select("query_id").join(counts, "query_id", "left")
    return joined.select(
        "query_id",
        F.coalesce("unique_artists", F.lit(0)).cast("long").alias("unique_artists"),
        F.coalesce("unique_genres", F.lit(0)).cast("long").alias("unique_genres"),
        F.coalesce(exact_ratio(F.col("unique_artists"), F.col("_len"), 4), F.lit(0.0)).alias("artist_diversity"),
        F.coalesce(exact_ratio(F.col("unique_genres"), F.col("_len"), 4), F.lit(0.0)).alias("genre_diversity"),
    )


def seed_list_metrics(requests: DataFrame, lists: DataFrame, seed_genres: DataFrame) -> DataFrame:
    """All list metrics of each request in one row, empty lists included."""
    counts = list_counts(lists, seed_genres)
    stats = score_stats(lists)
    joined = (
        requests.select("query_id")
        .join(counts, "query_id", "left")
        .join(seed_genres, "query_id", "left")
        .join(stats, "query_id", "left")
    )
    has = F.col("_len") > 0
    return joined.select(
        "query_id",
        F.coalesce("_len", F.lit(0)).cast("int").alias("n_results"),
        F.when((F.col("seed_genre") != "unknown") & has, exact_ratio(F.col("_same"), F.col("_len"), 4)).alias("genre_consistency"),
        F.coalesce(exact_ratio(F.col("unique_artists"), F.col("_len"), 4), F.lit(0.0)).alias("artist_diversity"),
        F.coalesce(exact_ratio(F.col("unique_genres"), F.col("_len"), 4), F.lit(0.0)).alias("genre_diversity"),
        F.coalesce("unique_artists", F.lit(0)).cast("long").alias("unique_artists"),
        F.coalesce("unique_genres", F.lit(0)).cast("long").alias("unique_genres"),
        "mean_score",
        "std_score",
        "min_score",
        "max_score",
        "median_score",
    )


def rec_genre_share(lists: DataFrame, seed_genres: DataFrame) -> DataFrame:
    """Genre mix of each non-empty list and the share of the seed's genre."""
    per_genre = lists.groupBy("query_id", "playlist_genre").agg(F.count(F.lit(1)).alias("n"))
    lengths = lists.groupBy("query_id").agg(F.count(F.lit(1)).alias("_len"))
    joined = per_genre.join(lengths, "query_id").join(seed_genres, "query_id", "left")
    pct = exact_ratio(F.col("n") * 100, F.col("_len"), 2)
    seed_n = lists.join(seed_genres, "query_id").where(F.col("playlist_genre") == F.col("seed_genre")).groupBy("query_id").agg(
        F.count(F.lit(1)).alias("_seed_n")
    )
    return joined.join(seed_n, "query_id", "left").select(
        "query_id",
        "playlist_genre",
        "n",
        pct.alias("pct"),
        F.coalesce(exact_ratio(F.col("_seed_n") * 100, F.col("_len"), 2), F.lit(0.0)).alias("seed_genre_pct"),
    )


def score_labels(lists: DataFrame, width: int = 22, strong: float = 0.7) -> DataFrame:
    """Display rows: name shortened to `width` code points, score, list mean
    and whether the score marks a strong match."""
    means = _units(lists).groupBy("query_id").agg(exact_ratio(F.sum("_k"), F.count(F.lit(1)), 0).alias("_m"))
    return lists.join(means, "query_id").select(
        "query_id",
        "rank",
        shorten(F.col("track_name"), width).alias("label"),
        "similarity_score",
        (F.col("_m") / F.lit(10000.0)).alias("list_mean"),
        (F.col("similarity_score") >= F.lit(strong)).alias("strong"),
    )
