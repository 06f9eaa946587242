"""Popularity baselines and catalog rankings.

The catalog is ranked once for all requests, as a whole and within each genre.
Every request reads the ranks that its own list needs: its length plus the
number of its exclusions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.ordinal import ROWS_PER_BUCKET
from cadenza.operators.ranking import first_ranks, with_rank
from cadenza.schema import DEFAULT_LIST_LENGTH, TRACK_INFO


def popularity_order():
    return [F.desc_nulls_last("track_popularity"), F.asc("row_no")]


def by_popularity(catalog: DataFrame, group: list[str]) -> DataFrame:
    """Track info with `place`, the rank by popularity (NULL last, then row_no)
    in each group. Tracks of one popularity are ranked in runs of row_no."""
    step = F.struct(F.coalesce(-F.col("track_popularity"), F.lit(float("inf"))), F.floor(F.col("row_no") / ROWS_PER_BUCKET))
    return with_rank(catalog.select(*TRACK_INFO, "row_no"), group, step, popularity_order(), "place")


def _lists(catalog: DataFrame, requests: DataFrame, exclusions: DataFrame, group: list[str], default_n: int) -> DataFrame:
    wanted = requests.withColumn("_n", F.coalesce("n", F.lit(default_n))).where(F.col("_n") > 0)
    left_out = exclusions.select("query_id", "track_id").distinct()
    surplus = left_out.groupBy("query_id").agg(F.count(F.lit(1)).alias("_left_out"))
    reach = wanted.join(surplus, "query_id", "left").select("query_id", *group, "_n", (F.col("_n") + F.coalesce("_left_out", F.lit(0))).alias("_reach"))
    kept = first_ranks(reach, by_popularity(catalog, group), group, "_reach", "place").join(left_out, ["query_id", "track_id"], "left_anti")
    ranked = kept.withColumn("rank", F.row_number().over(Window.partitionBy("query_id").orderBy("place"))).where(F.col("rank") <= F.col("_n"))
    return ranked.select("query_id", F.col("rank").cast("int").alias("rank"), *TRACK_INFO)


def popular_top_n(
    catalog: DataFrame, requests: DataFrame, exclusions: DataFrame, default_n: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Most popular tracks (NULL popularity last, then row_no) for each
    request without a genre, leaving out the request's excluded track ids."""
    return _lists(catalog, requests.where(F.col("genre").isNull()), exclusions, [], default_n)


def genre_top_n(
    catalog: DataFrame, requests: DataFrame, exclusions: DataFrame, default_n: int = DEFAULT_LIST_LENGTH
) -> DataFrame:
    """Most popular tracks of the requested genre (matched exactly) per
    request, after the request's exclusions."""
    named = requests.where(F.col("genre").isNotNull()).withColumnRenamed("genre", "playlist_genre")
    return _lists(catalog, named, exclusions, ["playlist_genre"], default_n)


def top_seed_per_genre(catalog: DataFrame) -> DataFrame:
    """Per genre, the track with the highest non-NULL popularity (lowest
    row_no on ties); aggregated map-side so a large genre never sits whole in
    one task."""
    best = (
        catalog.where(F.col("track_popularity").isNotNull())
        .groupBy("playlist_genre")
        .agg(F.min(F.struct((-F.col("track_popularity")).alias("neg"), "row_no", "track_id", "track_name", "track_artist", "track_popularity")).alias("b"))
    )
    return best.select(
        "playlist_genre",
        F.col("b.track_id").alias("track_id"),
        F.col("b.track_name").alias("track_name"),
        F.col("b.track_artist").alias("track_artist"),
        F.col("b.track_popularity").alias("track_popularity"),
        F.col("b.row_no").alias("row_no"),
    )


def prolific_artists(catalog: DataFrame, top: int = 2) -> DataFrame:
    """The artists with the most catalog tracks (ties by artist text)."""
    counts = catalog.groupBy("track_artist").agg(F.count(F.lit(1)).alias("n_tracks"))
    best = counts.orderBy(F.desc("n_tracks"), F.asc("track_artist")).limit(top)
    w = Window.orderBy(F.desc("n_tracks"), F.asc("track_artist"))
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "track_artist", "n_tracks")


def distinct_genres(catalog: DataFrame) -> DataFrame:
    """Sorted distinct genres with their 1-based position."""
    genres = catalog.select("playlist_genre").distinct()
    return genres.select(
        F.row_number().over(Window.orderBy("playlist_genre")).cast("int").alias("position"), "playlist_genre"
    )
