"""One function per job, taking a session and a folder of parquet tables.

The folder holds playlist_tracks (the raw export) and the request tables
seed_requests, liked_songs, genre_requests and request_exclusions.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.operators import (
    cleaning,
    clustering,
    continuation,
    evaluate,
    genre_model,
    metrics,
    pca,
    popularity,
    profiling,
    recommend,
    reports,
    resolve,
    scaling,
    songs,
)
from cadenza.plans import merge
from cadenza.plans.catalog import build_catalog, catalog_for, clustering_for, shared
from cadenza.schema import CATALOG_COLUMNS, Z_FEATURES
from cadenza.session import checkpoint_dir, durable, results_dir
from cadenza.sources import csv_delivery, csv_files, published, tables
from cadenza.streaming import catalog_upsert, like_stream, quality, request_stream


def _seeds(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_seed_requests(spark, tables.table_path(data_dir, "seed_requests"))


def _likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.distinct_likes(tables.read_liked_songs(spark, tables.table_path(data_dir, "liked_songs")))


def ingest_playlist_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed raw export, one row per line_no, NaN as NULL."""
    return catalog_for(spark, data_dir).lines


def clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """One cleaned row per track, numbered 0..N-1 in line order."""
    return catalog_for(spark, data_dir).tracks.select(*CATALOG_COLUMNS)


def approx_clean_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """As clean_catalog, filling with approximate (sketch) medians."""
    return cleaning.clean_catalog(catalog_for(spark, data_dir).lines, approx_medians=True)


def build_scaled_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """z-scores of the ten features per catalog track."""
    return catalog_for(spark, data_dir).tracks.select("track_id", "row_no", *Z_FEATURES)


def scaler_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and scale per feature, reusable to scale new rows."""
    return scaling.scaler_state(catalog_for(spark, data_dir).scaler)


def resolve_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = catalog_for(spark, data_dir)
    return resolve.resolve_exact(_seeds(spark, data_dir), cat.names)


def resolve_seed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each seed request's track: exact match first, else substring."""

    def build() -> DataFrame:
        cat = catalog_for(spark, data_dir)
        return resolve.resolve_seed(_seeds(spark, data_dir), cat.names, cat.grams, cat.gram_freq)

    return shared(spark, data_dir, "resolve_seed", build)


def resolve_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each liked position's track: the first name containing it."""

    def build() -> DataFrame:
        cat = catalog_for(spark, data_dir)
        return resolve.resolve_likes(_likes(spark, data_dir), cat.names, cat.grams, cat.gram_freq)

    return shared(spark, data_dir, "resolve_likes", build)


def similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """The n most similar tracks for every seed request."""

    def build() -> DataFrame:
        cat = catalog_for(spark, data_dir)
        return recommend.similar_tracks(_seeds(spark, data_dir), resolve_seed(spark, data_dir), cat.vectors)

    return shared(spark, data_dir, "similar_tracks", build)


def _genre_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_genre_requests(spark, tables.table_path(data_dir, "genre_requests"))


def _exclusions(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read_exclusions(spark, tables.table_path(data_dir, "request_exclusions"))


def knn_similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact cosine neighbours scored as one minus cosine distance."""
    return recommend.scored_by_distance(similar_tracks(spark, data_dir))


def weighted_similar_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similar tracks by cosine of feature-weighted z-scores."""
    vectors = recommend.scoring_vectors(catalog_for(spark, data_dir).tracks, weighted=True)
    return recommend.similar_tracks(_seeds(spark, data_dir), resolve_seed(spark, data_dir), vectors)


def _resolved_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve_likes(spark, data_dir)


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean z-vector of the tracks each user's likes resolve to."""
    cat = catalog_for(spark, data_dir)
    return recommend.user_profiles(_resolved_likes(spark, data_dir), cat.tracks)


def taste_profile_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ten tracks per user closest to the user's taste profile."""
    cat = catalog_for(spark, data_dir)
    resolved = _resolved_likes(spark, data_dir)
    return recommend.profile_recommendations(recommend.user_profiles(resolved, cat.tracks), resolved, cat.vectors, 10)


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return recommend.holdout_split(_likes(spark, data_dir))


def holdout_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leave-last-out test of the taste-profile recommender at 20.

    A like resolves on its own text alone, so the training likes' tracks are
    the shared resolution of all likes restricted to training positions.
    """
    cat = catalog_for(spark, data_dir)
    split = recommend.holdout_split(_likes(spark, data_dir))
    resolved = resolve_likes(spark, data_dir)

    def resolve_training(train: DataFrame) -> DataFrame:
        return resolved.join(train.select("user_id", "pos"), ["user_id", "pos"], "left_semi")

    return recommend.holdout_evaluation(split, resolve_training, cat.tracks, cat.vectors, 20)


def unresolved_likes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per user: positions, located positions and the names not found."""
    return resolve.unresolved_likes(_likes(spark, data_dir), _resolved_likes(spark, data_dir))


def seed_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve.seed_genre(_seeds(spark, data_dir), catalog_for(spark, data_dir).tracks)


def ambiguous_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    return resolve.ambiguous_matches(_seeds(spark, data_dir), catalog_for(spark, data_dir).names)


def popular_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most popular tracks for each request without a genre, after exclusions."""
    cat = catalog_for(spark, data_dir)
    return popularity.popular_top_n(cat.tracks, _genre_requests(spark, data_dir), _exclusions(spark, data_dir))


def genre_top_n(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most popular tracks of the requested genre, after exclusions."""
    cat = catalog_for(spark, data_dir)
    return popularity.genre_top_n(cat.tracks, _genre_requests(spark, data_dir), _exclusions(spark, data_dir))


def top_seed_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.top_seed_per_genre(catalog_for(spark, data_dir).tracks).drop("row_no")


def prolific_artists(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.prolific_artists(catalog_for(spark, data_dir).tracks)


def distinct_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    return popularity.distinct_genres(catalog_for(spark, data_dir).tracks)


def _lists_and_genres(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    requests = _seeds(spark, data_dir)
    lists = similar_tracks(spark, data_dir)
    genres = resolve.seed_genre(requests, catalog_for(spark, data_dir).tracks)
    return requests, lists, genres


def genre_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, lists, genres = _lists_and_genres(spark, data_dir)
    return metrics.genre_consistency(requests, lists, genres)


def similarity_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.score_stats(similar_tracks(spark, data_dir))


def diversity(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.diversity(_seeds(spark, data_dir), similar_tracks(spark, data_dir))


def rec_genre_share(spark: SparkSession, data_dir: str) -> DataFrame:
    _, lists, genres = _lists_and_genres(spark, data_dir)
    return metrics.rec_genre_share(lists, genres)


def score_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.score_labels(similar_tracks(spark, data_dir))


def seed_list_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    requests, lists, genres = _lists_and_genres(spark, data_dir)
    return metrics.seed_list_metrics(requests, lists, genres)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_shape(catalog_for(spark, data_dir).lines)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.null_profile(catalog_for(spark, data_dir).lines)


def duplicate_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.duplicate_counts(catalog_for(spark, data_dir).lines)


def numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_summary(catalog_for(spark, data_dir).lines)


def approx_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.numeric_summary(catalog_for(spark, data_dir).lines, approx=True)


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_counts(catalog_for(spark, data_dir).delivered)


def genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.genre_counts(catalog_for(spark, data_dir).lines)


def head_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.head_preview(catalog_for(spark, data_dir).lines)


def range_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.range_audit(catalog_for(spark, data_dir).unclipped)


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = catalog_for(spark, data_dir)
    return cleaning.cleaning_report(cat.lines, cat.fill_values)


def catalog_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.catalog_summary(catalog_for(spark, data_dir).tracks)


def feature_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return scaling.feature_stats(catalog_for(spark, data_dir).tracks)


def label_dictionary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.label_dictionary(catalog_for(spark, data_dir).tracks)


def label_encode_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    tracks = catalog_for(spark, data_dir).tracks
    return profiling.label_encode(tracks, profiling.label_dictionary(tracks))


def popularity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.histogram(catalog_for(spark, data_dir).tracks, "track_popularity", 50, with_median=True)


def tempo_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.histogram(catalog_for(spark, data_dir).tracks, "tempo", 60)


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.correlation_matrix(catalog_for(spark, data_dir).tracks)


def top_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.top_correlations(reports.correlation_matrix(catalog_for(spark, data_dir).tracks))


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.box_stats(catalog_for(spark, data_dir).tracks)


def density_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.density_by_genre(catalog_for(spark, data_dir).tracks)


def grid_mean_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.grid_mean_popularity(catalog_for(spark, data_dir).tracks)


def genre_median_order(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.genre_median_order(catalog_for(spark, data_dir).tracks)


def cluster_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track's k-means cluster (K = 8, best of 10) and centroid distance."""
    return clustering_for(spark, data_dir).assigned


def cluster_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fitted centroids as member means, with size and inertia."""
    fitted = clustering_for(spark, data_dir)
    table = clustering.cluster_centroids(fitted.assigned, catalog_for(spark, data_dir).tracks)
    return table.select(F.col("cluster").cast("int").alias("cluster"), *[c for c in table.columns if c != "cluster"])


def cluster_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.cluster_sizes(clustering_for(spark, data_dir).assigned)


def cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return clustering.cluster_profiles(clustering_for(spark, data_dir).assigned, catalog_for(spark, data_dir).tracks)


def cluster_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Other tracks of each seed's cluster, nearest to the centroid first."""
    cat = catalog_for(spark, data_dir)
    requests = _seeds(spark, data_dir)
    seeds = durable(resolve.resolve_seed(requests, cat.names, cat.grams, cat.gram_freq, artist=None))
    return recommend.cluster_recommendations(requests, seeds, cat.tracks, clustering_for(spark, data_dir).assigned)


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowest inertia of 10 k-means starts for each K from 2 to 15."""
    rows = clustering.elbow(catalog_for(spark, data_dir).tracks, list(range(2, 16)))
    return spark.createDataFrame([(k, float(v)) for k, v in rows], "k int, inertia double")


def pca_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """First two principal coordinates of every track's z-vector."""
    tracks = catalog_for(spark, data_dir).tracks
    comps, _ = pca.components(pca.covariance(tracks))
    return pca.project(tracks, comps)


def pca_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    tracks = catalog_for(spark, data_dir).tracks
    _, values = pca.components(pca.covariance(tracks))
    return pca.explained_variance(spark, values)


def explain_top_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw feature values of each seed against its top similar track."""
    cat = catalog_for(spark, data_dir)
    return evaluate.explain_top_match(similar_tracks(spark, data_dir), resolve_seed(spark, data_dir), cat.tracks)


def profile_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.profile_long(user_profile(spark, data_dir))


def _name_requests(tracks: DataFrame, n: int) -> DataFrame:
    """Seed requests made from catalog tracks, by name only (no artist)."""
    return tracks.select(
        F.col("row_no").alias("query_id"), F.col("track_name").alias("name"), F.lit(None).cast("string").alias("artist"), F.lit(n).alias("n")
    )


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Four recommenders compared on each genre's most popular track."""
    return shared(spark, data_dir, "model_comparison", lambda: _model_comparison(spark, data_dir))


def _model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    cat = catalog_for(spark, data_dir)
    top = popularity.top_seed_per_genre(cat.tracks)
    requests = _name_requests(top, 10)
    genres = resolve.seed_genre(requests, cat.tracks)
    seeds = durable(resolve.resolve_seed(requests, cat.names, cat.grams, cat.gram_freq, artist=None))
    cosine = durable(recommend.similar_tracks(requests, seeds, cat.vectors))
    knn = recommend.scored_by_distance(cosine)
    genre_reqs = top.select(F.col("row_no").alias("query_id"), "playlist_genre").withColumnRenamed("playlist_genre", "genre").withColumn("n", F.lit(10))
    none = spark.createDataFrame([], "query_id long, track_id string")
    by_genre = popularity.genre_top_n(cat.tracks, genre_reqs, none)
    overall = popularity.popular_top_n(cat.tracks, genre_reqs.withColumn("genre", F.lit(None).cast("string")), none)
    per_seed = (
        evaluate.model_metrics("popularity", overall, genres, scored=False)
        .unionByName(evaluate.model_metrics("genre_popularity", by_genre, genres, scored=False))
        .unionByName(evaluate.model_metrics("content_cosine", cosine, genres, scored=True))
        .unionByName(evaluate.model_metrics("nearest_neighbors", knn, genres, scored=True))
    )
    return evaluate.compare_models(per_seed)


def comparison_long(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluate.comparison_long(model_comparison(spark, data_dir))


def seed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each request resolves and how many tracks it gets at n = 5."""
    cat = catalog_for(spark, data_dir)
    requests = _seeds(spark, data_dir)
    seeds = resolve_seed(spark, data_dir)
    lists = recommend.similar_tracks(requests.withColumn("n", F.lit(5)), seeds, cat.vectors)
    return evaluate.seed_coverage(requests, seeds, lists)


def niche_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommendations for the first track with popularity below 5."""
    cat = catalog_for(spark, data_dir)
    niche = evaluate.first_track(cat.tracks, F.col("track_popularity") < 5)
    requests = _name_requests(niche, 5)
    seeds = durable(resolve.resolve_seed(requests, cat.names, cat.grams, cat.gram_freq, artist=None))
    lists = recommend.similar_tracks(requests, seeds, cat.vectors)
    stats = lists.groupBy("query_id").agg(F.count(F.lit(1)).alias("_c"), F.avg("track_popularity").alias("mean_popularity"))
    return (
        niche.select(F.col("row_no").alias("query_id"), F.col("track_id").alias("niche_track_id"))
        .join(seeds.select("query_id", F.col("track_id").alias("seed_track_id")), "query_id", "left")
        .join(stats, "query_id", "left")
        .select(
            "niche_track_id",
            "seed_track_id",
            F.coalesce("_c", F.lit(0)).cast("int").alias("n_results"),
            "mean_popularity",
        )
    )


def same_artist_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of the top 10 by the seed's own artist, for the two most
    prolific artists' first tracks."""
    cat = catalog_for(spark, data_dir)
    artists = popularity.prolific_artists(cat.tracks).select("track_artist")
    firsts = (
        cat.tracks.join(F.broadcast(artists), "track_artist")
        .groupBy("track_artist")
        .agg(F.min(F.struct("row_no", "track_name")).alias("_f"))
        .select("track_artist", F.col("_f.row_no").alias("query_id"), F.col("_f.track_name").alias("name"))
    )
    requests = firsts.select("query_id", "name", F.lit(None).cast("string").alias("artist"), F.lit(10).alias("n"))
    seeds = durable(resolve.resolve_seed(requests, cat.names, cat.grams, cat.gram_freq, artist=None))
    lists = recommend.similar_tracks(requests, seeds, cat.vectors)
    shares = (
        lists.join(firsts.select("query_id", F.col("track_artist").alias("_artist")), "query_id")
        .groupBy("query_id")
        .agg((F.count_if(F.col("track_artist") == F.col("_artist")) / F.count(F.lit(1))).alias("same_artist_share"))
    )
    return (
        firsts.join(seeds.select("query_id", F.col("track_id").alias("seed_track_id")), "query_id", "left")
        .join(shares, "query_id", "left")
        .select("track_artist", "seed_track_id", "same_artist_share", (F.col("same_artist_share") > 0.5).alias("flagged"))
    )


def item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most similar other tracks of every catalog track (exact)."""
    return recommend.item_neighbors(catalog_for(spark, data_dir).vectors)


def approx_item_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ten nearest tracks of every track via an inverted file."""
    return recommend.approx_item_neighbors(catalog_for(spark, data_dir).vectors)


EXPORT_SCHEMA = (
    "seed_song string, model string, query_id long, rank int, track_name string, track_artist string, "
    "playlist_genre string, track_popularity double, similarity_score double"
)


def tagged_lists(requests: DataFrame, lists: DataFrame, model: str = "content_based_cosine") -> DataFrame:
    """Lists tagged with the request's name as given and the model name."""
    return lists.join(requests.select("query_id", F.col("name").alias("seed_song")), "query_id").select(
        "seed_song", F.lit(model).alias("model"), "query_id", "rank", "track_name", "track_artist", "playlist_genre", "track_popularity", "similarity_score"
    )


def recommendation_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Make the similar-tracks lists the headed CSV files of the results folder, in place
    of an earlier export; the rows as read back. Without lists nothing is written."""
    folder = f"{results_dir(spark, data_dir)}/recommendation_export"
    if not csv_files.write_csv(tagged_lists(_seeds(spark, data_dir), similar_tracks(spark, data_dir)), folder):
        return spark.createDataFrame([], EXPORT_SCHEMA)
    return csv_files.read_csv(spark, folder, EXPORT_SCHEMA)


UTC = dt.timezone.utc
EXPORT_TIMES = [dt.datetime(2026, 3, 11, tzinfo=UTC), dt.datetime(2026, 3, 21, tzinfo=UTC), dt.datetime(2026, 4, 1, tzinfo=UTC)]
AUDIT_TIMES = [dt.datetime(2026, 3, 10, 12, tzinfo=UTC), dt.datetime(2026, 3, 20, 23, 59, 59, tzinfo=UTC), dt.datetime(2026, 3, 21, tzinfo=UTC)]


def _micros(at: dt.datetime) -> Column:
    return F.timestamp_micros(F.lit(published.micros(at)))


def export_as_of(spark: SparkSession, data_dir: str, folder: str, at: dt.datetime) -> bool:
    """Export to `folder` the lists that the lines and requests before a time give."""
    lines = tables.read_export(spark, tables.table_path(data_dir, "playlist_tracks")).where(F.col("ingested_at") < _micros(at))
    requests = _seeds(spark, data_dir).where(F.col("requested_at") < _micros(at))
    if lines.isEmpty() or requests.isEmpty():
        return False
    cat = build_catalog(lines)
    seeds = durable(resolve.resolve_seed(requests, cat.names, cat.grams, cat.gram_freq))
    lists = durable(recommend.similar_tracks(requests, seeds, cat.vectors))
    return csv_files.write_csv(tagged_lists(requests, lists), folder, at)


def recommendation_list_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the lists of three dates to one folder, each in place of the one before, and
    read it as it stood at the audit times; exported_at is the version found."""
    folder = f"{_scratch(spark, 'recommendation_list_versions')}/lists"
    for at in EXPORT_TIMES:
        export_as_of(spark, data_dir, folder, at)
    found = spark.createDataFrame([], f"as_of timestamp, exported_at timestamp, {EXPORT_SCHEMA}")
    for at in AUDIT_TIMES:
        version = published.version_at(spark, folder, at)
        if version is not None:
            rows = csv_files.read_csv(spark, folder, EXPORT_SCHEMA, at)
            found = found.union(rows.select(_micros(at).alias("as_of"), _micros(version[1]).alias("exported_at"), "*"))
    return found


def song_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog tracks that are the same song under different track ids."""
    return songs.song_versions(catalog_for(spark, data_dir).tracks)


def _save(df: DataFrame, folder: str) -> DataFrame:
    """Make `df` the parquet table in a results folder, and continue from it."""
    published.publish(df.sparkSession, folder, df.write.parquet)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def genre_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each track's genre as its sound suggests. The share predicted right, overall and
    per genre, is saved in the results folder, in genre_prediction/shares."""
    folder = f"{results_dir(spark, data_dir)}/genre_prediction"
    predictions = durable(genre_model.predict_genres(catalog_for(spark, data_dir).tracks))
    _save(genre_model.shares_right(predictions), f"{folder}/shares")
    return predictions


def playlist_continuation(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 further tracks for every playlist. The learned relations and the held-out hits
    are saved in the results folder, in playlist_continuation/relations and /hits."""
    folder = f"{results_dir(spark, data_dir)}/playlist_continuation"
    listings = continuation.split_listings(catalog_for(spark, data_dir).lines)
    popular = durable(continuation.popularity(listings.learning))
    related = _save(continuation.related_tracks(listings.learning, popular), f"{folder}/relations")
    lists = durable(continuation.continued(listings.learning, related, popular, 100))
    _save(continuation.held_out_hits(lists, listings, popular, 100), f"{folder}/hits")
    return lists


def _scratch(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run's stream output and checkpoints, under the
    session's shared checkpoint folder."""
    return f"{checkpoint_dir(spark).rstrip('/')}/runs/{name}-{uuid.uuid4().hex}"


def catalog_stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog maintained from the export read as a stream."""
    work = _scratch(spark, "catalog_stream_upsert")
    return catalog_upsert.run(spark, data_dir, f"{work}/table", f"{work}/checkpoint", "playlist_tracks.parquet")


def catalog_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The typed raw table of an export delivered as CSV files, written once and
    read back, so that numbering the lines does not parse the files again."""
    folder = f"{_scratch(spark, 'catalog_from_csv')}/lines"
    files = spark.read.parquet(tables.table_path(data_dir, "export_files"))
    csv_delivery.parse_files(files).write.parquet(folder)
    return csv_delivery.numbered_lines(spark.read.parquet(folder))


def quality_stream_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts per arrival day and genre from the export stream."""
    work = _scratch(spark, "quality_stream_counts")
    return quality.run(spark, data_dir, f"{work}/table", f"{work}/checkpoint", "playlist_tracks.parquet")


def seed_request_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Similar tracks for seed requests read as a stream."""
    work = _scratch(spark, "seed_request_stream")
    cat = catalog_for(spark, data_dir)
    return request_stream.run(spark, data_dir, f"{work}/table", f"{work}/checkpoint", cat, "seed_requests.parquet")


def liked_stream_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Taste profiles from liked songs read as a stream."""
    work = _scratch(spark, "liked_stream_profiles")
    cat = catalog_for(spark, data_dir)
    return like_stream.run(spark, data_dir, f"{work}/table", f"{work}/checkpoint", cat, "liked_songs.parquet")


# Lines ingested before this instant (2026-03-16 00:00 UTC) form the first
# batch; later lines are merged in.
MERGE_SPLIT_MICROS = 1_773_619_200_000_000


def catalog_batch_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog table from lines before the split time, then merge
    the later lines into it (twice; the second merge changes nothing)."""
    work = _scratch(spark, "catalog_batch_merge")
    lines = tables.read_export(spark, tables.table_path(data_dir, "playlist_tracks"))
    split = F.timestamp_micros(F.lit(MERGE_SPLIT_MICROS))
    before = lines.where(F.col("ingested_at") < split)
    after = lines.where(F.col("ingested_at") >= split)
    merge.create(before, f"{work}/table")
    merge.merge(spark, after, f"{work}/table")
    merge.merge(spark, after, f"{work}/table")
    return merge.read_table(spark, f"{work}/table")
