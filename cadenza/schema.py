"""Declared schemas, column roles and feature lists shared by all jobs."""

from __future__ import annotations

from pyspark.sql import types as T

# The ten audio features that are cleaned, scaled and compared.
FEATURES = [
    "danceability",
    "energy",
    "loudness",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "duration_ms",
]

# The seven features measured on a unit range, clipped to [0, 1] when cleaning.
UNIT_FEATURES = [
    "danceability",
    "energy",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
]

# Audio columns profiled on the raw export (popularity first, then the twelve
# audio columns in export order).
SUMMARY_COLUMNS = [
    "track_popularity",
    "danceability",
    "energy",
    "key",
    "loudness",
    "mode",
    "speechiness",
    "acousticness",
    "instrumentalness",
    "liveness",
    "valence",
    "tempo",
    "duration_ms",
]

# Columns a line needs to enter the catalog.
REQUIRED_TEXT = ["track_name", "track_artist", "playlist_genre"]

# Weights for feature-weighted cosine similarity; unlisted features weigh 1.
FEATURE_WEIGHTS = {
    "tempo": 0.9,
    "loudness": 0.8,
    "speechiness": 0.7,
    "liveness": 0.6,
    "duration_ms": 0.5,
}

EXPORT_SCHEMA = T.StructType(
    [
        T.StructField("line_no", T.LongType()),
        T.StructField("track_id", T.StringType()),
        T.StructField("track_name", T.StringType()),
        T.StructField("track_artist", T.StringType()),
        T.StructField("track_popularity", T.DoubleType()),
        T.StructField("track_album_id", T.StringType()),
        T.StructField("track_album_name", T.StringType()),
        T.StructField("track_album_release_date", T.StringType()),
        T.StructField("playlist_name", T.StringType()),
        T.StructField("playlist_id", T.StringType()),
        T.StructField("playlist_genre", T.StringType()),
        T.StructField("playlist_subgenre", T.StringType()),
        T.StructField("danceability", T.DoubleType()),
        T.StructField("energy", T.DoubleType()),
        T.StructField("key", T.DoubleType()),
        T.StructField("loudness", T.DoubleType()),
        T.StructField("mode", T.DoubleType()),
        T.StructField("speechiness", T.DoubleType()),
        T.StructField("acousticness", T.DoubleType()),
        T.StructField("instrumentalness", T.DoubleType()),
        T.StructField("liveness", T.DoubleType()),
        T.StructField("valence", T.DoubleType()),
        T.StructField("tempo", T.DoubleType()),
        T.StructField("duration_ms", T.DoubleType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)

SEED_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("artist", T.StringType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

LIKED_SONGS_SCHEMA = T.StructType(
    [
        T.StructField("user_id", T.LongType()),
        T.StructField("pos", T.IntegerType()),
        T.StructField("name", T.StringType()),
        T.StructField("liked_at", T.TimestampType()),
    ]
)

GENRE_REQUEST_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("genre", T.StringType()),
        T.StructField("n", T.IntegerType()),
        T.StructField("requested_at", T.TimestampType()),
    ]
)

EXCLUSION_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.LongType()),
        T.StructField("track_id", T.StringType()),
    ]
)

# Catalog columns in output order: one row per track.
CATALOG_COLUMNS = [
    "track_id",
    "row_no",
    "line_no",
    "track_name",
    "track_artist",
    "track_popularity",
    "track_album_id",
    "track_album_name",
    "track_album_release_date",
    "playlist_name",
    "playlist_id",
    "playlist_genre",
    "playlist_subgenre",
    *FEATURES,
    "key",
    "mode",
]

# Columns of a merged (streamed or batch-merged) catalog, which has no row_no.
MERGED_CATALOG_COLUMNS = [c for c in CATALOG_COLUMNS if c != "row_no"]

# Columns copied from the catalog onto every recommendation row.
TRACK_INFO = ["track_id", "track_name", "track_artist", "playlist_genre", "track_popularity"]

DEFAULT_LIST_LENGTH = 10


def z(feature: str) -> str:
    """Name of the z-score column of a feature."""
    return f"z_{feature}"


Z_FEATURES = [z(f) for f in FEATURES]
