"""Typed readers for the export and request tables.

Every table is read under its declared schema so that types never depend on
inference; a table lacking a declared column is rejected before any job runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.functions.numeric import nan_to_null
from cadenza.schema import (
    EXCLUSION_SCHEMA,
    EXPORT_SCHEMA,
    GENRE_REQUEST_SCHEMA,
    LIKED_SONGS_SCHEMA,
    SEED_REQUEST_SCHEMA,
)


def table_path(data_dir: str, name: str) -> str:
    """Location of a named table in a folder of parquet tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def check_columns(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail when a declared column is absent from the stored table."""
    have = {f.name for f in found.fields}
    missing = [f.name for f in declared.fields if f.name not in have]
    if missing:
        raise ValueError(f"{what} lacks declared columns: {', '.join(missing)}")


def read_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read parquet under a declared schema after checking every column exists."""
    check_columns(spark.read.parquet(path).schema, schema, path)
    return spark.read.schema(schema).parquet(path)


def nan_as_null(df: DataFrame) -> DataFrame:
    """Turn NaN into NULL in every double column."""
    return df.select(
        *[
            nan_to_null(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.DoubleType) else F.col(f.name)
            for f in df.schema.fields
        ]
    )


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """The raw playlist export, typed, with NaN as NULL (copies still present)."""
    return nan_as_null(read_declared(spark, path, EXPORT_SCHEMA))


def identified(raw: DataFrame) -> DataFrame:
    """The export's lines that have a line_no and a track_id, with NaN as NULL."""
    return nan_as_null(raw).where(F.col("line_no").isNotNull() & F.col("track_id").isNotNull())


def ingest_export(raw: DataFrame) -> DataFrame:
    """One row per export line: drops lines without line_no or track_id and
    keeps one of the copies of a line delivered more than once.

    Copies of a line are identical, so any copy may be kept. Columns that a job
    does not read are not shuffled.
    """
    return identified(raw).dropDuplicates(["line_no"])


def read_seed_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, SEED_REQUEST_SCHEMA)


def read_liked_songs(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, LIKED_SONGS_SCHEMA)


def distinct_likes(likes: DataFrame) -> DataFrame:
    """One row per (user_id, pos); repeated rows of a position are copies."""
    return likes.where(F.col("user_id").isNotNull() & F.col("pos").isNotNull()).dropDuplicates(["user_id", "pos"])


def read_genre_requests(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, GENRE_REQUEST_SCHEMA)


def read_exclusions(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, EXCLUSION_SCHEMA)
