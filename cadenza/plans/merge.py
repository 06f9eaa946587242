"""Batch merge of later export lines into a deduplicated catalog table.

The table is a versioned folder. A merge keeps, per track, the eligible line
with the lowest line_no among the stored row and the new lines; only tracks
whose row changes are rewritten into the next version, and a merge that
changes nothing writes nothing, so repeating a merge is a no-op.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.schema import MERGED_CATALOG_COLUMNS
from cadenza.sources.versions import latest_version, new_version
from cadenza.streaming.catalog_upsert import CATALOG_SCHEMA, earliest_lines


def read_table(spark: SparkSession, table_dir: str) -> DataFrame:
    version = latest_version(spark, table_dir)
    if version is None:
        return spark.createDataFrame([], CATALOG_SCHEMA).select(*MERGED_CATALOG_COLUMNS)
    return spark.read.schema(CATALOG_SCHEMA).parquet(version).select(*MERGED_CATALOG_COLUMNS)


def create(lines: DataFrame, table_dir: str) -> str:
    """Write the first version of the table from a batch of export lines."""
    version = new_version(table_dir)
    earliest_lines(lines).select(*MERGED_CATALOG_COLUMNS).write.mode("errorifexists").parquet(version)
    return version


def merge(spark: SparkSession, lines: DataFrame, table_dir: str) -> str | None:
    """Merge later lines into the table; returns the new version, or None
    when no stored row changes."""
    current = read_table(spark, table_dir)
    candidates = earliest_lines(lines).select(*MERGED_CATALOG_COLUMNS)
    stored = current.select("track_id", F.col("line_no").alias("_stored"))
    winners = candidates.join(stored, "track_id", "left").where(F.col("_stored").isNull() | (F.col("line_no") < F.col("_stored"))).drop("_stored")
    winners = winners.persist()
    if winners.isEmpty():
        winners.unpersist()
        return None
    merged = current.join(winners.select("track_id"), "track_id", "left_anti").unionByName(winners)
    version = new_version(table_dir)
    merged.write.mode("errorifexists").parquet(version)
    winners.unpersist()
    return version
