"""Data-quality counts of the export stream per arrival day and genre.

Copies of a line are removed by remembering every line_no. Files may arrive in
any order of time, so no line_no is ever forgotten; the state is kept on disk,
in RocksDB, and grows by one key per line. The counts are a streaming aggregation over (day, genre); in
complete mode every micro-batch emits the whole (small) table and the newest
committed batch is the answer.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cadenza.schema import EXPORT_SCHEMA, FEATURES, REQUIRED_TEXT, UNIT_FEATURES
from cadenza.sources.tables import nan_as_null
from cadenza.streaming.sink import read_committed, write_batch
from cadenza.streaming.sources import read_stream, run_available

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
COUNTS_SCHEMA = "day date, playlist_genre string, lines bigint, missing_required bigint, missing_feature bigint, out_of_range bigint"


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def any_null(cols: list[str]) -> Column:
    """True when any of the columns is NULL."""
    return F.greatest(*[F.col(c).isNull().cast("int") for c in cols]) == 1


def quality_counts(lines: DataFrame) -> DataFrame:
    """Per (day, genre): lines, missing required text, missing features and
    out-of-range unit features (one line counts once per measure)."""
    out = F.greatest(*[((F.col(c) < 0) | (F.col(c) > 1)).cast("int") for c in UNIT_FEATURES])
    return lines.groupBy(utc_day(F.col("ingested_at")).alias("day"), "playlist_genre").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(any_null(REQUIRED_TEXT)).alias("missing_required"),
        F.count_if(any_null(FEATURES)).alias("missing_feature"),
        F.count_if(F.coalesce(out, F.lit(0)) == 1).alias("out_of_range"),
    )


def start(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, file_glob: str = "*.parquet"):
    lines = nan_as_null(read_stream(spark, source_dir, EXPORT_SCHEMA, file_glob))
    counts = quality_counts(lines.dropDuplicates(["line_no"]))

    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(batch, table_dir, batch_id)

    # A query keeps the settings it starts with, so the session's can be put back.
    before = spark.conf.get(STATE_STORE)
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        return _write(counts, sink, checkpoint)
    finally:
        spark.conf.set(STATE_STORE, before)


def _write(counts: DataFrame, sink: Callable[[DataFrame, int], None], checkpoint: str) -> StreamingQuery:
    return (
        counts.writeStream.outputMode("complete")
        .foreachBatch(sink)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def run(spark: SparkSession, source_dir: str, table_dir: str, checkpoint: str, file_glob: str = "*.parquet") -> DataFrame:
    run_available(start(spark, source_dir, table_dir, checkpoint, file_glob))
    return read_committed(spark, table_dir, COUNTS_SCHEMA, last_only=True)
