"""Reading a playlist export delivered as headed CSV.

Every field is read as text (RFC 4180 quoting, multi-line fields allowed),
a configurable set of missing-value tokens becomes NULL, and values are cast
leniently to the declared types (an unparsable number becomes NULL). A file's
lines are numbered in file order: `line_no` counts from 1 across the files
sorted by path. Multi-line CSV files are read one task per file, so the row
order inside a task is the file order; the per-file offsets come from a small
table of row counts per file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.schema import EXPORT_SCHEMA
from cadenza.sources.csv_files import CSV_OPTIONS, EMPTY_MARK
from cadenza.sources.tables import nan_as_null

# Text read as missing, as spreadsheet and dataframe exports write it. An
# unquoted empty field is always missing; a quoted empty field is the empty
# string unless "" is listed here.
NULL_TOKENS = ("NA", "N/A", "NaN", "nan", "NULL", "null", "None", "<NA>")


def read_export_csv(spark: SparkSession, path: str, null_tokens: tuple[str, ...] = NULL_TOKENS) -> DataFrame:
    """The export as the typed raw table; `line_no` is assigned from file
    order when the files have no line_no column."""
    text = (
        spark.read.options(**CSV_OPTIONS)
        .option("emptyValue", EMPTY_MARK)
        .option("mode", "PERMISSIVE")
        .csv(path)
        .select("*", F.col("_metadata.file_path").alias("_file"), F.monotonically_increasing_id().alias("_seq"))
    )
    missing = [f.name for f in EXPORT_SCHEMA.fields if f.name not in text.columns and f.name != "line_no"]
    if missing:
        raise ValueError(f"{path} lacks declared columns: {', '.join(missing)}")
    tokens = list(null_tokens)

    def typed(field: T.StructField):
        value = F.when(F.col(field.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(field.name))
        raw = F.when(~value.isin(tokens), value) if tokens else value
        if isinstance(field.dataType, T.StringType):
            return raw.alias(field.name)
        return raw.try_cast(field.dataType).alias(field.name)

    has_line_no = "line_no" in text.columns
    position = F.row_number().over(Window.partitionBy("_file").orderBy("_seq"))
    numbered = text.withColumn("_pos", position)
    if not has_line_no:
        counts = numbered.groupBy("_file").agg(F.count(F.lit(1)).alias("_n"))
        offsets = counts.select(
            "_file", F.coalesce(F.sum("_n").over(Window.orderBy("_file").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off")
        )
        numbered = numbered.join(F.broadcast(offsets), "_file").withColumn("line_no", (F.col("_off") + F.col("_pos")).cast("long"))
    return nan_as_null(numbered.select(*[typed(f) if f.name != "line_no" or has_line_no else F.col("line_no") for f in EXPORT_SCHEMA.fields]))
