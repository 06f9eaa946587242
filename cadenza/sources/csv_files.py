"""Headed CSV output of recommendation lists.

Text is quoted with doubled inner quotes (RFC 4180) and read back in
multi-line mode, so commas, quotes, line breaks and non-Latin text survive a
round trip; NULL is an empty field and the empty string is `""`.

A new export replaces the earlier one in its folder; `read_csv` can still read any
earlier one by time (see `published`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.sources.published import publish, version_at

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "nullValue": "",
    # Spark trims text on write unless told not to; outer spaces are data.
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str, at: dt.datetime | None = None) -> bool:
    """Make `df` the headed CSV files in `folder`; nothing when it has no rows.

    Returns whether anything was written. The version counts as made `at` that time.
    """
    if df.isEmpty():
        return False
    publish(df.sparkSession, folder, lambda path: df.write.options(**CSV_OPTIONS).csv(path), at)
    return True


# A quoted empty field is read as this marker and turned back into "", since
# Spark would otherwise read it as the NULL an unquoted empty field stands for.
EMPTY_MARK = "\u0000"


def read_csv(spark: SparkSession, folder: str, schema: str, at: dt.datetime | None = None) -> DataFrame | None:
    """What was written last, or last by the time `at`, read under a declared schema."""
    version = version_at(spark, folder, at)
    if version is None:
        return None
    df = spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", EMPTY_MARK).csv(version[0])
    return df.select(
        *[
            F.when(F.col(f.name) == EMPTY_MARK, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
            if isinstance(f.dataType, T.StringType)
            else F.col(f.name)
            for f in df.schema.fields
        ]
    )
