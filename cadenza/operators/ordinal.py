"""Dense 0..N-1 numbering of rows in the order of a unique key.

A global row_number() window would pull every row into one task. Instead the
rows are cut into buckets of about equal size at approximate quantiles of the
key, numbered inside each bucket, and each bucket's offset is the row count of
all earlier buckets (one small row per bucket). A few keys far from all others
do not change how evenly the buckets fill.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows per bucket aimed for; a bucket is one window partition.
ROWS_PER_BUCKET = 1_000_000
MAX_BUCKETS = 1024


def even_buckets(df: DataFrame, key: str, out: str = "_bucket") -> DataFrame:
    """Add `out`, a bucket number that never falls as the numeric `key` rises.
    Equal keys share a bucket; null keys get a bucket of their own."""
    shares = F.lit(np.arange(MAX_BUCKETS) / MAX_BUCKETS)
    n, cuts = df.agg(F.count(F.lit(1)), F.percentile_approx(F.col(key).cast("double"), shares, F.lit(10 * MAX_BUCKETS))).first()
    buckets = max(df.sparkSession.sparkContext.defaultParallelism, -(-n // ROWS_PER_BUCKET))
    chosen = {c for c in (cuts or [])[:: max(1, MAX_BUCKETS // buckets)] if math.isfinite(c)}
    splits = [-math.inf, *sorted(chosen or {0.0}), math.inf]
    double_key = f"{out}_key"
    cut = Bucketizer(splits=splits, inputCol=double_key, outputCol=out, handleInvalid="keep")
    return cut.transform(df.withColumn(double_key, F.col(key).cast("double"))).withColumn(out, F.coalesce(F.col(out).cast("int"), F.lit(-1))).drop(double_key)


def dense_ordinal(df: DataFrame, key: str, out: str = "row_no") -> DataFrame:
    """Add `out`, numbering rows 0..N-1 by ascending unique `key`."""
    with_bucket = even_buckets(df, key)
    counts = with_bucket.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_bucket",
        (F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1))).alias("_offset"),
    ).fillna(0, subset=["_offset"])
    numbered = with_bucket.withColumn("_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(key)) - 1)
    return numbered.join(F.broadcast(offsets), "_bucket").withColumn(
        out, (F.col("_offset") + F.col("_local")).cast("long")
    ).drop("_bucket", "_offset", "_local")
