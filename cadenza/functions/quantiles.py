"""Quantile aggregates.

`exact_quantiles` computes whole-column quantiles exactly by
distributed selection, never gathering a column in one task; for quantiles per
group see `cadenza.operators.ranking`. `approx_quantile`
is the one-pass bounded-memory alternative: a sketch whose rank error is at
most count / accuracy.
"""

from __future__ import annotations

import math

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Rank error of 1 / 10_000 of the count: within the 0.1% the approximate
# cleaning allows and well within the 1% the approximate summary allows.
DEFAULT_ACCURACY = 10_000


def approx_quantile(col: Column, p: float, accuracy: int = DEFAULT_ACCURACY) -> Column:
    """A value of the column whose rank is within count / accuracy of p."""
    return F.percentile_approx(col, F.lit(p), F.lit(accuracy)).cast("double")


# Buckets per refinement pass of the exact selection below.
SELECT_BUCKETS = 1024
MAX_PASSES = 64


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float]) -> dict[tuple[str, float], float | None]:
    """Exact quantiles (linear interpolation between order statistics) of
    whole columns without gathering a column's values in one task.

    For each wanted order statistic the value range known to hold it is cut
    into equal-width buckets; one pass counts the values per bucket (with
    their minimum and maximum) by a partially aggregated groupBy, and the
    bucket holding the wanted rank becomes the next range. Passes repeat until
    every range holds a single value, typically two to four passes. Only
    bucket counts (columns x ranks x buckets rows) reach the Spark driver. The
    columns are kept while the passes read them.
    """
    df = df.select(*columns).persist(StorageLevel.MEMORY_AND_DISK)
    stats = df.agg(
        *[F.count(c).alias(f"n{i}") for i, c in enumerate(columns)],
        *[F.min(F.col(c).cast("double")).alias(f"lo{i}") for i, c in enumerate(columns)],
        *[F.max(F.col(c).cast("double")).alias(f"hi{i}") for i, c in enumerate(columns)],
    ).first()
    # target: (column index, 0-based rank) -> [low, high, values below low, value]
    targets: dict[tuple[int, int], list] = {}
    wanted: dict[tuple[str, float], tuple[int, int, int, float]] = {}
    for i, c in enumerate(columns):
        n = stats[f"n{i}"]
        for p in probs:
            if not n:
                continue
            h = (n - 1) * p
            lo_r, hi_r = int(math.floor(h)), int(math.ceil(h))
            wanted[(c, p)] = (i, lo_r, hi_r, h - lo_r)
            for r in (lo_r, hi_r):
                targets.setdefault((i, r), [stats[f"lo{i}"], stats[f"hi{i}"], 0, None])
    values = df.select(F.explode(F.array(*[F.struct(F.lit(i).alias("c"), F.col(c).cast("double").alias("v")) for i, c in enumerate(columns)])).alias("_e")).select("_e.c", "_e.v").where(F.col("v").isNotNull())
    for _ in range(MAX_PASSES):
        open_targets = {k: t for k, t in targets.items() if t[3] is None}
        for k, t in open_targets.items():
            if t[0] == t[1]:
                t[3] = t[0]
        open_targets = {k: t for k, t in open_targets.items() if t[3] is None}
        if not open_targets:
            break
        # Targets of one column sharing a range share the pass's histogram.
        ranges = sorted({(k[0], t[0], t[1]) for k, t in open_targets.items()})
        spec = values.sparkSession.createDataFrame([(j, c, lo, hi) for j, (c, lo, hi) in enumerate(ranges)], "rid int, c int, lo double, hi double")
        width = (F.col("hi") - F.col("lo")) / F.lit(SELECT_BUCKETS)
        bucket = F.least(F.floor((F.col("v") - F.col("lo")) / width), F.lit(SELECT_BUCKETS - 1)).cast("int")
        hist = (
            values.join(F.broadcast(spec), "c")
            .where((F.col("v") >= F.col("lo")) & (F.col("v") <= F.col("hi")))
            .groupBy("rid", bucket.alias("b"))
            .agg(F.count(F.lit(1)).alias("n"), F.min("v").alias("bmin"), F.max("v").alias("bmax"))
            .toPandas()
        )
        by_range = {rid: g.sort_values("b") for rid, g in hist.groupby("rid")}
        index = {r: j for j, r in enumerate(ranges)}
        for (c, r), t in open_targets.items():
            g = by_range[index[(c, t[0], t[1])]]
            before = t[2]
            for row in g.itertuples(index=False):
                if r < before + row.n:
                    t[0], t[1], t[2] = float(row.bmin), float(row.bmax), before
                    break
                before += row.n
    df.unpersist()
    out: dict[tuple[str, float], float | None] = {}
    for c in columns:
        for p in probs:
            if (c, p) not in wanted:
                out[(c, p)] = None
                continue
            i, lo_r, hi_r, frac = wanted[(c, p)]
            a, b = targets[(i, lo_r)][3], targets[(i, hi_r)][3]
            out[(c, p)] = a + frac * (b - a) if frac else a
    return out
