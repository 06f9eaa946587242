"""Rankings of large groups, and lists of any length cut from them.

A group is ranked in steps: a step is any value that never falls along the
order, so rows are sorted only within a step, and the sizes of the earlier
steps are added. No task sorts a whole group.

Requests then read their lists by ranges of ranks. The ranking is cut into
parts of PART_ROWS ranks and each request is joined to the parts its own list
reaches, so one request for a million rows costs the others nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.operators.ordinal import even_buckets

PART_ROWS = 64


def _before(total: str, group: list[str], step: str) -> Column:
    """Sum of a column over the earlier steps of a group."""
    earlier = Window.partitionBy(*group).orderBy(step).rowsBetween(Window.unboundedPreceding, -1)
    return F.coalesce(F.sum(total).over(earlier), F.lit(0))


def with_rank(df: DataFrame, group: list[str], step: Column, order: list[Column], out: str) -> DataFrame:
    """Add `out`, the rank from 1 of each row in its group (non-null columns; all
    rows are one group if there are none)."""
    stepped = df.withColumn("_step", step)
    sizes = stepped.groupBy(*group, "_step").agg(F.count(F.lit(1)).alias("_size"))
    offsets = sizes.select(*group, "_step", _before("_size", group, "_step").alias("_before"))
    within = F.row_number().over(Window.partitionBy(*group, "_step").orderBy(*order))
    return stepped.withColumn("_within", within).join(offsets, [*group, "_step"]).withColumn(out, F.col("_before") + F.col("_within")).drop("_step", "_before", "_within")


def first_ranks(requests: DataFrame, ranked: DataFrame, group: list[str], length: str, rank: str) -> DataFrame:
    """Each request with the rows of its group whose rank is at most its `length`."""
    parts = F.sequence(F.lit(0).cast("long"), F.floor((F.col(length) - 1) / PART_ROWS))
    asked = requests.where(F.col(length) > 0).withColumn("_part", F.explode(parts))
    held = ranked.withColumn("_part", F.floor((F.col(rank) - 1) / PART_ROWS))
    return asked.join(held, [*group, "_part"]).where(F.col(rank) <= F.col(length)).drop("_part")


def group_quantiles(df: DataFrame, group: str, column: str, quantiles: dict[str, float]) -> DataFrame:
    """One row per group with the exact quantiles of a column, interpolated between
    neighbouring values; null for groups without values.

    Equal values are counted first, and the counts are added up in steps, so no
    task holds all distinct values of a group."""
    counts = df.groupBy(group, F.col(column).cast("double").alias("_value")).agg(F.count(column).alias("_n"))
    stepped = even_buckets(counts, "_value", "_step")
    sizes = stepped.groupBy(group, "_step").agg(F.sum("_n").alias("_size"))
    offsets = sizes.select(group, "_step", _before("_size", [group], "_step").alias("_before"), F.sum("_size").over(Window.partitionBy(group)).alias("_all"))
    upto = F.sum("_n").over(Window.partitionBy(group, "_step").orderBy("_value"))
    placed = stepped.withColumn("_upto", upto).join(offsets, [group, "_step"]).withColumn("_end", F.col("_before") + F.col("_upto"))

    def value_at(place: Column) -> Column:
        return F.max(F.when((place >= F.col("_end") - F.col("_n")) & (place < F.col("_end")), F.col("_value")))

    found, wanted = [], []
    for name, share in quantiles.items():
        place = (F.col("_all") - 1) * F.lit(share)
        found += [value_at(F.floor(place)).alias(f"_low_{name}"), value_at(F.ceil(place)).alias(f"_high_{name}")]
        low, high = F.col(f"_low_{name}"), F.col(f"_high_{name}")
        between = (F.ceil(place) - place) * low + (place - F.floor(place)) * high
        wanted.append(F.when(low == high, low).otherwise(between).alias(name))
    return placed.groupBy(group).agg(F.max("_all").alias("_all"), *found).select(group, *wanted)
