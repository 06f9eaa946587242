"""Turning the raw export into a catalog with one row per track.

Steps, in this order of meaning:
1. drop lines lacking a track name, artist or genre;
2. fill missing features with the median over all kept lines (repeated
   tracks and out-of-range values count);
3. keep each track's first line (lowest line_no), which fixes its genre;
4. clip the unit-range features to [0, 1];
then number the tracks 0..N-1 in line order.

Filling is a per-row constant substitution, so it commutes with step 3 and is
applied after it, on one row per track instead of every line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.functions.numeric import clip_unit, exact_ratio
from cadenza.functions.quantiles import approx_quantile, exact_quantiles
from cadenza.operators.ordinal import dense_ordinal
from cadenza.schema import CATALOG_COLUMNS, FEATURES, REQUIRED_TEXT, UNIT_FEATURES
from cadenza.session import durable

_LINE_COLUMNS = [c for c in CATALOG_COLUMNS if c not in ("track_id", "row_no")]


def drop_incomplete(lines: DataFrame) -> DataFrame:
    """Step 1: lines with a track name, artist and genre."""
    return lines.na.drop(subset=REQUIRED_TEXT)


def median_fill_values(kept: DataFrame, features: list[str] = FEATURES, approx: bool = False) -> DataFrame:
    """Step 2's fill values: one row with `median_<feature>` per feature.

    Exact medians come from distributed selection (no column is gathered in
    one task); the approximate ones from a one-pass sketch.
    """
    if approx:
        return kept.agg(*[approx_quantile(F.col(f), 0.5).alias(f"median_{f}") for f in features])
    medians = exact_quantiles(kept, features, [0.5])
    row = [medians[(f, 0.5)] for f in features]
    return kept.sparkSession.createDataFrame([row], ", ".join(f"median_{f} double" for f in features))


def first_line_per_track(lines: DataFrame, columns: list[str] = _LINE_COLUMNS) -> DataFrame:
    """Step 3: each track_id's line with the lowest line_no.

    A min over a struct led by line_no is aggregated map-side, so a track
    filling a large share of the export never lands whole in one task.
    """
    first = lines.groupBy("track_id").agg(F.min(F.struct(*columns)).alias("_first"))
    return first.select("track_id", *[F.col(f"_first.{c}").alias(c) for c in columns])


def fill_features(df: DataFrame, fill_values: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Replace NULL features by the one-row fill values (broadcast)."""
    joined = df.crossJoin(F.broadcast(fill_values))
    filled = {f: F.coalesce(F.col(f), F.col(f"median_{f}")).alias(f) for f in features}
    return joined.select(*[filled.get(c, F.col(c)) for c in df.columns])


def clip_unit_features(df: DataFrame, features: list[str] = UNIT_FEATURES) -> DataFrame:
    """Step 4: clip the unit-range features, keeping NULLs."""
    return df.select(*[clip_unit(F.col(c)).alias(c) if c in features else F.col(c) for c in df.columns])


def track_numbers(kept: DataFrame) -> DataFrame:
    """(track_id, row_no): the tracks numbered 0..N-1 by their first line."""
    firsts = durable(kept.groupBy("track_id").agg(F.min("line_no").alias("line_no")))
    return dense_ordinal(firsts, "line_no").select("track_id", "row_no")


def unclipped_catalog(lines: DataFrame, fill_values: DataFrame) -> DataFrame:
    """The catalog after steps 1 to 3: one numbered row per track, before clipping.

    Copies of a line change nothing here. Tracks are numbered by their ids and line
    numbers alone, so whole lines are shuffled once, to find the first of each track.
    """
    kept = drop_incomplete(lines)
    return fill_features(first_line_per_track(kept).join(track_numbers(kept), "track_id"), fill_values)


def clipped_catalog(unclipped: DataFrame) -> DataFrame:
    """The clean catalog from its rows before clipping."""
    return clip_unit_features(unclipped).select(*CATALOG_COLUMNS)


def clean_catalog(lines: DataFrame, approx_medians: bool = False) -> DataFrame:
    """The clean catalog from ingested export lines (one row per line_no)."""
    fill_values = median_fill_values(drop_incomplete(lines), approx=approx_medians)
    return clipped_catalog(unclipped_catalog(lines, fill_values))


def range_audit(unclipped: DataFrame, features: list[str] = UNIT_FEATURES) -> DataFrame:
    """Per unit-range feature: values outside [0, 1] before clipping, min, max."""
    aggs: list[Column] = []
    for f in features:
        c = F.col(f)
        aggs += [
            F.count_if((c < 0) | (c > 1)).alias(f"{f}__out"),
            F.min(c).alias(f"{f}__min"),
            F.max(c).alias(f"{f}__max"),
        ]
    wide = unclipped.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("feature"),
                    F.col(f"{f}__out").cast("long").alias("out_of_range"),
                    F.col(f"{f}__min").alias("min"),
                    F.col(f"{f}__max").alias("max"),
                )
                for f in features
            ]
        )
    ).alias("r")
    return wide.select(stacked).select("r.*")


def cleaning_report(lines: DataFrame, fill_values: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """What cleaning did, as (item, value) rows, given the medians it filled in.

    rows_in, dropped_missing, dropped_duplicates, rows_out and pct_removed,
    then filled_<feature> (NULLs replaced) and median_<feature> (the fill).
    """
    kept_flag = F.col("track_name").isNotNull() & F.col("track_artist").isNotNull() & F.col("playlist_genre").isNotNull()
    counts = lines.agg(
        F.count(F.lit(1)).alias("rows_in"),
        F.count_if(~kept_flag).alias("dropped_missing"),
        F.count_distinct(F.when(kept_flag, F.col("track_id"))).alias("rows_out"),
        *[F.count_if(kept_flag & F.col(f).isNull()).alias(f"filled_{f}") for f in features],
    )
    wide = counts.crossJoin(fill_values).select(
        "*",
        (F.col("rows_in") - F.col("dropped_missing") - F.col("rows_out")).alias("dropped_duplicates"),
        exact_ratio((F.col("rows_in") - F.col("rows_out")) * 100, F.col("rows_in"), 1).alias("pct_removed"),
    )
    items = ["rows_in", "dropped_missing", "dropped_duplicates", "rows_out", "pct_removed"]
    for f in features:
        items += [f"filled_{f}", f"median_{f}"]
    stacked = F.explode(
        F.array(*[F.struct(F.lit(i).alias("item"), F.col(i).cast("double").alias("value")) for i in items])
    ).alias("r")
    return wide.select(stacked).select("r.*")
