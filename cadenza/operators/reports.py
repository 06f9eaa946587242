"""Distribution and relationship reports over the clean catalog: histograms,
correlations, box-plot statistics and grid counts. Each returns the numbers a
chart would draw, as a table."""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.quantiles import exact_quantiles
from cadenza.operators.ranking import group_quantiles
from cadenza.schema import FEATURES


def histogram(df: DataFrame, column: str, bins: int, with_median: bool = False) -> DataFrame:
    """Equal-width bins over [min, max] of the non-NULL values.

    Bin i (1-based) covers [lo_i, hi_i) with edges lo + i * step; the maximum
    falls in the last bin, and a constant column is widened by 0.5 each way.
    A value is placed by the same edges the output reports, so counts and
    edges agree even where floating division lands on an edge. Every bin is
    returned, empty ones with n = 0.
    """
    v = F.col(column)
    values = df.where(v.isNotNull()).select(v.cast("double").alias("v"))
    median = [F.lit(exact_quantiles(values, ["v"], [0.5])[("v", 0.5)]).cast("double").alias("median")] if with_median else []
    stats = values.agg(F.min("v").alias("_min"), F.max("v").alias("_max"), F.avg("v").alias("mean"), *median).where(
        F.col("_min").isNotNull()
    )
    lo = F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min"))
    hi = F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max"))
    bounds = stats.select("*", lo.alias("lo0"), hi.alias("hi0")).withColumn("step", (F.col("hi0") - F.col("lo0")) / bins)

    def edge(i: Column) -> Column:
        return F.when(i >= bins, F.col("hi0")).otherwise(F.col("lo0") + i * F.col("step"))

    guess = F.least(F.greatest(F.floor((F.col("v") - F.col("lo0")) / F.col("step")), F.lit(0)), F.lit(bins - 1)).cast("int")
    placed = values.crossJoin(F.broadcast(bounds.select("lo0", "hi0", "step"))).withColumn("_g", guess)
    idx = (
        F.when(F.col("v") < edge(F.col("_g")), F.col("_g") - 1)
        .when((F.col("_g") < bins - 1) & (F.col("v") >= edge(F.col("_g") + 1)), F.col("_g") + 1)
        .otherwise(F.col("_g"))
    )
    counts = placed.select((idx + 1).alias("bin")).groupBy("bin").agg(F.count(F.lit(1)).alias("n"))
    extra = ["mean", "median"] if with_median else ["mean"]
    all_bins = bounds.select(F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"), "lo0", "hi0", "step", *extra)
    return (
        all_bins.join(counts, "bin", "left")
        .select(
            F.col("bin").cast("int").alias("bin"),
            edge(F.col("bin") - 1).alias("lo"),
            edge(F.col("bin")).alias("hi"),
            F.coalesce("n", F.lit(0)).cast("long").alias("n"),
            *extra,
        )
    )


def _pearson(a: str, b: str) -> Column:
    r = F.try_divide(F.regr_sxy(F.col(b), F.col(a)), F.sqrt(F.regr_sxx(F.col(b), F.col(a)) * F.regr_syy(F.col(b), F.col(a))))
    if a == b:
        return F.when(F.regr_sxx(F.col(a), F.col(a)) > 0, F.lit(1.0))
    return r


def correlation_matrix(catalog: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """(a, b, r) for every ordered pair, diagonal included. NULL where a
    column is constant over the rows where both are present."""
    pairs = [(a, a) for a in features] + list(combinations(features, 2))
    wide = catalog.agg(*[_pearson(a, b).alias(f"{a}__{b}") for a, b in pairs])
    rows = []
    for a, b in pairs:
        rows.append(F.struct(F.lit(a).alias("a"), F.lit(b).alias("b"), F.col(f"{a}__{b}").alias("r")))
        if a != b:
            rows.append(F.struct(F.lit(b).alias("a"), F.lit(a).alias("b"), F.col(f"{a}__{b}").alias("r")))
    return wide.select(F.explode(F.array(*rows)).alias("_r")).select("_r.*")


def top_correlations(matrix: DataFrame, features: list[str] = FEATURES, top: int = 3) -> DataFrame:
    """The strongest pairs (a before b in feature order), sign kept."""
    order = F.create_map(*[x for i, f in enumerate(features) for x in (F.lit(f), F.lit(i))])
    ranked = matrix.select("a", "b", "r", order[F.col("a")].alias("ia"), order[F.col("b")].alias("ib")).where(
        (F.col("ia") < F.col("ib")) & F.col("r").isNotNull()
    )
    w = Window.orderBy(F.desc(F.abs("r")), "ia", "ib")
    return ranked.select(F.row_number().over(w).cast("int").alias("rank"), "a", "b", "r").where(F.col("rank") <= top)


def box_stats(catalog: DataFrame, feature: str = "energy", group: str = "playlist_genre") -> DataFrame:
    """Quartiles, whiskers within 1.5 IQR and outlier count per group."""
    quart = group_quantiles(catalog, group, feature, {"q1": 0.25, "median": 0.5, "q3": 0.75})
    iqr = F.col("q3") - F.col("q1")
    fences = quart.select("*", iqr.alias("iqr"), (F.col("q1") - 1.5 * iqr).alias("_lf"), (F.col("q3") + 1.5 * iqr).alias("_uf"))
    v = F.col(feature)
    whiskers = (
        catalog.select(group, feature)
        .join(fences, group)
        .groupBy(group)
        .agg(F.min(F.when(v >= F.col("_lf"), v)).alias("lower_whisker"), F.max(F.when(v <= F.col("_uf"), v)).alias("upper_whisker"))
    )
    outliers = (
        catalog.select(group, feature)
        .join(whiskers, group)
        .groupBy(group)
        .agg(F.count_if((v < F.col("lower_whisker")) | (v > F.col("upper_whisker"))).alias("n_outliers"))
    )
    return fences.join(whiskers, group).join(outliers, group).select(
        group, "q1", "median", "q3", "lower_whisker", "upper_whisker", F.col("n_outliers").cast("long")
    )


def grid_bin(col: Column, cells: int = 20) -> Column:
    """1-based cell of a unit-range value; 1.0 lands in the last cell."""
    return F.least(F.floor(col * cells) + 1, F.lit(cells)).cast("int")


def density_by_genre(catalog: DataFrame, cells: int = 20) -> DataFrame:
    """Tracks per (genre, energy cell, danceability cell)."""
    return (
        catalog.select("playlist_genre", grid_bin(F.col("energy"), cells).alias("x_bin"), grid_bin(F.col("danceability"), cells).alias("y_bin"))
        .groupBy("playlist_genre", "x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def grid_mean_popularity(catalog: DataFrame, cells: int = 20) -> DataFrame:
    """Tracks and mean popularity per (valence cell, acousticness cell)."""
    return (
        catalog.select(grid_bin(F.col("valence"), cells).alias("x_bin"), grid_bin(F.col("acousticness"), cells).alias("y_bin"), "track_popularity")
        .groupBy("x_bin", "y_bin")
        .agg(F.count(F.lit(1)).alias("n"), F.avg("track_popularity").alias("mean_popularity"))
    )


def genre_median_order(catalog: DataFrame, feature: str = "energy") -> DataFrame:
    """Genres ranked by descending median of a feature."""
    med = group_quantiles(catalog, "playlist_genre", feature, {f"median_{feature}": 0.5})
    w = Window.orderBy(F.desc(f"median_{feature}"), F.asc("playlist_genre"))
    return med.select("playlist_genre", f"median_{feature}", F.row_number().over(w).cast("int").alias("rank"))
