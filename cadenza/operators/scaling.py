"""Standardising features to z-scores, with reusable scaler state."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.schema import FEATURE_WEIGHTS, FEATURES, z


def select_features(df: DataFrame, features: list[str] | None = None, keys: tuple[str, ...] = ("track_id",)) -> DataFrame:
    """Project key columns and a feature list, failing on absent features."""
    features = list(features or FEATURES)
    missing = [f for f in features if f not in df.columns]
    if missing:
        raise ValueError(f"features not in the table: {', '.join(missing)}")
    return df.select(*keys, *features)


def fit_scaler(catalog: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """One row per fit: `mean_<f>`, `sd_<f>` (population) and `scale_<f>`
    (the deviation, or 1 where it is 0)."""
    aggs = []
    for f in features:
        aggs += [F.avg(f).alias(f"mean_{f}"), F.stddev_pop(f).alias(f"sd_{f}")]
    stats = catalog.agg(*aggs)
    return stats.select(
        "*",
        *[F.when(F.col(f"sd_{f}") == 0, F.lit(1.0)).otherwise(F.col(f"sd_{f}")).alias(f"scale_{f}") for f in features],
    )


def scaler_state(wide_state: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Scaler state in long form: (feature, mean, scale)."""
    stacked = F.explode(
        F.array(
            *[
                F.struct(F.lit(f).alias("feature"), F.col(f"mean_{f}").alias("mean"), F.col(f"scale_{f}").alias("scale"))
                for f in features
            ]
        )
    ).alias("s")
    return wide_state.select(stacked).select("s.*")


def apply_scaler(catalog: DataFrame, wide_state: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Add `z_<f>` = (x - mean) / scale. A feature whose deviation is 0 gets
    exactly 0 rather than x - mean, which can carry rounding noise."""
    joined = catalog.crossJoin(F.broadcast(wide_state))
    zs = [
        F.when(F.col(f"sd_{f}") == 0, F.lit(0.0)).otherwise((F.col(f) - F.col(f"mean_{f}")) / F.col(f"scale_{f}")).alias(z(f))
        for f in features
    ]
    return joined.select(*catalog.columns, *zs)


def feature_stats(catalog: DataFrame, features: list[str] = FEATURES) -> DataFrame:
    """Per feature before scaling: min, max, mean and sample deviation."""
    aggs = []
    for f in features:
        aggs += [F.min(f).alias(f"{f}__min"), F.max(f).alias(f"{f}__max"), F.avg(f).alias(f"{f}__mean"), F.stddev_samp(f).alias(f"{f}__std")]
    wide = catalog.agg(*aggs)
    stacked = F.explode(
        F.array(
            *[
                F.struct(
                    F.lit(f).alias("feature"),
                    F.col(f"{f}__min").cast("double").alias("min"),
                    F.col(f"{f}__max").cast("double").alias("max"),
                    F.col(f"{f}__mean").alias("mean"),
                    F.col(f"{f}__std").alias("std"),
                )
                for f in features
            ]
        )
    ).alias("s")
    return wide.select(stacked).select("s.*")


def weighted_z(df: DataFrame, weights: dict[str, float] = FEATURE_WEIGHTS, features: list[str] = FEATURES) -> DataFrame:
    """Multiply each z-score by the square root of its feature weight."""
    return df.select(
        *[
            (F.col(c) * F.lit(weights[c[2:]] ** 0.5)).alias(c) if c.startswith("z_") and c[2:] in weights else F.col(c)
            for c in df.columns
        ]
    )
