"""Genre of a track predicted from its audio features alone.

The model is linear discriminant analysis: every genre has a mean, all share one
covariance, and commoner genres are likelier. It needs only counts, sums and products of
the features, so one pass collects them for every genre and fold, and the model that a
fold is tested with comes from the sums of the other folds.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.schema import Z_FEATURES

RIDGE = 1e-6  # added to each variance, so that constant features do no harm


def fold_sums(tracks: DataFrame, features: list[str] = Z_FEATURES) -> pd.DataFrame:
    """Per fold and genre: n, the sum of every feature and of every product of two."""
    pairs = [(a, b) for i, a in enumerate(features) for b in features[i:]]
    return (
        tracks.groupBy("fold", "playlist_genre")
        .agg(F.count("*").alias("n"), *[F.sum(a).alias(a) for a in features], *[F.sum(F.col(a) * F.col(b)).alias(f"{a}*{b}") for a, b in pairs])
        .toPandas()
    )


def discriminants(sums: pd.DataFrame, features: list[str] = Z_FEATURES) -> tuple[list[str], np.ndarray]:
    """Genres in order, and a row of weights for each, the last one constant: the genre
    with the highest weighted sum is the prediction."""
    by_genre = sums.drop(columns="fold").groupby("playlist_genre").sum().sort_index()
    n = by_genre["n"].to_numpy(dtype=float)
    means = by_genre[features].to_numpy() / n[:, None]
    products = np.zeros((len(features), len(features)))
    for i, a in enumerate(features):
        for j, b in enumerate(features[i:], start=i):
            products[i, j] = products[j, i] = by_genre[f"{a}*{b}"].sum()
    covariance = (products - (means * n[:, None]).T @ means) / n.sum() + RIDGE * np.eye(len(features))
    weights = np.linalg.solve(covariance, means.T).T
    constant = np.log(n / n.sum()) - (weights * means).sum(1) / 2
    return list(by_genre.index), np.column_stack([weights, constant])


def predict_genres(tracks: DataFrame, folds: int = 5, features: list[str] = Z_FEATURES) -> DataFrame:
    """track_id, fold (row_no modulo `folds`), playlist_genre and predicted_genre per
    track, each predicted by a model that learned from the other folds only. With tracks
    in a single fold there is nothing to learn from, and the prediction is null."""
    placed = tracks.select("track_id", (F.col("row_no") % folds).cast("int").alias("fold"), "playlist_genre", *features)
    sums = fold_sums(placed, features)
    models = {f: discriminants(sums[sums["fold"] != f], features) for f in sums["fold"].unique() if (sums["fold"] != f).any()}

    @F.pandas_udf("string")
    def predicted(fold: pd.Series, *values: pd.Series) -> pd.Series:
        x = np.column_stack([*values, np.ones(len(fold))])
        out = pd.Series([None] * len(fold), dtype=object)
        for f, (genres, weights) in models.items():
            own = (fold == f).to_numpy()
            out[own] = np.array(genres, dtype=object)[np.argmax(x[own] @ weights.T, axis=1)]
        return out

    return placed.select("track_id", "fold", "playlist_genre", predicted("fold", *features).alias("predicted_genre"))


def shares_right(predictions: DataFrame) -> DataFrame:
    """Tracks and share predicted right per genre, and over all (genre null)."""
    right = F.avg((F.col("playlist_genre") == F.col("predicted_genre")).cast("double"))
    return predictions.rollup("playlist_genre").agg(F.count("*").alias("tracks"), right.alias("share_right"))
