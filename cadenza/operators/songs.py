"""Versions of one song that the catalog holds under several track ids."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def name_key(name: str) -> str:
    """A name without outer white space, in lower case and with composed accents."""
    return unicodedata.normalize("NFC", unicodedata.normalize("NFC", name).strip().lower())


def name_keys(names: pd.Series) -> pd.Series:
    return names.map(name_key, na_action="ignore")


def song_versions(tracks: DataFrame) -> DataFrame:
    """Per catalog track: song_id, the track_id of its song's main version, the number of
    versions, and whether it is the main one.

    Tracks are one song if title and artist have the same keys. The main version is the
    most popular, then the first. Versions are counted by a map-side aggregate, so a song
    with very many is no one task's.
    """
    key = F.pandas_udf(name_keys, "string")
    keyed = tracks.select("track_id", "row_no", "track_popularity", key("track_name").alias("title"), key("track_artist").alias("artist"))
    first = F.struct(F.coalesce("track_popularity", F.lit(float("-inf"))), -F.col("row_no"), "track_id")
    songs = keyed.groupBy("title", "artist").agg(F.count("*").alias("versions"), F.max(first)["track_id"].alias("song_id"))
    return keyed.join(songs, ["title", "artist"]).select("track_id", "song_id", "versions", (F.col("track_id") == F.col("song_id")).alias("is_main"))
