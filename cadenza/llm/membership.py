"""Finding or dropping documents by id without shuffling their texts.

A bitmap of fixed size marks the hashes of the wanted ids. It is small enough to send
to every task whatever the number of ids, and only documents that it marks, the wanted
ones and a few others, go through an exact join.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import stored

SLOTS = 1 << 23  # bits of the map
BUCKET = 1 << 15  # bits that Spark packs into one value


def slot(key: str) -> Column:
    """A key's place in the map."""
    return F.pmod(F.xxhash64(key), F.lit(SLOTS))


def marked(ids: DataFrame, key: str) -> np.ndarray:
    """The map of the ids in a column, as bytes."""
    bits = np.zeros(SLOTS // 8, dtype=np.uint8)
    place = slot(key) + 1
    found = ids.select(F.bitmap_bucket_number(place).alias("bucket"), F.bitmap_bit_position(place).alias("place"))
    for row in found.groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits")).collect():
        bits[(row.bucket - 1) * BUCKET // 8 : row.bucket * BUCKET // 8] = np.frombuffer(row.bits, dtype=np.uint8)
    return bits


def hits(bits: np.ndarray, slots: np.ndarray) -> np.ndarray:
    return (bits[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).astype(bool)


def without(docs: DataFrame, ids: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of `docs` whose key is not in `ids`; rows with a null key stay."""
    shared = docs.sparkSession.sparkContext.broadcast(marked(ids, key))

    @F.pandas_udf("boolean")
    def hit(slots: pd.Series) -> pd.Series:
        return pd.Series(hits(shared.value, slots.to_numpy()))

    tested = docs.withColumn("_hit", hit(slot(key)))
    kept = tested.where("NOT _hit").drop("_hit")
    return kept.unionByName(tested.where("_hit").drop("_hit").join(ids.select(key), key, "left_anti").select(*docs.columns))


def without_repeats(docs: DataFrame, key: str = "doc_id") -> DataFrame:
    """The rows of `docs`, with one row for each key and text; rows with a null key stay.
    Only texts whose key is repeated are shuffled."""
    repeated = stored(docs.where(F.col(key).isNotNull()).groupBy(key).count().where("count > 1").select(key), "repeated")
    if repeated.isEmpty():
        return docs
    again = docs.join(repeated, key, "left_semi").select(*docs.columns).dropDuplicates([key, "text"])
    return without(docs, repeated, key).unionByName(again)
