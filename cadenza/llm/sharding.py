"""Shards for documents, drawn down a weighted tree of regions, racks and shards.

A document descends the tree from the top. At each level every child makes a draw
from a hash of the document's id and the child's path, divided by the child's weight
(the shards below it), and the best draw wins, so each shard gets its share and a
document's place depends on its id and the tree alone. A draw does not depend on the
other children. When a subtree's weight grows, documents move into that subtree and
nowhere else, and when a shard opens a region of its own, they move into that shard
alone.

Null texts count as empty. A null id is placed like any other value. Repeated rows
share a shard and get a slot each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Shards by region and rack.
Tree = list[list[list[int]]]

ROWS_PER_BUCKET = 100_000  # rows of one shard that are numbered together, about


def tree_of(shards: int, racks: int = 2, per_rack: int = 2) -> Tree:
    """A tree with shards 0 to `shards` - 1, filled region by region."""
    ids = list(range(shards))
    full = [ids[i : i + per_rack] for i in range(0, shards, per_rack)]
    return [full[i : i + racks] for i in range(0, len(full), racks)]


def with_new_region(tree: Tree, shard: int) -> Tree:
    """The tree with one more shard, in a region of its own."""
    return [*tree, [[shard]]]


def _draw(key: Column, path: str, weight: int) -> Column:
    """An exponential waiting time with the weight as its rate; the shortest wins."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(path)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
    return -F.ln(uniform) / F.lit(float(weight))


def _winner(key: Column, paths: list[str], weights: list[int]) -> Column:
    """Index of the child whose draw wins."""
    if len(paths) == 1:
        return F.lit(0)
    draws = [F.struct(_draw(key, p, w).alias("draw"), F.lit(i).alias("child")) for i, (p, w) in enumerate(zip(paths, weights))]
    return F.least(*draws)["child"]


def _chosen(index: Column, values: list[Column]) -> Column:
    """The value at an index; only that value is computed."""
    out = values[-1]
    for i in range(len(values) - 2, -1, -1):
        out = F.when(index == i, values[i]).otherwise(out)
    return out


def place(key: Column, tree: Tree) -> Column:
    """The shard of a key."""
    regions = []
    for r, region in enumerate(tree):
        racks = [
            _chosen(_winner(key, [f"shard {s}" for s in rack], [1] * len(rack)), [F.lit(s) for s in rack]) for rack in region
        ]
        regions.append(_chosen(_winner(key, [f"rack {r}/{k}" for k in range(len(region))], [len(k) for k in region]), racks))
    return _chosen(_winner(key, [f"region {r}" for r in range(len(tree))], [sum(map(len, r)) for r in tree]), regions)


def numbered(placed: DataFrame, order: str) -> DataFrame:
    """Adds `slot`, which counts each shard's rows from 0 without gaps.

    Shards are cut into buckets by a hash of the `order` column, and rows are
    numbered within a bucket from where the buckets before it end, so no task
    sorts a whole shard.
    """
    buckets = max(1, placed.count() // ROWS_PER_BUCKET)
    cut = placed.withColumn("bucket", F.pmod(F.xxhash64(order, F.lit("slot")), F.lit(buckets)))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        cut.groupBy("shard", "bucket").agg(F.count("*").alias("n"))
        .select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    )
    within = F.row_number().over(Window.partitionBy("shard", "bucket").orderBy(order))
    return cut.withColumn("within", within).join(starts, ["shard", "bucket"]).withColumn("slot", F.col("start") + F.col("within") - 1).drop("bucket", "within", "start")


def shard_documents(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, size (UTF-8 bytes plus one),
    text_crc32, the law that placement follows, shard, slot, and the shard that the
    row would have in the grown tree."""
    text = F.coalesce("text", F.lit(""))
    placed = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.lit("key").alias("law"),
        place(F.col("doc_id"), tree).cast("int").alias("shard"),
        place(F.col("doc_id"), grown).cast("int").alias("grown_shard"),
    )
    return numbered(placed, "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
