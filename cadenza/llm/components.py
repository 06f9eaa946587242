"""Connected components of a table of links.

Each round links every node to the smallest node it can see (a large-star and a
small-star step), which turns each component into a star around its smallest
member in a number of rounds logarithmic in the component's size. Links that a task
reads together are brought to that form at once, which leaves few rounds to do. Rounds
are written to the shared folder, so lineage stays short. Minima are combined before
the shuffle, so a node with very many links costs no single task its neighbours.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import stored


LINKS_AT_ONCE = 1 << 20  # links that a task holds in memory


def smallest_reachable(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nodes of the links (a, b), and the smallest node each is connected to."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = place[: len(a)], place[len(a) :]
    root = np.arange(len(nodes))
    while (root[x] != root[y]).any():
        p, q = root[x], root[y]
        np.minimum.at(root, np.maximum(p, q), np.minimum(p, q))
        while (root != root[root]).any():
            root = root[root]
    return nodes, nodes[root]


def _shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replaces a task's links by one from each node to the smallest it reaches."""

    def short() -> pa.RecordBatch:
        nodes, root = smallest_reachable(*(np.concatenate([x.column(k).to_numpy() for x in held]) for k in (0, 1)))
        moved = nodes != root
        return pa.RecordBatch.from_arrays([pa.array(nodes[moved]), pa.array(root[moved])], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.num_rows for x in held) >= LINKS_AT_ONCE:
            yield short()
            held = []
    if held:
        yield short()


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """Hang each node's larger (or smaller) neighbours on its smallest neighbour."""
    if larger:
        sides = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    else:
        sides = edges
    low = sides.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    joined = sides.join(low, "a")
    if larger:
        return joined.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).where("a <> b")
    moved = joined.select(F.col("b").alias("a"), F.col("low").alias("b"))
    return moved.union(low.select("a", F.col("low").alias("b"))).where("a <> b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """Components of undirected links (a, b) of longs, in either order.

    Returns (node, component) for every node that has a link to another, where
    component is the smallest node reachable. Loops, nulls and repeated links
    change nothing; without links the result is empty.
    """
    edges = links.where("a <> b").select("a", "b")
    # The second time, a task reads what several tasks have shortened.
    for _ in range(2):
        edges = stored(edges.mapInArrow(_shortened, "a long, b long"), "links")
    mark = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        mark = now
        edges = stored(_stars(_stars(edges, larger=True), larger=False), "links")
