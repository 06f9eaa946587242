"""Near-duplicate embeddings by a join on subspaces.

Unit vectors with cosine c are at a squared distance of 2 - 2c. Rotated and split into
blocks of coordinates, a pair within that distance is within its proportional share in
at least one block, so each block is range-joined under its share and the union of
candidates is checked with the exact cosine. A block's range join compares vectors
whose first coordinates fall in the same slab or in neighbouring ones.

Only counts and a spanning forest of links leave a task, never the pairs themselves.
A pair within the budget in several blocks counts in the first. That needs each task
to see equal distances, so rotated coordinates are rounded to fixed-point numbers,
whose sums are exact in any order, and written down once.

Vectors that are null, empty or all zeros, or that hold null or non-finite components,
link with nothing. Vectors of unequal length never link. Equal vectors link like others.

The work grows with the pairs in neighbouring slabs. For vectors spread evenly over
many dimensions that is a fixed share of all pairs, as for any exact method. A vector is
sent once to each tile that it meets, so tiles are as large as a task can well hold, and
vectors travel in the type they came in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cadenza.llm.components import connected, smallest_reachable
from cadenza.llm.tables import stored

BLOCKS = 4
UNIT = 1 << 20  # fixed-point steps of a coordinate
TILE = 65536  # vectors of a slab that are compared in one place, about
STRIP, WIDTH = 256, 4096  # of them that are compared at a time
SEED = 7


def rotation(size: int) -> np.ndarray:
    """A random rotation of `size` dimensions, the same in every task."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def block_bounds(size: int) -> list[int]:
    parts = min(BLOCKS, size)
    return [size * b // parts for b in range(parts + 1)]


def component_type(vectors: DataFrame) -> str:
    """The NumPy type that holds the components of `embedding` as they are."""
    return "f4" if isinstance(vectors.schema["embedding"].dataType.elementType, T.FloatType) else "f8"


def unit_rows(x: np.ndarray) -> np.ndarray:
    """The rows of x as doubles of unit length."""
    x = x.astype(np.float64)
    x /= np.abs(x).max(1, keepdims=True)
    return x / np.linalg.norm(x, axis=1, keepdims=True)


def rotated(vectors: DataFrame) -> DataFrame:
    """(vec_id, size, vector, place) for the vectors that can link: the packed components,
    and the rotated unit vector in fixed-point numbers."""
    kind = component_type(vectors)

    def turned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        turns: dict[int, np.ndarray] = {}
        for batch in batches:
            rows = []
            for vec_id, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                if value.values is None or value.values.null_count or not len(value.values):
                    continue
                x = value.values.to_numpy(zero_copy_only=False).astype(np.float64)
                scale = np.abs(x).max()
                if not np.isfinite(scale) or scale == 0:
                    continue
                turn = turns.setdefault(len(x), rotation(len(x)) if len(x) not in turns else None)
                rows.append((vec_id, len(x), x.astype(kind).tobytes(), np.rint(unit_rows(x[None, :])[0] @ turn * UNIT).astype(np.int32).tobytes()))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int32(), pa.binary(), pa.binary()))],
                ["vec_id", "size", "vector", "place"],
            )

    return vectors.mapInArrow(turned, "vec_id long, size int, vector binary, place binary")


def _sides(place: np.ndarray, budget: int) -> tuple[np.ndarray, np.ndarray]:
    """Two forms of fixed-point rows. The product of one row's first and another's second
    form is at least 0 if their squared distance is within the budget. It is exact."""
    x = place.astype(np.float64)
    half = (x * x).sum(1, keepdims=True) / 2
    one = np.ones_like(half)
    return np.hstack([x, one, budget / 2 - half]), np.hstack([x, -half, one])


def tile_links(ids: np.ndarray, side: np.ndarray, vector: np.ndarray, place: np.ndarray, block: int, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Links of each vector found in one pair of tiles and counted in `block`, and the
    smallest id that these links connect it to. `side` tells the tiles apart; if all
    are on one side the tile is compared with itself."""
    cut = block_bounds(place.shape[1])
    parts = [slice(a, b) for a, b in zip(cut, cut[1:])]
    # Rounding moves each coordinate by half a step at most.
    budget = [int(((2 - 2 * cosine) * (p.stop - p.start) / place.shape[1] + 1e-4) * UNIT**2) for p in parts]
    across = bool(side.any() and not side.all())
    left, right = (np.flatnonzero(side == 0), np.flatnonzero(side == 1)) if across else (np.arange(len(ids)),) * 2
    first, second = _sides(place[:, parts[block]], budget[block])
    first, second = first[left], second[right]
    count, label = np.zeros(len(ids), dtype=np.int64), ids.copy()
    for s in range(0, len(left), STRIP):
        start = 0 if across else s
        for t in range(start, len(right), WIDTH):
            near = first[s : s + STRIP] @ second[t : t + WIDTH].T >= 0
            if not across and t == start:
                near = np.triu(near, 1)
            rows, columns = np.flatnonzero(near.any(1)), np.flatnonzero(near.any(0))
            if not len(rows):
                continue
            a, b = left[s + rows], right[t + columns]
            linked = near[np.ix_(rows, columns)] & (unit_rows(vector[a]) @ unit_rows(vector[b]).T >= cosine)
            for earlier in range(block):
                linked &= _sides(place[a, parts[earlier]], budget[earlier])[0] @ _sides(place[b, parts[earlier]], budget[earlier])[1].T < 0
            i, j = np.nonzero(linked)
            if not len(i):
                continue
            count[a] += linked.sum(1)
            count[b] += linked.sum(0)
            joined, root = smallest_reachable(label[a[i]], label[b[j]])
            at = np.minimum(np.searchsorted(joined, label), len(joined) - 1)
            label = np.where(joined[at] == label, root[at], label)
    return count, label


def block_links(vectors: DataFrame, cosine: float, kind: str) -> DataFrame:
    """(vec_id, links, root) per vector and place where it has links; `kind` is the
    type of the packed components."""
    slab = F.struct("size", "block", "slab")
    width = float(np.sqrt((2 - 2 * cosine) / BLOCKS + 1e-3))

    def slabs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for vec_id, size, place in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), batch.column(2)):
                x, cut = np.frombuffer(place.as_buffer(), dtype=np.int32), block_bounds(size)
                rows += [(vec_id, size, b, int(np.floor(x[cut[b]] / UNIT / max(width, np.sqrt((2 - 2 * cosine) * (cut[b + 1] - cut[b]) / size + 1e-3))))) for b in range(len(cut) - 1)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int64(), pa.int32(), pa.int32(), pa.int32()))], ["vec_id", "size", "block", "slab"]
            )

    placed = vectors.select("vec_id", "size", "place").mapInArrow(slabs, "vec_id long, size int, block int, slab int")
    tiles = placed.groupBy("size", "block", "slab").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    # A vector meets its own slab's tiles and those of the next slab; the tiles of the
    # slab before are met from there.
    counts = tiles.select("size", "block", "slab", "tiles")
    following = counts.select("size", "block", (F.col("slab") - 1).alias("slab"), F.col("tiles").alias("after"))
    before = counts.select("size", "block", (F.col("slab") + 1).alias("slab"), F.col("tiles").alias("ahead"))
    known = placed.join(counts.join(following, ["size", "block", "slab"], "left").join(before, ["size", "block", "slab"], "left"), ["size", "block", "slab"])
    tile = F.pmod(F.xxhash64("vec_id"), F.col("tiles")).cast("long")

    def meeting(other_slab: int, others: str, first: bool) -> Column:
        """The places where a vector meets the tiles of one slab."""
        others_range = F.when(F.coalesce(others, F.lit(0)) > 0, F.sequence(F.lit(0).cast("long"), F.col(others) - 1)).otherwise(F.array().cast("array<long>"))
        base = F.col("slab") + min(other_slab, 0)
        if other_slab == 0:
            return F.transform(
                others_range,
                lambda t: F.struct(base.alias("low"), F.lit(0).alias("step"), F.least(t, F.col("tile")).alias("i"), F.greatest(t, F.col("tile")).alias("j"), (F.col("tile") > t).cast("int").alias("side")),
            )
        mine, theirs = ("i", "j") if first else ("j", "i")
        return F.transform(
            others_range,
            lambda t: F.struct(
                base.alias("low"), F.lit(1).alias("step"), (F.col("tile") if mine == "i" else t).alias("i"), (t if theirs == "j" else F.col("tile")).alias("j"), F.lit(0 if first else 1).alias("side")
            ),
        )

    places = F.concat(meeting(0, "tiles", True), meeting(1, "after", True), meeting(-1, "ahead", False))
    met = known.withColumn("tile", tile).select("vec_id", "size", "block", F.explode(places).alias("at")).select("vec_id", "size", "block", "at.*")

    def linked(key: tuple, table: pa.Table) -> pa.Table:
        size = key[0].as_py()
        vector, place = (np.frombuffer(b"".join(table[c].to_pylist()), dtype=t).reshape(-1, size) for c, t in (("vector", kind), ("place", np.int32)))
        ids = table["vec_id"].to_numpy()
        count, label = tile_links(ids, table["side"].to_numpy(), vector, place, key[1].as_py(), cosine)
        found = count > 0
        return pa.table({"vec_id": ids[found], "links": count[found], "root": label[found]})

    rows = met.join(vectors.select("vec_id", "vector", "place"), "vec_id")
    return rows.groupBy("size", "block", "low", "step", "i", "j").applyInArrow(linked, "vec_id long, links long, root long")


def near_vectors(vectors: DataFrame, cosine: float = 0.9) -> DataFrame:
    """Per row of `vectors` (vec_id, embedding): vec_id, n_links, component_id (the
    smallest vec_id reachable over links) and kept, true for one of each group."""
    vectors = vectors.select(F.col("vec_id").cast("long"), "embedding")
    placed = stored(rotated(vectors.where("vec_id IS NOT NULL")), "rotated")
    parts = stored(block_links(placed, cosine, component_type(vectors)), "vector-links")
    totals = parts.groupBy("vec_id").agg(F.sum("links").alias("n_links"))
    groups = connected(parts.select(F.col("vec_id").alias("a"), F.col("root").alias("b"))).withColumnRenamed("node", "vec_id")
    component = F.coalesce("component", "vec_id")
    return vectors.select("vec_id").join(totals, "vec_id", "left").join(groups, "vec_id", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"), (component == F.col("vec_id")).alias("kept")
    )
