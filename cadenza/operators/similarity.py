"""Cosine similarity between query vectors and the catalog: the best n per query.

Seed tracks, taste profiles and the all-tracks neighbour table use one method.
Queries and candidates are both cut into blocks, each pair of blocks is scored as
matrix products in NumPy on an executor, and only each query's own n best of a
block leave it, as (src, dst, score). `ranked` then picks the n best of those.
Text columns are joined to the finished lists. Candidates are ordered by score
rounded to 9 places, descending, then by row_no.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cadenza.functions.numeric import unit
from cadenza.schema import Z_FEATURES
from cadenza.session import stored

# Rows of a block on either side (about 25 MB of vectors).
BLOCK_ROWS = 262_144
# Queries that are worth a block of their own.
LEAST_ROWS = 4096
# Queries and scores held at once while a pair of blocks is compared (4 MB).
QUERIES_AT_ONCE = 512
SCORES_AT_ONCE = 1 << 20
# Candidates of which the best are found by sorting; they set the bar for the others.
FIRST_CANDIDATES = 1024
# Above the error of a single-precision score of unit vectors.
SINGLE_ERROR = 4e-6

PAIRS = "src long, dst long, score double, n long"


def unit_columns(df: DataFrame, zcols: list[str] = Z_FEATURES, prefix: str = "u") -> DataFrame:
    """Add `u0..u9`, the z-vector scaled to unit length (zero stays zero)."""
    us = unit([F.col(c) for c in zcols])
    return df.select("*", *[u.alias(f"{prefix}{i}") for i, u in enumerate(us)])


def _best(scores: np.ndarray, row_no: np.ndarray, want: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions (row, column) of the `want` best scores of each row."""
    key = np.round(scores, 9)
    most = min(int(want.max()), key.shape[1])
    # Ties with the last wanted score are all kept, so that row_no can decide.
    last = -np.partition(-key, most - 1, axis=1)[:, most - 1]
    row, column = np.nonzero(key >= last[:, None])
    order = np.lexsort((row_no[column], -key[row, column], row))
    row, column = row[order], column[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    chosen = place < want[row]
    return row[chosen], column[chosen]


def _cut(row: np.ndarray, column: np.ndarray, score: np.ndarray, row_no: np.ndarray, want: np.ndarray) -> tuple[np.ndarray, ...]:
    """The `want` best of the (query, candidate, score) found, and for each query the
    single-precision score that others must reach to be among them."""
    order = np.lexsort((row_no[column], -np.round(score, 9), row))
    row, column, score = row[order], column[order], score[order]
    place = np.arange(len(row)) - np.searchsorted(row, row)
    worst = place == want[row] - 1
    bar = np.full(len(want), -np.inf, dtype=np.float32)
    bar[row[worst]] = score[worst] - SINGLE_ERROR
    chosen = place < want[row]
    return row[chosen], column[chosen], score[chosen], bar


def _nearest(q: np.ndarray, u: np.ndarray, row_no: np.ndarray, want: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query, candidate, score) of the `want` best candidates of each query.

    The candidates are read in growing parts. Of each part only those are scored exactly
    that a single-precision score puts near the worst one kept so far, or above it.
    """
    at = min(len(u), max(FIRST_CANDIDATES, int(want.max())))
    scores = q @ u[:at].T
    row, column = _best(scores, row_no[:at], want)
    score = scores[row, column]
    q32, u32 = q.astype(np.float32), u.astype(np.float32)
    kept = 0
    while at < len(u):
        if len(row) >= 1.5 * kept:
            row, column, score, bar = _cut(row, column, score, row_no, want)
            kept = len(row)
        part = u32[at : at + min(at, max(1, SCORES_AT_ONCE // len(q)))]
        hit = np.flatnonzero(q32 @ part.T >= bar[:, None])
        new_row, new_column = hit // len(part), hit % len(part) + at
        at += len(part)
        row, column = np.concatenate([row, new_row]), np.concatenate([column, new_column])
        score = np.concatenate([score, np.einsum("ij,ij->i", q[new_row], u[new_column])])
    row, column, score, _ = _cut(row, column, score, row_no, want)
    return row, column, score


def _best_of_block(dims: int):
    """Scores a block of queries (src, n, spare, q0..) against a block of candidates
    (row_no, u0..) and keeps the n + spare best per query."""

    def run(queries: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        # Long lists go together, so that they do not lengthen the others.
        queries = queries.assign(want=queries["n"] + queries["spare"]).sort_values("want")
        q = queries[[f"q{i}" for i in range(dims)]].to_numpy(dtype=np.float64)
        u = candidates[[f"u{i}" for i in range(dims)]].to_numpy(dtype=np.float64)
        src, n, want = (queries[c].to_numpy(dtype=np.int64) for c in ("src", "n", "want"))
        row_no = candidates["row_no"].to_numpy(dtype=np.int64)
        found = [pd.DataFrame({"src": src[:0], "dst": row_no[:0], "score": q[:0, 0], "n": n[:0]})]
        for at in range(0, len(q) if len(u) else 0, QUERIES_AT_ONCE):
            part = slice(at, at + QUERIES_AT_ONCE)
            row, column, score = _nearest(q[part], u, row_no, want[part])
            found.append(pd.DataFrame({"src": src[part][row], "dst": row_no[column], "score": score, "n": n[part][row]}))
        return pd.concat(found, ignore_index=True)

    return run


def _block_numbers(blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))


def best_per_block(queries: DataFrame, candidates: DataFrame, n_queries: int, dims: int = len(Z_FEATURES)) -> DataFrame:
    """(src, dst, score, n): each query's n + spare best candidates of every block.

    `queries` has src, n, spare and unit vectors q0..; spare says how many of its
    best candidates the caller may strike out before calling `ranked`. `candidates`
    has row_no and u0... `n_queries` is the number of queries, or a bound on it.
    """
    # Blocks are cut smaller than BLOCK_ROWS only to give every core work. Candidates are
    # sent once per block of queries, and each block of candidates returns a list for
    # every query, which takes about three times the room of a candidate.
    tasks = 3 * candidates.sparkSession.sparkContext.defaultParallelism
    n_candidates = candidates.count()
    even = round((3 * tasks * n_queries / max(1, n_candidates)) ** 0.5)
    across = max(1, -(-n_queries // BLOCK_ROWS), min(tasks, even, n_queries // LEAST_ROWS))
    down = max(-(-tasks // across), -(-n_candidates // BLOCK_ROWS))
    # Both sides' block numbers must have the same type, or they would not meet.
    left = queries.select(
        F.pmod(F.xxhash64("src"), F.lit(across)).cast("int").alias("i"), _block_numbers(down).alias("j"),
        "src", F.col("n").cast("long").alias("n"), "spare", *[f"q{i}" for i in range(dims)],
    )
    right = candidates.select(
        _block_numbers(across).alias("i"), F.pmod("row_no", F.lit(down)).cast("int").alias("j"), "row_no", *[f"u{i}" for i in range(dims)]
    )
    return left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInPandas(_best_of_block(dims), PAIRS)


def ranked(pairs: DataFrame) -> DataFrame:
    """The n best pairs of each src, with their rank from 1."""
    best_first = Window.partitionBy("src").orderBy(F.desc(F.bround("score", 9)), "dst")
    return pairs.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= F.col("n")).drop("n")


def as_queries(vectors: DataFrame, n: int, dims: int = len(Z_FEATURES)) -> list[Column]:
    """Columns that make each track a query for its n nearest other tracks."""
    return [F.col("row_no").alias("src"), F.lit(n).cast("long").alias("n"), F.lit(1).alias("spare"), *[vectors[f"u{i}"].alias(f"q{i}") for i in range(dims)]]


def all_pairs_top_k(vectors: DataFrame, k: int) -> DataFrame:
    """(src, dst, score, rank): for every row_no, its k most similar others.
    Every pair is scored, so work grows with the square of the catalog."""
    pairs = best_per_block(vectors.select(*as_queries(vectors, k)), vectors, vectors.count())
    return ranked(pairs.where("src <> dst"))


def _cells_schema(dims: int) -> str:
    return "row_no long, cells array<int>, " + ", ".join(f"u{i} double" for i in range(dims))


def _nearest_cells(centres: DataFrame, probes: int, dims: int):
    """Adds to each vector the cells of its `probes` nearest centres, the nearest first."""
    table = centres.orderBy("cell").toPandas()
    cell, c = table["cell"].to_numpy(), table[[f"c{i}" for i in range(dims)]].to_numpy(dtype=np.float64)

    def run(batches):
        step = max(1, SCORES_AT_ONCE // len(c))
        for batch in batches:
            u = batch[[f"u{i}" for i in range(dims)]].to_numpy(dtype=np.float64)
            cells = []
            for at in range(0, len(u), step):
                scores = u[at : at + step] @ c.T
                best = np.argpartition(-scores, min(probes, len(c)) - 1, axis=1)[:, :probes]
                order = np.lexsort((best, -np.take_along_axis(scores, best, 1)), axis=1)
                cells.extend(cell[np.take_along_axis(best, order, 1)])
            batch.insert(1, "cells", cells)
            yield batch

    return run


def probe_top_k(
    vectors: DataFrame,
    centres: DataFrame,
    k: int,
    probes: int,
    dims: int = len(Z_FEATURES),
) -> DataFrame:
    """Approximate all-pairs top-k through an inverted file.

    Each track is filed under its nearest centre (`centres`: cell, c0..c9,
    unit length) and searches the cells of its `probes` nearest centres.
    Cells are cut into chunks of at most BLOCK_ROWS tracks and every
    (cell, chunk) pair is scored as one NumPy matrix product, so no task holds
    more than one chunk of a large cell. Scores are exact cosines; only
    neighbours outside the probed cells can be missed.
    """
    ucols = [f"u{i}" for i in range(dims)]
    near = stored(vectors.select("row_no", *ucols).mapInPandas(_nearest_cells(centres, probes, dims), _cells_schema(dims)))
    ranked_cells = near.select("row_no", F.explode("cells").alias("cell"), *ucols)
    home = near.select("row_no", F.col("cells")[0].alias("cell"), *ucols)
    sizes = home.groupBy("cell").agg(F.count(F.lit(1)).alias("_size"))
    chunks = sizes.select("cell", F.greatest(F.lit(1), F.ceil(F.col("_size") / F.lit(BLOCK_ROWS))).cast("int").alias("_chunks"))
    right = home.join(F.broadcast(chunks), "cell").select(
        F.col("cell").alias("i"), F.pmod(F.col("row_no"), F.col("_chunks")).cast("int").alias("j"), "row_no", *[f"u{i}" for i in range(dims)]
    )
    left = ranked_cells.join(F.broadcast(chunks), "cell").select(
        F.col("cell").alias("i"), F.explode(F.sequence(F.lit(0), F.col("_chunks") - 1)).alias("j"), *as_queries(ranked_cells, k, dims)
    )
    pairs = left.groupBy("i", "j").cogroup(right.groupBy("i", "j")).applyInPandas(_best_of_block(dims), PAIRS)
    return ranked(pairs.where("src <> dst"))
