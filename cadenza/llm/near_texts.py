"""Groups of texts that share most of their word shingles.

A text's set holds its distinct runs of `words` words (see `words.shingles`), and
two texts link when their sets' Jaccard similarity is at least `share` percent.
Links are found by parity sketches. A sketch has one bit per hash position, and
every shingle flips one bit, so two sketches differ in at most as many bits as
the sets differ in shingles. Similar sizes and the wanted share bound that
difference by some d, so of d + 1 pieces of the sketch at least one is equal in
both. Texts are joined on equal pieces within bands of similar size, and the
pairs are then verified on the full sets.

Only groups are wanted, not every pair inside them, so the join never lists the
pairs of a group: each text is first compared with the most central text it shares
a piece with (the one whose pieces are the most common, which a family's original
is), and only pairs that are still in different groups are looked at in full. A
group of n near copies costs about n comparisons this way. Those pairs are screened
by the distance of their whole sketches, in blocks of bounded size, before any set is
read. Sketches have some pieces more than the bound needs, so that each text can leave
out its most common ones, such as those that a passage found everywhere fills.

Null texts and texts without words have an empty set and are alone. Equal sets are
one class from the start, whatever their number. Rows with a null id are left out.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.components import connected
from cadenza.llm.membership import hits, marked, slot
from cadenza.llm.tables import stored
from cadenza.llm.words import hashed_words, mix, shingles, slices

LONGEST = 1 << 32  # shingles of the largest set there is a band for
SPARE = 4  # pieces beyond the bound, at least; a quarter of the bound comes on top
FEW = 32  # members of a key whose pairs are listed; beyond it they are compared in place
BLOCK = 1024  # texts with an equal piece that are compared in one place


def bands(share: int) -> np.ndarray:
    """First size of each band. A set and a larger one that reaches `share`
    percent with it lie in the same band or in neighbouring ones."""
    starts = [1, 2]
    while starts[-1] < LONGEST:
        starts.append(max(starts[-1] + 1, (starts[-1] - 1) * 100 // share + 1))
    return np.array(starts)


def pieces_per_band(starts: np.ndarray, share: int) -> tuple[np.ndarray, np.ndarray]:
    """Per band: the pieces of its sketches, and how many of them are spare.

    The bound d holds for a set of the band and any larger one it can link to.
    With d + 1 + spare pieces at least spare + 1 are equal, so a sketch with no
    more than `spare` blank pieces can leave those out. Bands with d = 0 link
    equal sets only and need no pieces.
    """
    largest = starts[1:] - 1
    d = (100 - share) * (largest + largest * 100 // share) // (100 + share)
    spare = SPARE + d // 4
    return np.where(d > 0, d + 1 + spare, 0), spare


def piece_keys(own: np.ndarray, band: int, pieces: int, spare: int) -> np.ndarray:
    """Hashes of the pieces of a set's parity sketch, one per piece to join on."""
    place = (own >> np.uint64(32)) * np.uint64(pieces)
    piece, bit = place >> np.uint64(32), own & np.uint64(0xFFFFFFFF)
    where = np.flatnonzero(np.append(True, piece[1:] != piece[:-1]))
    # XOR over the hashes of the flipped bits: two shingles on one bit cancel out.
    parity = np.bitwise_xor.reduceat(mix(bit + (piece << np.uint64(32))), where)
    filled = piece[where][parity != 0]
    keys = mix(parity[parity != 0] ^ mix(filled + np.uint64(band << 40)))
    if pieces - len(filled) > spare:
        blank = np.setdiff1d(np.arange(pieces, dtype=np.uint64), filled)
        keys = np.append(keys, mix(blank + np.uint64((band << 40) + (1 << 39))))
    return keys


class Sketcher:
    """Joins a set's pieces over the bands it can link in."""

    def __init__(self, share: int) -> None:
        self.starts = bands(share)
        self.pieces, self.spare = pieces_per_band(self.starts, share)

    def own_bands(self, own: np.ndarray) -> list[tuple[int, int, int]]:
        """Band, pieces and spare pieces of each band the set is joined in."""
        band = int(np.searchsorted(self.starts, len(own), side="right")) - 1
        return [(b, int(self.pieces[b]), int(self.spare[b])) for b in (band - 1, band) if b >= 0 and self.pieces[b]]

    def keys(self, own: np.ndarray) -> np.ndarray:
        return np.concatenate([np.zeros(0, np.uint64), *(piece_keys(own, *b) for b in self.own_bands(own))])

    def slack(self, own: np.ndarray) -> int:
        """How many of its keys the set may leave out (negative: none)."""
        return min([spare - pieces + _filled(own, pieces) for _, pieces, spare in self.own_bands(own)], default=0)


def _filled(own: np.ndarray, pieces: int) -> int:
    piece = (own >> np.uint64(32)) * np.uint64(pieces) >> np.uint64(32)
    return 1 + int(np.count_nonzero(piece[1:] != piece[:-1]))


def whole_sketch(own: np.ndarray) -> bytes:
    """The set's parity sketch in one piece, of two bits per shingle or more: enough to
    put unrelated sets at several times the distance that linked ones may have."""
    bits = 64 << (len(own) // 32).bit_length()
    place, odd = np.unique(own & np.uint64(bits - 1), return_counts=True)
    place = place[odd % 2 == 1]
    sketch = np.zeros(bits // 64, dtype=np.uint64)
    np.bitwise_or.at(sketch, place >> np.uint64(6), np.uint64(1) << (place & np.uint64(63)))
    return sketch.tobytes()


def _folded(sketches: list[np.ndarray]) -> np.ndarray:
    """Sketches of unequal length brought to the shortest by XOR of their halves."""
    size = min(map(len, sketches))
    return np.stack([np.bitwise_xor.reduce(x.reshape(-1, size)) for x in sketches])


def _set_id(own: np.ndarray) -> int:
    """The same 64-bit id for equal sets."""
    return int(mix(np.array([own.sum() + np.uint64(len(own))]))[0].astype(np.int64)) if len(own) else 0


def _sets(batch: pa.RecordBatch, words: int) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    for part in slices(batch):
        yield part, shingles(*hashed_words(part.column(1)), words)


def set_sketches(docs: DataFrame, words: int, share: int) -> DataFrame:
    """(doc_id, n_shingles, set_id, sketch, slack) per row: equal sets have equal
    ids; slack is how many of its pieces a search may leave out."""
    sketcher = Sketcher(share)

    def sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in _sets(batch, words):
                columns = [[len(s) for s in sets], [_set_id(s) for s in sets], [whole_sketch(s) for s in sets], [sketcher.slack(s) for s in sets]]
                types = [pa.int64(), pa.int64(), pa.binary(), pa.int32()]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), *map(pa.array, columns, types)], ["doc_id", "n_shingles", "set_id", "sketch", "slack"]
                )

    return docs.mapInArrow(sketched, "doc_id long, n_shingles long, set_id long, sketch binary, slack int")


def sketch_pieces(docs: DataFrame, words: int, share: int) -> DataFrame:
    """(key, set_id) per sketch piece of every set; sets in one band, or in
    neighbouring ones, have a key in common if they can link."""
    sketcher = Sketcher(share)

    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # copies met by this task send their pieces once
        for batch in batches:
            for _, sets in _sets(batch, words):
                keys, ids = [], []
                for own in sets:
                    name = _set_id(own)
                    if not len(own) or name in seen:
                        continue
                    seen.add(name)
                    keys.append(sketcher.keys(own))
                    ids.append(np.full(len(keys[-1]), name))
                if keys:
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(keys).view(np.int64)), pa.array(np.concatenate(ids))], ["key", "set_id"]
                    )

    return docs.mapInArrow(keyed, "key long, set_id long")


def full_sets(docs: DataFrame, ids: DataFrame, words: int) -> DataFrame:
    """(doc_id, set_id, hashes) with the shingle hashes, as packed longs, of the
    documents in `ids`, and of some others.

    A bitmap of fixed size says which ids are wanted, so that no text is shuffled
    to find them; its false hits are left for the caller's join to drop.
    """
    shared = docs.sparkSession.sparkContext.broadcast(marked(ids, "doc_id"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            hit = hits(shared.value, batch.column(2).to_numpy())
            for part, sets in _sets(batch.filter(pa.array(hit)), words):
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array([_set_id(s) for s in sets], pa.int64()), pa.array([s.tobytes() for s in sets], pa.binary())],
                    ["doc_id", "set_id", "hashes"],
                )

    return docs.select("doc_id", "text", slot("doc_id").alias("slot")).mapInArrow(packed, "doc_id long, set_id long, hashes binary")


def compared(pairs: DataFrame, sets: DataFrame, column: str, test: Callable[[np.ndarray, np.ndarray, int, int], bool]) -> DataFrame:
    """The pairs (a, b) of set ids for which `test` holds, given a binary column of
    both sets as 64-bit numbers and both sizes. `sets` has (set_id, size, column)."""

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = ([np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in batch.column(k)] for k in (2, 3))
            keep = map(test, x, y, batch.column(4).to_pylist(), batch.column(5).to_pylist())
            yield batch.select([0, 1]).filter(pa.array(list(keep), pa.bool_()))

    left = sets.select(F.col("set_id").alias("a"), F.col(column).alias("x"), F.col("size").alias("m"))
    right = sets.select(F.col("set_id").alias("b"), F.col(column).alias("y"), F.col("size").alias("n"))
    both = pairs.join(left, "a").join(right, "b").select("a", "b", "x", "y", "m", "n")
    return both.mapInArrow(kept, "a long, b long")


def sketches_near(share: int) -> Callable[[np.ndarray, np.ndarray, int, int], bool]:
    """Whether two sketches are as near as sets that reach `share` percent must be."""

    def near(x: np.ndarray, y: np.ndarray, m: int, n: int) -> bool:
        if 100 * min(m, n) < share * max(m, n):
            return False
        x, y = _folded([x, y])
        return int(np.bitwise_count(x ^ y).sum()) <= (100 - share) * (m + n) // (100 + share)

    return near


def sets_near(share: int) -> Callable[[np.ndarray, np.ndarray, int, int], bool]:
    """Whether two sets of hashes have a Jaccard similarity of `share` percent."""

    def near(x: np.ndarray, y: np.ndarray, m: int, n: int) -> bool:
        both = np.sort(np.concatenate([x, y]))
        common = int(np.count_nonzero(both[1:] == both[:-1]))
        return 100 * common >= share * (m + n - common)

    return near


def screened(members: DataFrame, share: int) -> DataFrame:
    """Pairs (a, b) of sets in different groups that have a key in common and
    whose sketches are as near as `share` percent allows.

    `members` has (key, n, set_id, group, size, sketch), n being the number of the
    key's members. Keys with many members are cut into blocks, and each pair
    of blocks is compared in a place of its own.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    own = F.pmod(F.xxhash64("set_id"), blocks)
    pairs = members.withColumn("own", own).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), blocks - 1)))
    pairs = pairs.select("key", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"), "own", "set_id", "group", "size", "sketch")

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        found: list[tuple[int, int]] = []
        for batch in batches:
            columns = [batch.column(k).to_pylist() for k in range(7)] + [[np.frombuffer(x.as_buffer(), np.uint64) for x in batch.column(7)]]
            for row in zip(*columns):
                if held and held[-1][:3] != row[:3]:
                    found += _near_pairs(held, share)
                    held = []
                held.append(row)
            if found:
                yield _pairs_batch(found)
                found = []
        if held:
            yield _pairs_batch(_near_pairs(held, share))

    return pairs.repartition("key", "i", "j").sortWithinPartitions("key", "i", "j").mapInArrow(near, "a long, b long")


def _pairs_batch(pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])


def _near_pairs(rows: list[tuple], share: int) -> list[tuple[int, int]]:
    """Pairs of one block pair, rows (key, i, j, own, set_id, group, size, sketch)."""
    own, ids, group, size = (np.array([r[k] for r in rows]) for k in (3, 4, 5, 6))
    sketch = _folded([r[7] for r in rows])
    across = rows[0][1] != rows[0][2]
    out = []
    for r in range(len(rows) - 1):
        later = slice(r + 1, None)
        bound = (100 - share) * (size[later] + size[r]) // (100 + share)
        ok = (np.bitwise_count(sketch[later] ^ sketch[r]).sum(1) <= bound) & (group[later] != group[r])
        if across:
            ok &= own[later] != own[r]
        out += [(min(ids[r], x), max(ids[r], x)) for x in ids[later][ok]]
    return out


def near_text_groups(docs: DataFrame, words: int = 4, share: int = 85) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_shingles, and component_id, the
    smallest doc_id reachable over links of at least `share` percent."""
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    rows = stored(set_sketches(docs, words, share), "sketches")
    classes = rows.where("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("doc_id"))
    bucket = Window.partitionBy("key")
    shared = stored(
        sketch_pieces(docs, words, share)
        .select("key", "set_id", F.min("set_id").over(bucket).alias("low"), F.max("set_id").over(bucket).alias("high"), F.count("*").over(bucket).alias("n"))
        .where("low < high")
        .select("key", "set_id", "n"),
        "shared-pieces",
    )
    members = classes.join(shared.select("set_id").distinct(), "set_id")
    sketches = stored(
        rows.join(members, ["set_id", "doc_id"]).select("set_id", "slack", "sketch", F.col("n_shingles").alias("size")), "shared-sketches"
    )

    def verified(pairs: DataFrame) -> DataFrame:
        likely = stored(compared(pairs, sketches, "sketch", sketches_near(share)), "likely-pairs")
        ids = likely.select(F.explode(F.array("a", "b")).alias("set_id")).distinct().join(classes, "set_id")
        sets = full_sets(docs, ids, words).join(ids, ["doc_id", "set_id"]).select("set_id", (F.octet_length("hashes") / 8).cast("long").alias("size"), "hashes")
        return stored(compared(likely, stored(sets, "sets"), "hashes", sets_near(share)), "links")

    weighted = shared.join(shared.groupBy("set_id").agg(F.sum("n").alias("weight")), "set_id")
    by_piece = weighted.groupBy("key").agg(F.max(F.struct("weight", "set_id")).alias("centre"))
    by_set = shared.join(by_piece, "key").groupBy("set_id").agg(F.max("centre").alias("centre"))
    first = stored(by_set.select(F.col("set_id").alias("a"), F.col("centre.set_id").alias("b")).where("a <> b"), "centre-pairs")
    links = verified(first)
    groups = connected(links)

    # Pairs that share a piece but are not yet in one group.
    commonest = Window.partitionBy("set_id").orderBy(F.desc("n"), "key")
    placed = (
        shared.withColumn("place", F.row_number().over(commonest))
        .join(sketches.select("set_id", "slack", "size"), "set_id")
        .where("place > slack")
        .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
        .select("key", "n", "set_id", "size", F.coalesce("component", "set_id").alias("group"))
    )
    mixed = placed.groupBy("key").agg(F.count("*").alias("n"), F.min("group").alias("g"), F.max("group").alias("h")).where("g < h").select("key", "n")
    placed = stored(placed.drop("n").join(mixed, "key"), "open-pieces")
    few = placed.where(F.col("n") <= FEW)
    other = few.select("key", F.col("set_id").alias("b"), F.col("group").alias("other"), F.col("size").alias("other_size"))
    alike = f"100 * least(size, other_size) >= {share} * greatest(size, other_size)"
    listed = few.withColumnRenamed("set_id", "a").join(other, "key").where(f"group <> other AND a < b AND {alike}").select("a", "b")
    many = placed.where(F.col("n") > FEW).join(sketches.select("set_id", "sketch"), "set_id")
    tested = first.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = listed.union(screened(many, share)).distinct().join(tested, ["a", "b"], "left_anti")
    groups = connected(links.union(verified(rest)))

    named = classes.withColumnRenamed("doc_id", "smallest").join(groups.withColumnRenamed("node", "set_id"), "set_id", "left").select(
        "set_id", "smallest", F.coalesce("component", "set_id").alias("group")
    )
    smallest = named.groupBy("group").agg(F.min("smallest").alias("component_id"))
    by_set = named.join(smallest, "group").select("set_id", "component_id")
    return rows.join(by_set, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("n_shingles") == 0, F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id")
    )
