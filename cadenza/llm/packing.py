"""Documents packed into as few training sequences of a fixed length as can be found.

A document becomes its tokens and an end mark; one longer than a sequence is cut into
pieces of a whole sequence each and a last, shorter one. Which pieces share a sequence is
decided by a grouping genetic algorithm. A plan puts pieces into bins by length alone, so
it lists kinds of bins (the lengths in them) and how many there are of each. Its size
depends on the sequence length, not on the number of documents. Two plans are crossed by
putting whole, well filled bins of one into the other, taking out the bins that now hold
pieces twice, and fitting the pieces left over where they leave the least room. Plans
evolve on islands, one Spark task each, and the best ones move to the next island between
epochs. Every piece then takes the place that the best plan has for its length.

Null texts are empty, and an empty text is its end mark alone. Repeated rows are packed
each.
"""

from __future__ import annotations

import json
import os
import pickle
import random
import re
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadenza.llm.sharding import numbered
from cadenza.llm.tables import stored
from cadenza.llm.words import slices

END = 0  # id of the end mark
CACHED_WORDS = 500_000  # words whose tokens a worker remembers
CACHED_LENGTH = 64  # bytes; longer words are not remembered

ISLANDS = 8
EPOCHS = 3
GENERATIONS = 12
PLANS = 6  # plans that live on an island
ELITE = 2  # plans that move on to the next island

# Blanks for line ends, and small letters for A-Z, which the tokenizers this is for ignore.
SPACED = bytes(32 if b == 10 else b + 32 if 65 <= b <= 90 else b for b in range(256))
STOP = re.compile(rb"(?<=[a-z])([.,]) ")
LATIN = re.compile(rb"(?:[a-z]|\xc3[\x9f-\xb6\xb8-\xbf])+")  # small letters of Latin-1
WORD_END = b"\x01"

# Kinds of bins, as lengths in them from the longest, and the number of each.
Plan = dict[tuple[int, ...], int]


def byte_letters() -> dict[str, int]:
    """The letters that byte-level vocabularies write bytes with: printable bytes stand for
    themselves, the others for characters from 256 on, in order."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class Encoder:
    """Token ids of texts, as bytes, four per id.

    For byte-level BPE tokenizers with word ends that ignore case and blanks and never join
    a letter to a full stop or comma. Texts are cut at blanks and before such stops, and
    every word is encoded once and remembered. Words of small Latin letters, which are most
    of the new ones, go through a faster implementation of the same merges, with a control
    character in place of the word end.
    """

    def __init__(self, tokenizer: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.tokenizer.encode_special_tokens = True
        self.known: dict[bytes, bytes] = {}

        model, letters = json.loads(tokenizer)["model"], byte_letters()
        suffix = model["end_of_word_suffix"]
        merges = ["".join(m if isinstance(m, list) else m.split(" ")) for m in model["merges"]]
        tokens = [*letters, *(c + suffix for c in letters), *merges]
        raw = [bytes(letters[c] for c in t.removesuffix(suffix)) + WORD_END * t.endswith(suffix) for t in tokens]
        ranks = {token: k for k, token in enumerate(raw)}
        pattern = f"[^{WORD_END.decode()}]+{WORD_END.decode()}"
        self.latin = tiktoken.Encoding("words", pat_str=pattern, mergeable_ranks=ranks, special_tokens={})
        self.ids = np.array([model["vocab"][t] for t in tokens], dtype="<u4")
        self.ends = np.array([t.endswith(WORD_END) for t in raw])

    def encode_latin(self, words: list[bytes]) -> Iterator[bytes]:
        """The ids of each of some words of small Latin letters."""
        found = np.array(self.latin.encode_ordinary(b"".join(w + WORD_END for w in words).decode()), dtype=np.int64)
        data, cuts = self.ids[found].tobytes(), (4 * np.flatnonzero(self.ends[found]) + 4).tolist()
        return (data[a:b] for a, b in zip([0, *cuts], cuts))

    def encode(self, texts: list[bytes]) -> list[bytes]:
        split = [STOP.sub(rb" \1 ", t.translate(SPACED)).split(b" ") for t in texts]
        if len(self.known) > CACHED_WORDS:
            self.known.clear()
        new = {w for words in split for w in words if w not in self.known}
        latin = [w for w in new if LATIN.fullmatch(w)]
        self.known.update(zip(latin, self.encode_latin(latin)))
        others = list(new.difference(latin))
        for word, own in zip(others, self.tokenizer.encode_batch_fast([w.decode() for w in others], add_special_tokens=False)):
            self.known[word] = np.array(own.ids, dtype="<u4").tobytes()
        ids = [b"".join(map(self.known.__getitem__, words)) for words in split]
        for word in new:
            if len(word) > CACHED_LENGTH:
                del self.known[word]
        return ids


@lru_cache(maxsize=1)
def encoder(tokenizer: str) -> Encoder:
    """The encoder of a tokenizer, built once per Python worker."""
    return Encoder(tokenizer)


def token_pieces(docs: DataFrame, tokenizer: str, capacity: int, keep_ids: bool = True) -> DataFrame:
    """Pieces of at most `capacity` tokens of every row of `docs` (doc_id, text): doc_id,
    piece (from 0), start (tokens before it), length, ids_crc32 (checksum of the ids as
    little-endian 32-bit numbers) and, with `keep_ids`, those numbers as bytes."""
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    fields = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids_crc32": pa.int64(), "ids": pa.binary()}
    if not keep_ids:
        del fields["ids"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(shared.value).encode
        for batch in batches:
            for part in slices(batch):
                rows = []
                texts = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in part.column(1)]
                for doc, ids in zip(part.column(0).to_pylist(), encode(texts)):
                    ids += END.to_bytes(4, "little")
                    for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                        own = ids[at : at + 4 * capacity]
                        rows.append((doc, k, at // 4, len(own) // 4, zlib.crc32(own), own))
                columns = list(zip(*rows)) or [()] * 6
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, fields.values())], list(fields))

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids binary" * keep_ids
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(cut, schema)


def best_fit(plan: Plan, pieces: dict[int, int], capacity: int) -> Plan:
    """`plan` with more pieces, given as the number of each length. From the longest on,
    each goes where it leaves the least room, or into a new bin. Bins of one kind are
    filled together, so the work depends on the kinds, not on the number of pieces."""
    open_bins: dict[int, list[tuple[tuple[int, ...], int]]] = {}
    rooms = 0  # a bit for each room that some open bin has

    def put(kind: tuple[int, ...], count: int, room: int) -> None:
        nonlocal rooms
        open_bins.setdefault(room, []).append((kind, count))
        rooms |= 1 << room

    for kind, count in plan.items():
        put(kind, count, capacity - sum(kind))
    for length in sorted(pieces, reverse=True):
        left = pieces[length]
        while left:
            fitting = rooms >> length
            if fitting:
                room = length + (fitting & -fitting).bit_length() - 1
                kind, count = open_bins[room].pop()
                if not open_bins[room]:
                    del open_bins[room]
                    rooms ^= 1 << room
            else:
                kind, count, room = (), left, capacity
            each = min(room // length, left)
            filled = min(count, left // each)
            put(kind + (length,) * each, filled, room - each * length)
            if kind and count > filled:
                put(kind, count - filled, room)
            left -= filled * each
    made: Plan = Counter()
    for room, kinds in open_bins.items():
        for kind, count in kinds:
            made[tuple(sorted(kind, reverse=True))] += count
    return dict(made)


def merit(plan: Plan) -> tuple[int, int]:
    """Lower is better: the number of bins, then how unevenly they are filled."""
    return sum(plan.values()), -sum(count * sum(kind) ** 2 for kind, count in plan.items())


def crossed(plan: Plan, other: Plan, capacity: int, chance: random.Random) -> Plan:
    """`plan` with some of the best filled bins of `other` in it."""
    best = sorted(other, key=lambda kind: (-sum(kind), chance.random()))
    child, twice = {}, Counter()
    for kind in best[: max(1, len(best) // 2)]:
        count = chance.randint(0, other[kind])
        if count:
            child[kind] = count
            for length in kind:
                twice[length] += count
    # Bins that hold such pieces again go, the emptiest first; their other pieces are left over.
    over: dict[int, int] = Counter()
    for kind in sorted(plan, key=lambda kind: (sum(kind), chance.random())):
        held = Counter(kind)
        gone = min(plan[kind], max(-(-twice[length] // each) for length, each in held.items()))
        for length, each in held.items():
            again = min(twice[length], gone * each)
            twice[length] -= again
            over[length] += gone * each - again
        if plan[kind] > gone:
            child[kind] = child.get(kind, 0) + plan[kind] - gone
    return best_fit(child, {length: count for length, count in over.items() if count}, capacity)


def shaken(plan: Plan, capacity: int, chance: random.Random) -> Plan:
    """`plan` with a few of its emptier bins, and as many others, packed anew."""
    kinds = sorted(plan, key=sum)
    loose = set(kinds[: len(kinds) // 8 + 1]) | set(chance.sample(kinds, len(kinds) // 8))
    over: dict[int, int] = Counter()
    for kind in loose:
        for length in kind:
            over[length] += plan[kind]
    first = chance.sample(sorted(over), len(over) // 2)
    half = best_fit({k: n for k, n in plan.items() if k not in loose}, {x: over[x] for x in first}, capacity)
    return best_fit(half, {x: n for x, n in over.items() if x not in first}, capacity)


def evolved(plans: list[Plan], capacity: int, fewest: int, seed: int) -> list[Plan]:
    """An island's plans after some generations, the best first."""
    chance = random.Random(seed)
    while len(plans) < PLANS:
        plans = [*plans, shaken(plans[0], capacity, chance)]
    for _ in range(GENERATIONS):
        plans = sorted(plans, key=merit)[:PLANS]
        if merit(plans[0])[0] <= fewest:
            break
        one, two = chance.sample(plans[: PLANS // 2 + 1], 2)
        plans += [crossed(one, two, capacity, chance), shaken(one, capacity, chance)]
    return sorted(plans, key=merit)[:ELITE]


def best_plan(spark: SparkSession, lengths: dict[int, int], capacity: int) -> Plan:
    """Bins for so many pieces of each length. Only plans, whose size depends on
    `capacity`, are exchanged between the islands."""
    fewest = -(-sum(length * count for length, count in lengths.items()) // capacity)
    start = best_fit({}, lengths, capacity)
    islands = [[start] for _ in range(ISLANDS)]
    for epoch in range(EPOCHS):
        if min(merit(plans[0])[0] for plans in islands) <= fewest:
            break
        rows = [(k, pickle.dumps(plans)) for k, plans in enumerate(islands)]
        world = spark.createDataFrame(rows, "island int, plans binary").repartitionByRange(ISLANDS, "island")

        def epoch_of(batches: Iterator[pd.DataFrame], epoch: int = epoch) -> Iterator[pd.DataFrame]:
            for batch in batches:
                batch["plans"] = [pickle.dumps(evolved(pickle.loads(p), capacity, fewest, k + ISLANDS * epoch)) for k, p in zip(batch.island, batch.plans)]
                yield batch

        best = {r.island: pickle.loads(r.plans) for r in world.mapInPandas(epoch_of, world.schema).collect()}
        islands = [best[k] + best[(k - 1) % ISLANDS] for k in range(ISLANDS)]
    return min((plan for plans in islands for plan in plans), key=merit)


def places(plan: Plan) -> pd.DataFrame:
    """Where pieces go: those of one `length` numbered from `first` on go to the sequences
    from `sequence_id` on, one each, at `offset`."""
    rows, sequence = [], 0
    for kind, count in sorted(plan.items()):
        rows += [(length, sequence, offset, count) for length, offset in zip(kind, accumulate((0, *kind)))]
        sequence += count
    table = pd.DataFrame(rows, columns=["length", "sequence_id", "offset", "count"], dtype="int64").sort_values(["length", "sequence_id", "offset"])
    table["first"] = table.groupby("length")["count"].cumsum() - table["count"]
    return table


def packed(pieces: DataFrame, capacity: int) -> DataFrame:
    """`pieces` with the sequence that each is in and its offset there. Needs the columns
    doc_id, piece, ids_crc32 and length, from 1 to `capacity`; others are kept."""
    spark = pieces.sparkSession
    lengths = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = places(best_plan(spark, lengths, capacity))
    keys = table["length"].to_numpy() << 44 | table["first"].to_numpy()
    shared = spark.sparkContext.broadcast((keys, *(table[c].to_numpy() for c in ("first", "sequence_id", "offset"))))

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        keys, first, sequence, offset = shared.value
        at = np.searchsorted(keys, length.to_numpy() << 44 | number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": sequence[at] + number.to_numpy() - first[at], "offset": offset[at]})

    # Pieces of one length are numbered in buckets, so a very common length is no one task's.
    own = F.struct("doc_id", "piece", "ids_crc32")
    in_order = numbered(pieces.select(F.col("length").alias("shard"), own.alias("own"), F.struct("*").alias("row")), "own")
    placed = in_order.select("row.*", place("shard", "slot").alias("place"))
    return placed.select(*pieces.columns, "place.sequence_id", "place.offset")


def packed_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, keep_ids: bool = True) -> DataFrame:
    """The pieces of `docs` (see `token_pieces`), each with sequence_id and offset."""
    return packed(stored(token_pieces(docs, tokenizer, capacity, keep_ids), "token-pieces"), capacity)


def sequences(pieces: DataFrame) -> DataFrame:
    """(sequence_id, length, ids) of the sequences that packed pieces with ids make up."""
    inside = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    whole = F.aggregate(inside, F.lit(b""), lambda done, piece: F.concat(done, piece["ids"]))
    return pieces.groupBy("sequence_id").agg(F.sum("length").alias("length"), whole.alias("ids"))
