"""Byte-level BPE encoding and decoding, with a rank queue for long pieces.

Text is cut into pieces by the vocabulary's split pattern, and each piece is merged
on its own: of all neighbouring tokens whose bytes together are in the vocabulary,
the pair of lowest rank merges first, the leftmost of equals. The pairs wait in a
queue with one bucket per rank and a three-level bitmap over the buckets, whose
lowest set bit names the next rank. Merging changes a linked list of tokens and
leaves outdated queue entries behind, which are skipped when met. A piece of n bytes
so costs about n steps, where rescanning it would cost n squared. Pieces of a few
bytes, which most words are, are rescanned, as setting up a queue would cost more.

A null or empty text has no tokens. Repeated rows are each encoded.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator
from functools import lru_cache
from heapq import heappop, heappush
from itertools import chain

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SHORT = 32  # bytes of the longest piece that is merged by rescanning
CACHED_PIECES = 250_000  # pieces whose tokens a task remembers
CACHED_LENGTH = 40  # longer pieces are not remembered


class RankQueue:
    """Positions by rank; gives out the lowest rank's smallest position."""

    def __init__(self) -> None:
        self.buckets: dict[int, list[int]] = {}
        self.top, self.middle, self.leaves = 0, [0] * 64, {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket:
            heappush(bucket, position)
            return
        self.buckets[rank] = [position]
        leaf = rank >> 6
        self.leaves[leaf] = self.leaves.get(leaf, 0) | 1 << (rank & 63)
        self.middle[leaf >> 10] |= 1 << (leaf & 1023)
        self.top |= 1 << (leaf >> 10)

    def pop(self) -> tuple[int, int] | None:
        if not self.top:
            return None
        high = (self.top & -self.top).bit_length() - 1
        middle = self.middle[high]
        leaf = (high << 10) + (middle & -middle).bit_length() - 1
        bits = self.leaves[leaf]
        rank = (leaf << 6) + (bits & -bits).bit_length() - 1
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            self.leaves[leaf] = bits & (bits - 1)
            if not self.leaves[leaf]:
                self.middle[high] = middle & (middle - 1)
                if not self.middle[high]:
                    self.top &= self.top - 1
        return rank, position


class Codec:
    """Encoder and decoder for one vocabulary, given as the lines of a rank file."""

    def __init__(self, rank_file: bytes) -> None:
        pairs = (line.split() for line in rank_file.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.tokens = {rank: token for token, rank in self.ranks.items()}
        self.none = max(self.tokens) + 1  # stands for pairs that are not in the vocabulary
        self.pieces = regex.compile(PATTERN)
        self.known: dict[str, tuple[int, ...]] = {}

    def merge(self, piece: bytes) -> tuple[int, ...]:
        """Token ids of one piece."""
        if piece in self.ranks:
            return (self.ranks[piece],)
        return self.merge_short(piece) if len(piece) <= SHORT else self.merge_queued(piece)

    def merge_short(self, piece: bytes) -> tuple[int, ...]:
        """Merge by looking for the lowest rank among all pairs each time."""
        rank, none = self.ranks.get, self.none
        tokens = [piece[i : i + 1] for i in range(len(piece))]
        pairs = [rank(piece[i : i + 2], none) for i in range(len(piece) - 1)]
        while pairs and (low := min(pairs)) < none:
            i = pairs.index(low)
            tokens[i] += tokens.pop(i + 1)
            del pairs[i]
            if i < len(pairs):
                pairs[i] = rank(tokens[i] + tokens[i + 1], none)
            if i:
                pairs[i - 1] = rank(tokens[i - 1] + tokens[i], none)
        return tuple(map(self.ranks.__getitem__, tokens))

    def merge_queued(self, piece: bytes) -> tuple[int, ...]:
        """Merge with a rank queue over a linked list of tokens."""
        ranks = self.ranks
        n = len(piece)
        end = list(range(1, n + 1))  # where the token that starts here ends; 0 once merged away
        before = list(range(-1, n))  # where the previous token starts
        pair: list[int | None] = [ranks.get(piece[i : i + 2]) for i in range(n - 1)] + [None]
        queue = RankQueue()
        for i, rank in enumerate(pair):
            if rank is not None:
                queue.push(rank, i)
        while entry := queue.pop():
            rank, i = entry
            if pair[i] != rank:
                continue
            gone = end[i]
            end[i], pair[gone], end[gone] = end[gone], None, 0
            following = end[i]
            if following < n:
                before[following] = i
            pair[i] = ranks.get(piece[i : end[following]]) if following < n else None
            if pair[i] is not None:
                queue.push(pair[i], i)
            if i:
                j = before[i]
                pair[j] = ranks.get(piece[j : end[i]])
                if pair[j] is not None:
                    queue.push(pair[j], j)
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : end[i]]])
            i = end[i]
        return tuple(ids)

    def _piece(self, piece: str) -> tuple[int, ...]:
        ids = self.merge(piece.encode())
        if len(piece) <= CACHED_LENGTH:
            if len(self.known) >= CACHED_PIECES:
                self.known.clear()
            self.known[piece] = ids
        return ids

    def encode(self, text: str) -> list[int]:
        known, merge = self.known.get, self._piece
        return list(chain.from_iterable([known(p) or merge(p) for p in self.pieces.findall(text)]))

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


@lru_cache(maxsize=2)
def codec(rank_file: bytes) -> Codec:
    """The codec of a vocabulary, built once per Python worker."""
    return Codec(rank_file)


def read_ranks(path: str) -> bytes:
    """A rank file's content, read where the Spark driver runs and sent to tasks."""
    with open(path, "rb") as file:
        return file.read()


def encode_texts(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id and its token ids."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(shared.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                ids = [c.encode(t.as_py() or "") for t in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.list_(pa.int32()))], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encoded, "doc_id long, ids array<int>")


def decode_texts(encoded: DataFrame, rank_file: bytes) -> DataFrame:
    """Per row of `encoded` (doc_id, ids): doc_id and the bytes the ids stand for."""
    shared = encoded.sparkSession.sparkContext.broadcast(rank_file)

    def decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(shared.value)
        for batch in batches:
            for i in range(0, batch.num_rows, 64):
                part = batch.slice(i, 64)
                data = [c.decode(x.as_py() or []) for x in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(data, pa.binary())], ["doc_id", "data"])

    return encoded.select("doc_id", "ids").mapInArrow(decoded, "doc_id long, data binary")


def token_digests(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, n_tokens, the SHA-256 of its ids
    in decimal joined by commas, and that of the bytes they decode to. One pass,
    for checking a corpus without storing its tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def digested(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        c = codec(shared.value)
        decimal = {rank: str(rank) for rank in c.tokens}
        for batch in batches:
            n, of_ids, of_text = [], [], []
            for text in batch.column(1):
                ids = c.encode(text.as_py() or "")
                n.append(len(ids))
                of_ids.append(hashlib.sha256(",".join(map(decimal.__getitem__, ids)).encode()).hexdigest())
                of_text.append(hashlib.sha256(c.decode(ids)).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n, pa.int64()), pa.array(of_ids, pa.string()), pa.array(of_text, pa.string())],
                ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"],
            )

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(digested, schema)
