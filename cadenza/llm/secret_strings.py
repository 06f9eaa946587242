"""Secrets in texts: known forms, and random strings found by token efficiency.

Known forms are assignments to names such as `password`, cloud access keys, and long
hexadecimal strings. Beyond these, a tokenizer's vocabulary tells random strings from
names: it was built from text, so words and identifiers take few tokens for their
length, while keys take many. Strings with letters that have few characters per token
are reported, except for digests and ids of a known form.

Null texts are empty. Repeated rows are each searched.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tokens import codec

# Kinds in their order, with the pattern, the group whose length counts, and its least length.
KNOWN = (
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 8),
    ("access", re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    ("hex", re.compile(r"[0-9a-f]{32,}"), 0, 32),
)
RANDOM = "random"
STRING = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
LETTER = re.compile(r"[A-Za-z]")
# Digests in hexadecimal and UUIDs.
IDENTIFIER = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}|[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12})", re.I)
CHARS_PER_TOKEN = 2.0
MASK = "[SECRET]"

Span = tuple[int, int, str]


def known_spans(text: str) -> list[Span]:
    """Secrets of a known form, ordered by start and kind."""
    found = [
        (m.start(), order, m.end(), kind)
        for order, (kind, pattern, group, least) in enumerate(KNOWN)
        for m in pattern.finditer(text)
        if m.end(group) - m.start(group) >= least
    ]
    return [(start, end, kind) for start, _, end, kind in sorted(found)]


def random_spans(text: str, rank_file: bytes, known: list[Span]) -> list[Span]:
    """Strings with few characters per token that no known secret overlaps."""
    found = []
    for m in STRING.finditer(text):
        string = m.group()
        if not LETTER.search(string) or IDENTIFIER.fullmatch(string.strip("-_=/+")):
            continue
        if len(string) / len(codec(rank_file).encode(string)) >= CHARS_PER_TOKEN:
            continue
        if not any(start < m.end() and m.start() < end for start, end, _ in known):
            found.append((m.start(), m.end(), RANDOM))
    return found


def joined(spans: list[Span]) -> str:
    """Spans as kind:start:end, comma-joined; characters, end exclusive."""
    return ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)


def masked(text: str, spans: list[Span]) -> str:
    """The text with every span replaced by MASK; spans that overlap share one."""
    out, at = [], 0
    for start, end, _ in sorted(spans):
        if start >= at:
            out += [text[at:start], MASK]
        at = max(at, end)
    return "".join([*out, text[at:]])


def secrets(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, counts per known kind, the SHA-256
    of the joined known spans, and all spans joined."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts, digests, spans = {kind: [] for kind, *_ in KNOWN}, [], []
            for value in batch.column(1):
                text = value.as_py() or ""
                known = known_spans(text)
                for kind, column in counts.items():
                    column.append(sum(k == kind for _, _, k in known))
                digests.append(hashlib.sha256(joined(known).encode()).hexdigest())
                order = [*counts, RANDOM].index
                spans.append(joined(sorted(known + random_spans(text, shared.value, known), key=lambda s: (s[0], order(s[2])))))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, pa.int64()) for c in counts.values()), pa.array(digests, pa.string()), pa.array(spans, pa.string())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"],
            )

    schema = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(searched, schema)


def without_secrets(docs: DataFrame, rank_file: bytes) -> DataFrame:
    """`docs` with every secret in its text column replaced by MASK; all other
    columns and all rows stay as they are."""
    shared = docs.sparkSession.sparkContext.broadcast(rank_file)
    at = docs.columns.index("text")

    def cleaned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for value in batch.column(at):
                text = value.as_py()
                if text:
                    known = known_spans(text)
                    text = masked(text, known + random_spans(text, shared.value, known))
                texts.append(text)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    return docs.mapInArrow(cleaned, docs.schema)
