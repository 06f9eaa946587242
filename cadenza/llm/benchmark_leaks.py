"""Documents that hold benchmark items, with some edits allowed.

An item may differ from a passage by as many edits (inserted, dropped or changed
characters) as a share of its length. Cut into more pieces than that budget, it leaves
at least one piece untouched in any such passage, and, with the pieces taken in pairs,
one whose partner has one edit at most. All pieces of all items are looked up in one
scan of each text; where one occurs next to its partner, the passage around it is
compared with the whole item by bit-parallel edit distance.

Upper and lower case and runs of white space count as equal. Null texts hold nothing;
items that are null or blank match none. Items too short for an edit match as whole
words only. Repeated items each match; repeated documents are each
reported.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cached_property, reduce

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EDIT_PERCENT = 10
BLOCK_CHARS = 2_000_000  # characters of items searched for in one pass over the documents

SCHEMA = "doc_id long, item_id long, edits int"


def normal(text: str | None) -> str:
    return " ".join((text or "").lower().split())


def edit_distance_within(pattern: str, text: str) -> int:
    """Fewest edits that turn `pattern` into any substring of `text`, by Myers'
    bit-parallel method: one big integer holds a whole column of the table."""
    masks: dict[str, int] = defaultdict(int)
    for i, c in enumerate(pattern):
        masks[c] |= 1 << i
    full, last = (1 << len(pattern)) - 1, 1 << (len(pattern) - 1)
    up, down, score = full, 0, len(pattern)
    best = score
    for c in text:
        match = masks.get(c, 0)
        diagonal = (((match & up) + up) ^ up) | match | down
        right, left = down | (full & ~(diagonal | up)), up & diagonal
        score += bool(right & last) - bool(left & last)
        right, left = (right << 1) & full, (left << 1) & full
        up, down = left | (full & ~(diagonal | right)), right & diagonal
        best = min(best, score)
    return best


def begins_within_one_edit(piece: str, text: str) -> bool:
    """Whether `text` begins with `piece`, give or take one edit."""
    n = 0
    while n < len(piece) and n < len(text) and piece[n] == text[n]:
        n += 1
    rest = piece[n + 1 :]
    return n >= len(piece) - 1 or text.startswith(rest, n + 1) or text.startswith(rest, n) or text.startswith(piece[n:], n + 1)


def inside_word(text: str, at: int) -> bool:
    """Whether a cut before the character `at` parts a word."""
    return 0 < at < len(text) and text[at - 1].isalnum() and text[at].isalnum()


class Matcher:
    """Finds the items of one block in texts."""

    def __init__(self, items: list[tuple[int, str]], edit_percent: int) -> None:
        self.items = [(i, text, len(text) * edit_percent // 100) for i, text in items]

    @cached_property
    def pieces(self) -> ahocorasick.Automaton:
        """Every piece with its places: item, end in the item, length, and partner, which
        follows the piece or, spelt backwards, precedes it. Items without an edit budget are
        one piece without a partner."""
        where: dict[str, list[tuple[int, int, int, str | None, bool]]] = defaultdict(list)
        for k, (_, text, budget) in enumerate(self.items):
            if not budget:
                where[text].append((k, len(text), len(text), None, True))
                continue
            pairs = budget // 2 + 1
            cuts = [len(text) * p // (2 * pairs) for p in range(2 * pairs + 1)]
            for a, b, c in zip(cuts[::2], cuts[1::2], cuts[2::2]):
                where[text[a:b]].append((k, b, b - a, text[b:c], True))
                where[text[b:c]].append((k, c, c - b, text[a:b][::-1], False))
        automaton = ahocorasick.Automaton()
        for piece, places in where.items():
            automaton.add_word(piece, places)
        automaton.make_automaton()
        return automaton

    def find(self, text: str) -> dict[int, int]:
        """Edits per item (by index) that the text holds."""
        found: dict[int, int] = {}
        seen: set[tuple[int, int]] = set()
        for end, places in self.pieces.iter(text):
            for k, offset, length, partner, follows in places:
                if partner is None:
                    if not (inside_word(text, end + 1 - length) or inside_word(text, end + 1)):
                        found[k] = 0
                    continue
                size = len(partner) + 1
                start = end + 1 if follows else end + 1 - length
                beside = text[start : start + size] if follows else text[max(0, start - size) : start][::-1]
                if not begins_within_one_edit(partner, beside):
                    continue
                _, item, budget = self.items[k]
                # Starts of the passage that are close together are checked as one.
                near = (end + 1 - offset) // (budget + 1)
                if found.get(k) == 0 or (k, near) in seen:
                    continue
                seen.add((k, near))
                start = near * (budget + 1)
                window = text[max(0, start - budget) : start + 2 * budget + 1 + len(item)]
                edits = 0 if item in window else edit_distance_within(item, window)
                if edits <= min(budget, found.get(k, budget)):
                    found[k] = edits
        return found


def _blocks(items: DataFrame, min_chars: int) -> Iterator[list[tuple[int, str]]]:
    block, size = [], 0
    for item in items.select(F.col("item_id").cast("long"), "text").where("text IS NOT NULL").toLocalIterator():
        text = normal(item.text)
        if len(text) < max(min_chars, 1):
            continue
        block.append((item.item_id, text))
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def leaks(docs: DataFrame, items: DataFrame, edit_percent: int = EDIT_PERCENT, min_chars: int = 1) -> DataFrame:
    """(doc_id, item_id, edits) for each row of `docs` (doc_id, text) and each row
    of `items` (item_id, text) it holds, with the fewest edits found. Items shorter than
    `min_chars` are left out.

    The documents are read once per BLOCK_CHARS characters of items, and only one
    block is in memory at a time.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("text IS NOT NULL")
    context = docs.sparkSession.sparkContext

    def search(block: list[tuple[int, str]]) -> DataFrame:
        shared = context.broadcast(Matcher(block, edit_percent))

        def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matcher = shared.value
            for batch in batches:
                rows = [
                    (doc.as_py(), matcher.items[k][0], edits)
                    for doc, text in zip(batch.column(0), batch.column(1))
                    for k, edits in matcher.find(normal(text.as_py())).items()
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()), pa.array([r[2] for r in rows], pa.int32())],
                    ["doc_id", "item_id", "edits"],
                )

        return docs.mapInArrow(searched, SCHEMA)

    parts = [search(block) for block in _blocks(items, min_chars)]
    return reduce(DataFrame.union, parts) if parts else docs.sparkSession.createDataFrame([], SCHEMA)
