"""Phrases whose words stand together more often than their parts suggest, by language.

Phrases are counted with weighted acyclic automata. An automaton reads a phrase word by
word; the arc of its last word carries the phrase's count, and states with equal arcs are
one state, so the many phrases that go on alike share their endings. Every task builds
automata from the sorted phrases of its own texts, one for each range of prefixes. Those
of one range are then united and their counts summed. To score a phrase, its parts are
looked up by walking all wanted parts through the automaton of their range at once.

A range holds the phrases whose first two words hash into it, so that even a very common
first word is spread, and there are as many ranges as the amount of text asks for. Counts
are whole numbers throughout. Null texts are empty, a null language is `und`, and repeated
rows count each time.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadenza.llm.tables import stored
from cadenza.llm.words import LOWER, hash_spans, mix, slices, text_bytes, translated, word_spans

BREAKS = b".,;:!?\n\x0b\x0c\r"  # no phrase crosses these
# Per byte: 1 inside words, which blanks, tabs and breaks end.
INSIDE = bytes(b not in b" \t" + BREAKS for b in range(256))
BREAKING = bytes(b in BREAKS for b in range(256))

SLICE_BYTES = 1 << 21  # text whose phrases are sorted at once
RANGE_BYTES = 1 << 23  # text for each range of prefixes
COPIES = 8  # places in which the parts of one range are looked up

AUTOMATON = "words binary, arcs binary, label binary, weight binary, target binary"
COLUMNS = [c.split()[0] for c in AUTOMATON.split(", ")]


@dataclass(frozen=True)
class Automata:
    """One or more automata in a row. State k has arcs[k] arcs, sorted by label; an
    automaton's last state is its start. Label n stands for word n - 1."""

    words: pa.Array
    starts: np.ndarray
    arcs: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    target: np.ndarray

    def phrases(self, longest: int) -> tuple[np.ndarray, np.ndarray]:
        """All phrases, as rows of labels filled up with 0, and their counts."""
        first = np.cumsum(self.arcs) - self.arcs
        state = self.starts
        path = np.zeros((len(state), 0), dtype=np.int64)
        rows, counts = [], []
        for length in range(1, longest + 1):
            size = self.arcs[state]
            arc = np.repeat(first[state] - np.cumsum(size) + size, size) + np.arange(size.sum())
            path = np.column_stack([np.repeat(path, size, axis=0), self.label[arc]])
            state, weight = self.target[arc], self.weight[arc]
            rows.append(np.pad(path[weight > 0], ((0, 0), (0, longest - length))))
            counts.append(weight[weight > 0])
        return np.concatenate(rows), np.concatenate(counts)

    def counts(self, phrases: np.ndarray) -> np.ndarray:
        """The count of each row of labels in the first automaton, 0 if it is not there."""
        span = len(self.words) + 2
        arcs = np.repeat(np.arange(len(self.arcs)), self.arcs) * span + self.label
        state = np.full(len(phrases), self.starts[0])
        found = np.zeros(len(phrases), dtype=np.int64)
        for label in phrases.T:
            wanted = state * span + label
            arc = np.minimum(np.searchsorted(arcs, wanted), len(arcs) - 1)
            known = arcs[arc] == wanted
            found = np.where(label > 0, np.where(known, self.weight[arc], 0), found)
            state = np.where(known, self.target[arc], 0)
        return found


def _joined(lengths: np.ndarray, data: np.ndarray) -> pa.Array:
    """Binary values of the given lengths, which follow each other in `data`."""
    offsets = np.append(0, np.cumsum(lengths)).astype(np.int64)
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data))])


def _parted(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a binary column, and each value's bounds in them."""
    return text_bytes(column.cast(pa.large_binary()).view(pa.large_string()))


def automata_of(columns: list[pa.Array]) -> Automata:
    """The automata that rows of the columns of AUTOMATON hold."""
    data, bounds = _parted(columns[0])
    blank = data == 32
    ends = np.flatnonzero(blank)
    words = _joined(np.diff(np.append(-1, ends)) - 1, data[~blank])
    parts = [_parted(c) for c in columns[1:]]
    arcs, label, weight, target = (np.frombuffer(raw, t).astype(np.int64) for (raw, _), t in zip(parts, (np.uint32, np.uint32, np.uint64, np.uint32)))
    states, own = parts[0][1] // 4, np.diff(parts[1][1] // 4)
    label += np.repeat(np.searchsorted(ends, bounds[:-1]), own)
    return Automata(words, states[1:] - 1, arcs, label, weight, target + np.repeat(states[:-1], own))


def summed(phrases: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct rows of labels in order, with the sum of their counts."""
    if not len(phrases):
        return phrases, counts
    span = int(phrases.max()) + 1
    key, top = phrases[:, 0].astype(np.int64), span
    for column in phrases.T[1:]:
        if top * span >= 1 << 63:
            key = np.unique(key, return_inverse=True)[1]
            top = len(key)
        key, top = key * span + column, top * span
    order = np.argsort(key)
    key = key[order]
    start = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
    return phrases[order[start]], np.add.reduceat(counts[order], start)


def _first_equal(start: np.ndarray, size: np.ndarray, arcs: np.ndarray) -> np.ndarray:
    """For each state, given as a run of rows of `arcs`, the first state with equal arcs."""
    mark = np.zeros(len(arcs), dtype=np.uint64)
    for column in arcs.T:
        mark = mix(mark * np.uint64(3) + column.astype(np.uint64))
    _, first, group = np.unique(np.add.reduceat(mark, start), return_index=True, return_inverse=True)
    like = first[group]
    # Equal marks only suggest equal states, so the arcs themselves decide.
    same = size == size[like]
    at = np.arange(len(arcs)) + np.repeat(np.where(same, start[like] - start, 0), size)
    equal = np.logical_and.reduceat((arcs[at] == arcs).all(1), start)
    return np.where(same & equal, like, np.arange(len(start)))


def packed_automata(words: pa.Array, owner: np.ndarray, phrases: np.ndarray, counts: np.ndarray) -> list[pa.Array]:
    """The columns of AUTOMATON, with an automaton of its phrases and their words for each
    owner from 0 on. Phrases are distinct, and sorted by owner and label."""
    owners = int(owner[-1]) + 1
    rows = np.column_stack([owner, phrases])
    new = np.ones(rows.shape, dtype=bool)
    new[1:] = np.logical_or.accumulate(rows[1:] != rows[:-1], axis=1)
    length = np.count_nonzero(phrases, axis=1)
    target = np.zeros(len(phrases), dtype=np.int64)  # state after the prefix that begins in a row
    states = np.ones(owners, dtype=np.int64)  # each automaton's states so far; state 0 has no arcs
    kept, sizes, whose = [], [np.zeros(owners, np.int64)], [np.arange(owners)]
    for depth in reversed(range(phrases.shape[1])):
        row = np.flatnonzero(new[:, depth + 1] & (phrases[:, depth] > 0))
        if not len(row):
            continue
        arcs = np.column_stack([owner[row], phrases[row, depth], np.where(length[row] == depth + 1, counts[row], 0), target[row]])
        parent = np.flatnonzero(new[:, depth])
        group = np.searchsorted(parent, row, side="right") - 1
        start = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        size = np.diff(np.append(start, len(row)))
        like = _first_equal(start, size, arcs)
        own = like == np.arange(len(start))
        of = arcs[start[own], 0]
        number = np.zeros(len(start), dtype=np.int64)
        number[own] = states[of] + np.arange(len(of)) - np.searchsorted(of, of)
        states += np.bincount(of, minlength=owners)
        target = np.zeros(len(phrases), dtype=np.int64)
        target[parent[group[start]]] = number[like]
        kept.append(arcs[np.repeat(own, size)])
        sizes.append(size[own])
        whose.append(of)
    arcs = np.concatenate(kept)
    of, label, weight, to = arcs[np.argsort(arcs[:, 0], kind="stable")].T
    by_state = np.argsort(np.concatenate(whose), kind="stable")
    span = len(words) + 1
    used, place = np.unique(of * span + label, return_inverse=True)
    first = np.searchsorted(used, np.arange(owners + 1) * span)
    ended = pc.binary_join_element_wise(words.take(pa.array(used % span - 1)), *(pa.scalar(x, pa.large_binary()) for x in (b"", b" ")))
    data, bounds = _parted(ended)
    own = np.bincount(of, minlength=owners)
    return [
        _joined(np.diff(bounds[first]), data),
        _joined(4 * states, np.concatenate(sizes)[by_state].astype(np.uint32)),
        _joined(4 * own, (place - first[of] + 1).astype(np.uint32)),
        _joined(8 * own, weight.astype(np.uint64)),
        _joined(4 * own, to.astype(np.uint32)),
    ]


def word_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hash of each word, the same in every task."""
    data, bounds = _parted(words)
    return hash_spans(data, bounds[:-1], bounds[1:])


def prefix_range(hashes: np.ndarray, phrases: np.ndarray, ranges: int) -> np.ndarray:
    """The range of each row of labels, from its first two words."""
    of = np.append(np.uint64(0), hashes)
    return (mix(of[phrases[:, 0]] * np.uint64(3) + of[phrases[:, 1]]) % np.uint64(ranges)).astype(np.int64)


def labelled_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The distinct lower-case words of some texts, the label of every word in order,
    the number of the piece it stands in, and the text it is from."""
    data, bounds = text_bytes(texts)
    start, end = word_spans(data, bounds, INSIDE)
    letters = translated(data, LOWER)[translated(data, INSIDE).view(bool)]
    words = _joined(end - start, letters).dictionary_encode()
    text = np.searchsorted(bounds, start, side="right") - 1
    breaks = np.cumsum(translated(data, BREAKING), dtype=np.int64)
    piece = breaks[start] + text if len(start) else text
    return words.dictionary, words.indices.to_numpy().astype(np.int64) + 1, piece, text


def text_phrases(label: np.ndarray, piece: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct phrases of up to `longest` words within pieces, with their counts."""
    rows = []
    for length in range(1, longest + 1):
        n = len(label) - length + 1
        if n <= 0:
            break
        inside = piece[length - 1 :] == piece[:n]
        rows.append(np.zeros((int(inside.sum()), longest), dtype=np.int64))
        for k in range(length):
            rows[-1][:, k] = label[k : k + n][inside]
    phrases = np.concatenate(rows)
    return summed(phrases, np.ones(len(phrases), dtype=np.int64))


def task_automata(docs: DataFrame, longest: int, ranges: int) -> DataFrame:
    """(lang, range, automaton) of the phrases of each few megabytes of text."""

    def built(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, SLICE_BYTES):
                words, label, piece, text = labelled_words(part.column(1))
                if not len(label):
                    continue
                hashes = word_hashes(words)
                langs = part.column(0).dictionary_encode()
                lang = langs.indices.to_numpy()[text]
                for k in np.unique(lang).tolist():
                    phrases, counts = text_phrases(label[lang == k], piece[lang == k], longest)
                    place = prefix_range(hashes, phrases, ranges)
                    order = np.argsort(place, kind="stable")
                    used, owner = np.unique(place[order], return_inverse=True)
                    yield _batch(langs.dictionary[k], used, packed_automata(words, owner, phrases[order], counts[order]))

    return docs.mapInArrow(built, f"lang string, range long, {AUTOMATON}")


def _batch(lang: pa.Scalar, ranges: np.ndarray, columns: list[pa.Array]) -> pa.RecordBatch:
    head = [pa.array([lang.as_py()] * len(ranges), pa.string()), pa.array(ranges, pa.int64())]
    return pa.RecordBatch.from_arrays([*head, *(c.cast(pa.binary()) for c in columns)], ["lang", "range", *COLUMNS])


def united(parts: DataFrame, longest: int, least: int) -> DataFrame:
    """One automaton for each lang and range, with the phrases found at least `least`
    times, and `total`, the number of words counted in it."""

    def union(table: pa.Table) -> pa.Table:
        made = automata_of([table.column(c).combine_chunks() for c in COLUMNS])
        words = made.words.dictionary_encode()
        phrases, counts = made.phrases(longest)
        phrases, counts = summed(np.append(0, words.indices.to_numpy().astype(np.int64) + 1)[phrases], counts)
        total = int(counts[phrases[:, 1] == 0].sum())
        often = counts >= least
        if often.any():
            columns = packed_automata(words.dictionary, np.zeros(int(often.sum()), np.int64), phrases[often], counts[often])
        else:
            columns = [pa.nulls(1, pa.binary())] * len(COLUMNS)
        batch = _batch(table.column(0)[0], table.column(1)[:1].to_numpy(), columns)
        return pa.Table.from_batches([batch]).append_column("total", pa.array([total]))

    return parts.groupBy("lang", "range").applyInArrow(union, f"lang string, range long, {AUTOMATON}, total long")


PART = "lang string, range long, part string, phrase string, role string, n long"


def wanted_parts(counts: DataFrame, longest: int, ranges: int) -> DataFrame:
    """For every phrase of two words or more: a row with its count (role `count`), one
    for each part of each cut (role `left` or `right` and the words before the cut), which
    is still to be looked up, and one for each shorter phrase inside it (role `inside`)."""

    def asked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                made = automata_of([batch.column(c).slice(i, 1) for c in range(2, 7)])
                words, hashes = made.words.cast(pa.large_string()).to_pylist(), word_hashes(made.words)
                phrases, n = made.phrases(longest)
                size = np.count_nonzero(phrases, axis=1)
                for length in range(2, longest + 1):
                    own, count = phrases[size == length], n[size == length]
                    if not len(own):
                        continue
                    text = [" ".join([words[k - 1] for k in row[:length]]) for row in own.tolist()]
                    yield _parts(batch, i, None, None, text, "count", count)
                    for a in range(length):
                        for b in range(a + 1, length + 1):
                            if b - a == length:
                                continue
                            cut = np.zeros_like(own)
                            cut[:, : b - a] = own[:, a:b]
                            part = [" ".join([words[k - 1] for k in row[a:b]]) for row in own.tolist()]
                            if b - a > 1:
                                yield _parts(batch, i, None, None, part, "inside", count)
                            if a == 0 or b == length:
                                role = f"left{b}" if a == 0 else f"right{a}"
                                yield _parts(batch, i, prefix_range(hashes, cut, ranges), part, text, role, None)

    return counts.where("words IS NOT NULL").drop("total").mapInArrow(asked, PART)


def _parts(batch: pa.RecordBatch, i: int, place: np.ndarray | None, part: list | None, phrase: list, role: str, n: np.ndarray | None) -> pa.RecordBatch:
    size = len(phrase)
    lang = pa.array([batch.column(0)[i].as_py()] * size, pa.string())
    none = pa.nulls(size, pa.int64())
    columns = [lang, none if place is None else pa.array(place), pa.array(part or [None] * size, pa.string()), pa.array(phrase, pa.string()), pa.array([role] * size), none if n is None else pa.array(n)]
    return pa.RecordBatch.from_arrays(columns, [c.split()[0] for c in PART.split(", ")])


def looked_up(parts: DataFrame, counts: DataFrame, longest: int) -> DataFrame:
    """(lang, phrase, role, n): the count of every wanted part.

    A range's automaton comes first among its parts, which then stream past it, so no
    group has to fit in memory. The parts of one range are dealt over a few places.
    """
    copy = F.explode(F.array(*map(F.lit, range(COPIES)))).alias("copy")
    tables = counts.where("words IS NOT NULL").select("lang", "range", copy, *COLUMNS)
    asked = parts.where("part IS NOT NULL").select("lang", "range", F.pmod(F.xxhash64("phrase"), F.lit(COPIES)).cast("int").alias("copy"), "part", "phrase", "role")
    both = tables.unionByName(asked, allowMissingColumns=True)
    columns = ["part", "phrase", "role", "lang", *COLUMNS]

    def walked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made, number = None, {}
        for batch in batches:
            tables = np.flatnonzero(batch.column(4).is_valid().to_numpy(zero_copy_only=False)).tolist()
            for start, end in zip([-1, *tables], [*tables, batch.num_rows]):
                if start >= 0:
                    made = automata_of([batch.column(c).slice(start, 1) for c in range(4, 9)])
                    number = {w: k + 1 for k, w in enumerate(made.words.cast(pa.large_string()).to_pylist())}
                rows = batch.slice(start + 1, end - start - 1)
                if not rows.num_rows:
                    continue
                labels = np.zeros((rows.num_rows, longest), dtype=np.int64)
                for k, part in enumerate(rows.column(0).to_pylist()):
                    own = [number.get(w, len(number) + 1) for w in part.split(" ")]
                    labels[k, : len(own)] = own
                yield pa.RecordBatch.from_arrays([rows.column(3), rows.column(1), rows.column(2), pa.array(made.counts(labels))], ["lang", "phrase", "role", "n"])

    placed = both.repartition("lang", "range", "copy").sortWithinPartitions("lang", "range", "copy", F.col("part").asc_nulls_first())
    return placed.select(*columns).mapInArrow(walked, "lang string, phrase string, role string, n long")


def scored(counted: DataFrame, longest: int) -> DataFrame:
    """(lang, phrase, a, inside, cut) from rows (lang, phrase, role, n): `cut` holds the
    lowest score of all cuts, the words before that cut, and the counts l and r."""
    roles = ["count", "inside", *(f"{side}{k}" for k in range(1, longest) for side in ("left", "right"))]
    by_phrase = counted.groupBy("lang", "phrase").agg(*(F.max(F.when(F.col("role") == r, F.col("n"))).alias(r) for r in roles))
    whole = "decimal(38,0)"
    cuts = [
        F.when(
            F.col(f"right{k}").isNotNull(),
            F.struct(
                F.expr(f"(cast(1000000 AS {whole}) * `count` * `count`) div (cast(left{k} AS {whole}) * right{k})").cast("long").alias("score"),
                F.lit(k).alias("k"), F.col(f"left{k}").alias("l"), F.col(f"right{k}").alias("r"),
            ),
        )
        for k in range(1, longest)
    ]
    cut = F.least(*cuts) if len(cuts) > 1 else cuts[0]
    return by_phrase.where("`count` IS NOT NULL").select("lang", "phrase", F.col("count").alias("a"), "inside", cut.alias("cut"))


def best_of(rows: DataFrame, by: str, order: list, top: int) -> DataFrame:
    """The first `top` rows of each value of `by`, with their `rank`. Rows are first
    thinned out in many places, so that no task sorts all rows of a value."""
    dealt = rows.withColumn("place", F.pmod(F.xxhash64("phrase"), F.lit(256)))
    near = dealt.withColumn("rank", F.row_number().over(Window.partitionBy(by, "place").orderBy(*order))).where(F.col("rank") <= top)
    return near.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(*order)).cast("long")).where(F.col("rank") <= top).drop("place")


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, cover_percent: int = 50, top: int = 2000) -> DataFrame:
    """The `top` phrases of each language in `docs` (text, lang).

    Returns lang, rank, phrase, a (how often the phrase occurs), l and r (how often the
    parts of its weakest cut occur), n (words of the language) and score, which is a * a in
    millionths of l * r. Phrases have 2 to `longest` words and occur `least` times or more;
    one is left out if a longer one around it occurs `cover_percent` as often or more.
    """
    docs = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text")).where("text <> ''")
    size = docs.agg(F.sum(F.octet_length("text").cast("long"))).first()[0] or 0
    ranges = max(1, size // RANGE_BYTES)
    counts = stored(united(task_automata(docs, longest, ranges), longest, least), "phrase-counts")
    parts = stored(wanted_parts(counts, longest, ranges), "phrase-parts")
    counted = parts.where("part IS NULL").select("lang", "phrase", "role", "n").unionByName(looked_up(parts, counts, longest))
    kept = scored(counted, longest).where(f"inside IS NULL OR 100 * inside < {cover_percent} * a")
    kept = kept.select("lang", "phrase", "a", F.col("cut.l").alias("l"), F.col("cut.r").alias("r"), F.col("cut.score").alias("score"))
    best = best_of(kept, "lang", [F.desc("score"), F.desc("a"), F.asc("phrase")], top)
    totals = counts.groupBy("lang").agg(F.sum("total").alias("n"))
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
