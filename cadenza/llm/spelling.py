"""Groups of words that are spelling variants of one another.

Two words are near if one edit (a character inserted, dropped or replaced) turns one into
the other. They are found by chunks: a word is cut into two disjoint chunks, of which one
edit leaves at least one whole, and that chunk stands in the other word too, shifted by one
place at most. So the shorter word of a pair sends its chunks, the longer one its grams in
those places, and equal ones meet in a join. The edit is then in the rest of the word,
which is cut in two again, so that words meet only if they agree in three quarters, and a
common beginning or ending alone brings no words together. What meets is verified by edit
distance.

Words are runs of letters of Latin-1 with A-Z in lower case. Null texts have none, and
repeated rows count each time.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import stored

LETTERS = re.compile("[A-Za-zÀ-ÿ]+")
SMALL = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}
HELD_WORDS = 300_000  # distinct words that a task counts before it sends them on


def word_counts(docs: DataFrame) -> DataFrame:
    """(word, n): how often each word occurs in the texts of `docs`."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column(0):
                held.update(LETTERS.findall((text.as_py() or "").translate(SMALL)))
                if len(held) >= HELD_WORDS:
                    yield _counts_batch(held)
                    held = Counter()
        yield _counts_batch(held)

    parts = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(counted, "word string, n long")
    return parts.groupBy("word").agg(F.sum("n").alias("n"))


def _counts_batch(held: Counter[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], ["word", "n"])


def _quarters(word: Column, size: Column, shift: int) -> Column:
    """Keys of a word for its meeting with words of `size` characters, which are `shift`
    shorter: the half and the quarter that an edit elsewhere leaves whole."""
    half = F.floor(size / 2).cast("int")
    keys = []
    # The edit is in the part from `start` on, of `rest` characters in the shorter word.
    for name, chunk, start, rest in (
        ("a", F.substring(word, F.lit(1), half), half, size - half),
        ("b", F.substring(word, half + 1 + shift, size - half), F.lit(0), half),
    ):
        cut = F.floor(rest / 2).cast("int")
        before = F.substring(word, start + 1, cut)
        after = F.substring(word, start + cut + 1 + shift, rest - cut)
        keys += [F.concat_ws(" ", F.lit(name + "a"), size, chunk, before), F.concat_ws(" ", F.lit(name + "b"), size, chunk, after)]
    return F.array(*keys)


def near_words(words: DataFrame) -> DataFrame:
    """(a, b) for all words in the column `word` that are one edit apart, once for each
    pair; words of fewer than four characters have no chunks to meet by."""
    size = F.length("word")
    chunks = words.select(F.col("word").alias("a"), F.explode(_quarters(F.col("word"), size, 0)).alias("key"))
    grams = words.select(
        F.col("word").alias("b"),
        F.explode(F.concat(_quarters(F.col("word"), size, 0), _quarters(F.col("word"), size - 1, 1))).alias("key"),
    )
    met = chunks.join(grams, "key").where("length(a) < length(b) OR a < b")
    return met.where(F.levenshtein("a", "b", 1) == 1).select("a", "b").distinct()


def spelling_forms(counts: DataFrame, near: DataFrame, ratio: int) -> DataFrame:
    """`counts` (word, n) with n_near, and with form and form_n: the commonest near word,
    the first of equals, if it is at least `ratio` times as common as the word."""
    both = near.union(near.select("b", "a")).toDF("word", "other")
    other = counts.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = (
        both.join(other, "other")
        .groupBy("word")
        .agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("rank"), "other")).alias("best"))
    )
    common = -F.col("best.rank") >= ratio * F.col("n")
    return counts.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, F.col("best.other")).alias("form"), F.when(common, -F.col("best.rank")).alias("form_n"),
    )


def with_roots(forms: DataFrame) -> DataFrame:
    """`forms` with root, where a word's forms lead in the end. Each round doubles the
    steps taken; forms grow more common at every step, so there are few and no circles."""
    steps = stored(forms.where("form IS NOT NULL").select("word", F.col("form").alias("root")), "spelling-steps")
    while True:
        further = steps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = stored(steps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "spelling-steps")
        steps = joined.drop("moved")
        if joined.where("moved").isEmpty():
            return forms.join(steps, "word", "left").withColumn("root", F.coalesce("root", "word"))


def spelling_variants(docs: DataFrame, min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """Per word of `docs` (text) with at least `min_chars` characters, four or more, and
    `min_count` occurrences: word, form, root, n, n_near and form_n."""
    counts = stored(word_counts(docs).where((F.length("word") >= min_chars) & (F.col("n") >= min_count)), "word-counts")
    forms = stored(spelling_forms(counts, near_words(counts), ratio), "spelling-forms")
    return with_roots(forms).select("word", "form", "root", "n", "n_near", "form_n")
