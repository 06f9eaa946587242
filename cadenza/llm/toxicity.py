"""Toxic documents and the sentences that make them so.

Labels exist for whole documents only, so the model is trained by multiple
instance learning: each sentence gets a probability from the words in it, and a
document is toxic unless all its sentences are clean (noisy-or). Fitting the
document labels this way teaches the sentence model which sentences are at
fault, and scoring returns them. A sentence without words that speak for toxicity has
probability 0, so a clean text stays clean however long it is.

Rows whose text is null or has no letters or digits get score 0 and no
sentences. Repeated rows are each scored; columns of the input beyond its id and
text columns are ignored by the scorer and kept by `keep_clean`.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import stored
from cadenza.llm.words import hash_spans, slices, text_bytes, translated, word_spans

THRESHOLD = 0.3
SAMPLE_DOCS = 6000  # labelled documents the model is fitted on, at most
MIN_DOCS = 8  # documents of the sample that must hold a feature for it to have a weight
LIFT = 2.0
DEVIATIONS = 4.0  # by which toxic documents must hold a feature more often than by chance
PENALTY = 0.05  # on squared weights
BIAS = -9.0  # log-odds of a sentence whose words have no weight
STEPS = 200  # of Adam, on all documents at once
STEM_BYTES = 5

# Per byte: 1 inside words, which ASCII other than letters and digits separate.
INNER = bytes(b >= 128 or chr(b).isalnum() for b in range(256))
# Per byte: 1 if it ends a sentence.
STOPS = bytes(b in b".!?\n" for b in range(256))


@dataclass
class Model:
    features: np.ndarray  # sorted hashes of the words and stems with a weight
    weights: np.ndarray


@dataclass
class Sentences:
    """The features of a text column's words, grouped into sentences. A word has
    two features in a row: itself, and its first bytes, which inflected forms share."""

    features: np.ndarray
    first: np.ndarray  # index of each sentence's first feature
    doc: np.ndarray  # index of each sentence's text
    start: np.ndarray  # first and last byte of each sentence within its text
    end: np.ndarray


def split_sentences(texts: pa.Array) -> Sentences:
    """Cut texts at full stops, question and exclamation marks and line ends."""
    data, bounds = text_bytes(texts)
    start, end = word_spans(data, bounds, INNER)
    features = np.empty(2 * len(start), dtype=np.uint64)
    features[::2] = hash_spans(data, start, end)
    features[1::2] = hash_spans(data, start, np.minimum(end, start + STEM_BYTES)) ^ np.uint64(1)
    doc = np.searchsorted(bounds, start, side="right") - 1
    part = np.searchsorted(np.flatnonzero(translated(data, STOPS)), start)
    new = np.ones(len(start), dtype=bool)
    new[1:] = (doc[1:] != doc[:-1]) | (part[1:] != part[:-1])
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(start))[: len(first)] - 1
    origin = bounds[doc[first]]
    return Sentences(features, 2 * first, doc[first], start[first] - origin, end[last] - origin)


def sentence_scores(s: Sentences, model: Model) -> np.ndarray:
    """Probability of each sentence being toxic, beyond that of one without weights."""
    if not len(s.first) or not len(model.features):
        return np.zeros(len(s.first))
    slots, used = _slots(s, model.features)
    total = np.add.reduceat(np.where(used, model.weights[slots], 0.0), s.first)
    return np.maximum(_logistic(BIAS + total) - _logistic(BIAS), 0)


def _slots(s: Sentences, known: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each feature's place among the known ones, and whether it is one of them."""
    slots = np.minimum(np.searchsorted(known, s.features), len(known) - 1)
    return slots, known[slots] == s.features


def _logistic(z: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def noisy_or(scores: np.ndarray, doc: np.ndarray, docs: int) -> np.ndarray:
    """Probability that at least one of a document's sentences is toxic."""
    return -np.expm1(np.bincount(doc, np.log1p(-np.minimum(scores, 1 - 1e-12)), docs))


def toxic_features(sample: DataFrame) -> np.ndarray:
    """The sorted features that at least MIN_DOCS documents of `sample` (toxic, text)
    hold and toxic documents hold LIFT times as often as all do, and not by chance."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            s = split_sentences(batch.column(1))
            doc = np.repeat(s.doc, np.diff(np.append(s.first, len(s.features))))
            order = np.lexsort((doc, s.features))
            feature, doc = s.features[order], doc[order]
            once = np.ones(len(order), dtype=bool)
            once[1:] = (feature[1:] != feature[:-1]) | (doc[1:] != doc[:-1])
            known, slot, n = np.unique(feature[once], return_inverse=True, return_counts=True)
            toxic = np.bincount(slot, batch.column(0).to_numpy()[doc[once]], len(known)).astype(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(known.view(np.int64)), pa.array(n.astype(np.int64)), pa.array(toxic)], ["feature", "n", "toxic"])

    docs, toxic = sample.agg(F.count("*"), F.coalesce(F.sum("toxic"), F.lit(0))).first()
    counts = sample.mapInArrow(counted, "feature long, n long, toxic long").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic"))
    share = toxic / max(docs, 1)
    expected = F.col("n") * share
    beyond = F.col("toxic") - expected > DEVIATIONS * F.sqrt(expected * (1 - share))
    chosen = counts.where((F.col("n") >= MIN_DOCS) & (F.col("toxic") >= LIFT * expected) & beyond)
    return np.sort(np.array([r.feature for r in chosen.select("feature").collect()], dtype=np.int64).view(np.uint64))


def evidence(sample: DataFrame, known: np.ndarray) -> DataFrame:
    """(toxic, sentences, slots) per document of `sample` (toxic, text) that holds known
    features: the sentence and the place among the known ones of each it holds."""
    shared = sample.sparkSession.sparkContext.broadcast(known)

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole)):
            s = split_sentences(batch.column(1))
            slots, used = _slots(s, shared.value)
            sentence = np.repeat(np.arange(len(s.first)), np.diff(np.append(s.first, len(s.features))))[used]
            offsets = np.searchsorted(s.doc[sentence], np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.int32))) for values in (sentence, slots[used])]
            yield pa.RecordBatch.from_arrays([batch.column(0), *lists], ["toxic", "sentences", "slots"]).filter(pa.array(np.diff(offsets) > 0))

    return sample.mapInArrow(found, "toxic int, sentences array<int>, slots array<int>")


def fit(known: np.ndarray, docs: list[tuple[int, list[int], list[int]]]) -> Model:
    """Fit the weights of known features to document labels by maximum likelihood;
    `docs` are rows of `evidence`."""
    y = np.array([toxic for toxic, _, _ in docs], dtype=float)
    doc, sentence, slots = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    size = 0
    for k, (_, sentences, places) in enumerate(docs):
        own, within = np.unique(sentences, return_inverse=True)
        doc.append(np.full(len(own), k))
        sentence.append(within + size)
        slots.append(np.array(places))
        size += len(own)
    doc, sentence, slots = map(np.concatenate, (doc, sentence, slots))
    w = np.zeros(len(known))
    m, v = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, STEPS + 1):
        p = _logistic(BIAS + np.bincount(sentence, w[slots], size))
        whole = np.clip(noisy_or(p, doc, len(docs)), 1e-9, 1)
        pull = np.where(y > 0, -(1 - whole) / whole, 1.0)[doc] * p
        g = np.bincount(slots, pull[sentence], len(known)) + PENALTY * w
        m, v = 0.9 * m + 0.1 * g, 0.99 * v + 0.01 * g * g
        w -= 0.2 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Model(known, w)


def train(docs: DataFrame, labels: DataFrame, sample_docs: int = SAMPLE_DOCS) -> Model:
    """Fit the model to `labels` (doc_id, toxic) of `docs` (doc_id, text).

    At most `sample_docs` labelled documents are used, chosen by a hash of
    doc_id, whatever their length; labels other than 0 and 1 are left out. Of a
    repeated doc_id one text is used. Only the places of known features reach the driver.
    """
    chosen = (
        labels.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
        .select("doc_id", F.col("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id", "toxic")
        .limit(sample_docs)
    )
    texts = docs.where("text IS NOT NULL").select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
    sample = stored(texts.groupBy("doc_id", "toxic").agg(F.min("text").alias("text")).select("toxic", "text"), "toxicity-sample")
    known = toxic_features(sample)
    rows = evidence(sample, known).collect() if len(known) else []
    return fit(known, sorted(map(tuple, rows)))


def score(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, score from 0 to 1, predicted (1
    from `threshold` on) and the offending sentences as (start, length, score)
    in bytes of the UTF-8 text, those that alone reach the threshold."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        m = shared.value
        for batch in (part for whole in batches for part in slices(whole)):
            s = split_sentences(batch.column(1))
            p = sentence_scores(s, m)
            total = noisy_or(p, s.doc, batch.num_rows)
            bad = np.flatnonzero(p >= threshold)
            found = pa.StructArray.from_arrays(
                [pa.array(s.start[bad]), pa.array(s.end[bad] - s.start[bad]), pa.array(p[bad])], ["start", "length", "score"]
            )
            offsets = np.searchsorted(s.doc[bad], np.arange(batch.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(total), pa.array((total >= threshold).astype(np.int32)), pa.ListArray.from_arrays(offsets, found)],
                ["doc_id", "score", "predicted", "sentences"],
            )

    schema = "doc_id long, score double, predicted int, sentences array<struct<start:long,length:long,score:double>>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(scored, schema)


def keep_clean(docs: DataFrame, model: Model, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs`, with all their columns, whose text scores below the
    threshold; a null text is clean."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    at = docs.columns.index("text")

    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (part for whole in batches for part in slices(whole, at)):
            s = split_sentences(batch.column(at))
            yield batch.filter(pa.array(noisy_or(sentence_scores(s, shared.value), s.doc, batch.num_rows) < threshold))

    return docs.mapInArrow(kept, docs.schema)
