"""Language of a text by cross-parsing against sample text of each language.

A text is cut into phrases, each the longest string that also occurs in a language's
sample text. The better the sample fits, the longer the phrases and the fewer there
are; phrases times the logarithm of the sample's length, per character, estimate the
cross-entropy, and the language with the least wins. A suffix automaton of the sample
gives the longest match in one step per character.

Texts are parsed in blocks of BLOCK characters, so that many blocks advance together
in one array operation; a phrase ends with its block. All of a text counts. Letters
are compared in lower case and runs of other characters as one blank.

A text that is null or has no letter is `und` with score 0. Languages with equal
entropies are taken in alphabetical order.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
SAMPLES = 200  # excerpts of each language that are learned from, at most
EXCERPT = 200  # characters of each
ALPHABET = 63  # letters told apart, the most frequent ones; all others count as one
BLOCK = 256


@dataclass
class Model:
    languages: list[str]
    letters: np.ndarray  # symbol of each code point; 0 is a blank
    steps: list[np.ndarray]  # per language: next state, plus ENDED if a phrase ends before it
    bits: np.ndarray  # per language: logarithm of the sample's length


ENDED = 1 << 30
WIDTH = ALPHABET + 3  # blank, letters, other letters, and the padding after a block
PADDING = WIDTH - 1


def suffix_automaton(symbols: np.ndarray) -> np.ndarray:
    """Transitions (state, symbol) of the automaton that accepts every substring of
    `symbols`; -1 where a string does not go on. State 0 is the empty string."""
    step = np.full((2 * len(symbols) + 2, WIDTH), -1, dtype=np.int32)
    length, link, last, size = [0], [-1], 0, 1
    for c in symbols.tolist():
        new, size = size, size + 1
        length.append(length[last] + 1)
        link.append(0)
        p = last
        while p >= 0 and step[p, c] < 0:
            step[p, c] = new
            p = link[p]
        if p >= 0:
            q = int(step[p, c])
            if length[q] == length[p] + 1:
                link[new] = q
            else:
                copy, size = size, size + 1
                length.append(length[p] + 1)
                link.append(link[q])
                step[copy] = step[q]
                while p >= 0 and step[p, c] == q:
                    step[p, c] = copy
                    p = link[p]
                link[q] = link[new] = copy
        last = new
    return step[:size]


def parsing_steps(symbols: np.ndarray) -> np.ndarray:
    """The automaton made total: where no match goes on, the phrase ends and the
    next one starts with the symbol at hand. Flat, indexed by state * WIDTH + symbol;
    states are stored multiplied by WIDTH."""
    step = suffix_automaton(symbols)
    fresh = np.maximum(step[0], 0) * WIDTH + ENDED
    total = np.where(step >= 0, step * WIDTH, fresh)
    total[:, PADDING] = np.arange(len(step)) * WIDTH
    return total.astype(np.int32).ravel()


def code_points(texts: list[str]) -> np.ndarray:
    return np.frombuffer("".join(texts).lower().encode("utf-32-le", "surrogatepass"), dtype=np.uint32)


def _symbols(text: str, letters: np.ndarray) -> np.ndarray:
    """A text's symbols, with runs of blanks as one."""
    found = letters[code_points([text])]
    keep = found > 0
    keep[1:] |= found[:-1] > 0
    return found[keep]


def fit(samples: dict[str, list[str]]) -> Model:
    """A model from excerpts per language."""
    languages = sorted(samples)
    seen, n = np.unique(code_points([t for k in languages for t in samples[k]]), return_counts=True)
    is_letter = np.array([chr(c).isalpha() for c in range(0x110000)])
    inner = is_letter[seen]
    common = seen[inner][np.argsort(-n[inner], kind="stable")][:ALPHABET]
    letters = np.where(is_letter, ALPHABET + 1, 0).astype(np.uint8)
    letters[common] = np.arange(1, len(common) + 1)
    texts = [_symbols(" ".join(samples[k]), letters) for k in languages]
    return Model(languages, letters, [parsing_steps(t) for t in texts], np.log2([len(t) + 2 for t in texts]))


def phrases(symbols: list[np.ndarray], steps: np.ndarray) -> np.ndarray:
    """Phrases per text when parsed against one language."""
    blocks = [-(-len(s) // BLOCK) for s in symbols]
    grid = np.full((sum(blocks), BLOCK), PADDING, dtype=np.uint8)
    row = 0
    for s, n in zip(symbols, blocks):
        grid[row : row + n].reshape(-1)[: len(s)] = s
        row += n
    state, count = np.zeros(len(grid), dtype=np.int32), np.ones(len(grid), dtype=np.int32)
    for column in np.ascontiguousarray(grid.T):
        state = steps[state + column]
        count += state >> 30
        state &= ENDED - 1
    return np.bincount(np.repeat(np.arange(len(blocks)), blocks), count, len(blocks))


def predict(texts: list[str | None], model: Model) -> tuple[list[str], list[float]]:
    """Language and score per text. The score is the softmax weight of the best
    language's entropy in bits per character among all languages'."""
    symbols = [_symbols(t or "", model.letters) for t in texts]
    letters = np.array([np.count_nonzero(s) for s in symbols])
    sizes = np.maximum([len(s) for s in symbols], 1)
    entropy = np.stack([phrases(symbols, s) * b / sizes for s, b in zip(model.steps, model.bits)], axis=1)
    best = entropy.argmin(1)
    weight = 1 / np.exp2(4 * (entropy.min(1)[:, None] - entropy)).sum(1)
    return [model.languages[b] if n else UNKNOWN for b, n in zip(best, letters)], np.where(letters > 0, weight, 0.0).tolist()


def train(docs: DataFrame, samples: int = SAMPLES, excerpt: int = EXCERPT) -> Model | None:
    """Fit to `docs` (doc_id, text, lang); None if no row has both text and lang.

    From each language at most `samples` excerpts of `excerpt` characters are used.
    Rows are spread over so many groups by a hash of doc_id, and each group gives an
    excerpt from the middle of one text, so the sample's size is bounded whatever
    the table's.
    """
    text = F.substring("text", F.greatest(F.lit(1), F.floor((F.length("text") - excerpt) / 2) + 1).cast("int"), F.lit(excerpt))
    rows = (
        docs.where("text IS NOT NULL AND lang IS NOT NULL")
        .select("lang", F.pmod(F.xxhash64("doc_id"), F.lit(samples)).alias("slot"), F.struct(F.xxhash64("doc_id", F.lit(1)).alias("order"), text.alias("text")).alias("row"))
        .groupBy("lang", "slot")
        .agg(F.min("row").alias("row"))
        .select("lang", "slot", "row.text")
        .collect()
    )
    found: dict[str, list[str]] = {}
    for r in sorted(rows, key=lambda r: (r.lang, r.slot)):
        found.setdefault(r.lang, []).append(r.text)
    return fit(found) if found else None


def identify(docs: DataFrame, model: Model | None) -> DataFrame:
    """(doc_id, lang_pred, score) per row of `docs` (doc_id, text); without a model
    every text is `und`."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def identified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 512):
                part = batch.slice(i, 512)
                texts = part.column(1).to_pylist()
                names, scores = predict(texts, shared.value) if shared.value else ([UNKNOWN] * len(texts), [0.0] * len(texts))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["doc_id", "lang_pred", "score"]
                )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(identified, "doc_id long, lang_pred string, score double")
