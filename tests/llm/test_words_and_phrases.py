"""Packing, spelling variants and collocations against plain versions of their rules, on
small made-up rows with nulls, empty texts, repeated rows and extra columns."""

import itertools
import random
import re
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from cadenza.llm import collocations, packing, spelling
from cadenza.llm.queries import word_tokenizer

DOCS = "doc_id long, text string, lang string, length long, count long"


def docs_of(spark, texts, langs=(None,)):
    rows = zip(range(len(texts)), texts, itertools.cycle(langs))
    return spark.createDataFrame([(i, t, lang, 0, 0) for i, t, lang in rows], DOCS)


def plain_collocations(rows, least, cover, top):
    counts, totals = Counter(), Counter()
    for text, lang in rows:
        for piece in re.split(r"[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for k in (1, 2, 3):
                counts.update((lang or "und", *words[i : i + k]) for i in range(len(words) - k + 1))
    often = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = Counter()
    for p, a in often.items():
        if len(p) == 4:
            for inner in (p[:3], (p[0], *p[2:])):
                covered[inner] = max(covered[inner], a)
    found = {}
    for (lang, *words), a in often.items():
        if 100 * covered[(lang, *words)] >= cover * a and covered[(lang, *words)]:
            continue
        cuts = []
        for k in range(1, len(words)):
            left, right = counts[(lang, *words[:k])], counts[(lang, *words[k:])]
            cuts.append((1000000 * a * a // (left * right), k, left, right))
        score, _, left, right = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(words).encode(), left, right))
    return {
        (lang, i + 1, phrase.decode(), -a, left, right, totals[lang], -score)
        for lang, rows in found.items()
        for i, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top])
    }


def test_collocations(spark):
    g = random.Random(5)
    words = ["New", "york", "city", "of", "the", "é", "漢字", "O'Neil", "x-y"]
    texts = [None, "", " . , ", "word"] + [
        "".join(g.choice(words) + g.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\n"]) for _ in range(g.randrange(200))) for _ in range(60)
    ]
    texts += ["new york city " * 900, texts[9], "only here " * 30]
    langs = ("en", "de", None)
    docs = docs_of(spark, texts, langs).repartition(5)
    rows = list(zip(texts, itertools.cycle(langs)))
    for top in (2000, 7):
        got = {tuple(r) for r in collocations.collocations(docs, top=top).collect()}
        assert got == plain_collocations(rows, 10, 50, top)
    assert collocations.collocations(docs.limit(0)).count() == 0


def test_automata_keep_counts_and_share_states(spark):
    texts = [f"{a} {b} end" for a in "abcdefgh" for b in "stuvwxyz"]
    rows = collocations.task_automata(docs_of(spark, texts, ["en"]).select("lang", "text").coalesce(1), 3, 1).collect()
    [(_, _, words, arcs_of, label, weight, target)] = rows
    arcs = np.frombuffer(label, np.uint32)
    # Each of the 64 beginnings goes on with the same word, so one arc serves all of them.
    assert len(arcs) < 8 + 8 + 1 + 64 + 8 + 2
    assert np.frombuffer(weight, np.uint64).max() == 64


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    i = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    return a[i + 1 :] == b[i + 1 :] or a[i + 1 :] == b[i:] or a[i:] == b[i + 1 :]


def test_spelling_variants(spark):
    g = random.Random(6)
    base = ["separate", "necessary", "Straße", "élève", "rhythm", "aaaaaa", "abababab", "accommodation"]
    texts = [None, "", "12 !", "separate" * 3000]
    for word in base:
        forms = {word}
        for _ in range(12):
            i, c = g.randrange(len(word) + 1), g.choice("aeé")
            forms |= {word[:i] + word[i + 1 :], word[:i] + c + word[i:], word[:i] + c + word[i + 1 :]}
        texts += [" ".join([form] * g.choice([2, 5, 6, 30, 31, 200])) for form in sorted(forms)]
    counts = Counter(w for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")))
    counts = {w: n for w, n in counts.items() if len(w) >= 6 and n >= 5}
    near = {w: sorted((v for v in counts if one_edit(w, v)), key=lambda v: (-counts[v], v)) for w in counts}
    form = {w: vs[0] if vs and counts[vs[0]] >= 5 * counts[w] else None for w, vs in near.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    got = {tuple(r) for r in spelling.spelling_variants(docs_of(spark, texts)).collect()}
    assert got == {(w, form[w], root(w), n, len(near[w]), counts.get(form[w])) for w, n in counts.items()}
    assert any(form[w] and form[form[w]] for w in counts)
    assert spelling.spelling_variants(docs_of(spark, texts).limit(0)).count() == 0


def test_packed_documents(spark):
    g = random.Random(7)
    pool = ["Hello", "world.", "it's", "a.b", "..", "x.,", "ÉCOLE", "İstanbul", "ΟΔΟΣ", "é", "漢字", "🙂", "\x1f", " ", "\t", "1234", "<|endoftext|>", "Wait,", "supercalifragilistic" * 9]
    texts = [None, "", "\n \n", "long " * 700] + [g.choice([" ", "\n", "  "]).join(g.choices(pool, k=g.randrange(60))) for _ in range(150)]
    texts += [texts[5]] * 40
    library = Tokenizer.from_str(word_tokenizer())
    library.encode_special_tokens = True
    ids = [[*library.encode(t or "", add_special_tokens=False).ids, 0] for t in texts]
    capacity = 256
    pieces = packing.packed_documents(docs_of(spark, texts).repartition(3), word_tokenizer(), capacity).cache()
    rows = pieces.collect()
    expected = {(d, k, at, tuple(own[at : at + capacity])) for d, own in enumerate(ids) for k, at in enumerate(range(0, len(own), capacity))}
    assert {(r.doc_id, r.piece, r.start, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in rows} == expected
    assert all(r.ids_crc32 == zlib.crc32(r.ids) and 4 * r.length == len(r.ids) for r in rows) and len(rows) == len(expected)
    bins = {}
    for r in sorted(rows, key=lambda r: r.offset):
        own = bins.setdefault(r.sequence_id, bytearray())
        assert 4 * r.offset == len(own)
        own += r.ids
    assert max(map(len, bins.values())) <= 4 * capacity
    assert len(bins) <= -(-sum(map(len, ids)) // capacity) + 1
    assert {r.sequence_id: bytes(r.ids) for r in packing.sequences(pieces).collect()} == bins
    assert packing.packed_documents(docs_of(spark, texts).limit(0), word_tokenizer()).count() == 0


def test_evolution_betters_plans():
    g = random.Random(8)
    lengths = dict(Counter(g.choice([g.randrange(300, 700), g.randrange(20, 90)]) for _ in range(4000)))
    start = packing.best_fit({}, lengths, 1000)
    best = packing.evolved([start], 1000, 0, seed=1)[0]
    assert packing.merit(best) < packing.merit(start)
    held = Counter()
    for kind, count in best.items():
        assert sum(kind) <= 1000
        for length in kind:
            held[length] += count
    assert held == lengths
