"""Each corpus operator against a plain version of its rule, on small made-up rows
with nulls, empty texts, repeated rows and extra columns."""

import base64
import hashlib
import itertools
import os
import random
import re

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from cadenza.llm import benchmark_leaks, languages, near_texts, personal_data, secret_strings, sharding, tokens, toxicity, vector_links, web_archives
from cadenza.llm.components import connected
from cadenza.llm.queries import rank_file

WORDS = ["sun", "moon", "river", "stone", "cloud", "tree", "bird", "road", "house", "lamp", "door", "glass", "rain", "wind", "leaf", "hill"]
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def sentence(g, n):
    return " ".join(g.choice(WORDS) + str(g.randrange(40)) for _ in range(n))


def docs_of(spark, texts):
    return spark.createDataFrame([(i, t, None, "made up", 0) for i, t in enumerate(texts)], DOCS)


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components(spark):
    g = random.Random(1)
    links = [(g.randrange(300), g.randrange(300)) for _ in range(200)] + [(k, k + 1) for k in range(400, 460)] + [(500, 500)]
    found = {r.node: r.component for r in connected(spark.createDataFrame(links, "a long, b long")).collect()}
    expected = roots({x for pair in links for x in pair}, links)
    assert found == {n: r for n, r in expected.items() if n != 500 and any(n in p and p[0] != p[1] for p in links)}
    assert connected(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize(("words", "share", "few"), [(4, 85, 32), (5, 80, 2)])
def test_near_texts(spark, monkeypatch, words, share, few):
    monkeypatch.setattr(near_texts, "FEW", few)
    monkeypatch.setattr(near_texts, "BLOCK", few * 2)
    g = random.Random(words)
    texts = [None, "", " \n", "one", "One", "one two", "one two three"]
    for n in (8, 30, 90, 400):
        base = sentence(g, n).split()
        for _ in range(14):  # copies with more and more changed words
            copy = list(base)
            for _ in range(g.randrange(0, max(2, n // 25))):
                copy[g.randrange(n)] = "changed" + str(g.randrange(99))
            texts.append(" ".join(copy))
        texts += [sentence(g, n), " ".join(base).upper()]
    sets = []
    for t in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets.append({tuple(w[k : k + words]) for k in range(max(1, len(w) - words + 1))} if w else set())
    links = [(i, j) for i, j in itertools.combinations(range(len(texts)), 2) if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= share * len(sets[i] | sets[j])]
    expected = roots(range(len(texts)), links)
    got = near_texts.near_text_groups(docs_of(spark, texts), words, share).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {i: (len(sets[i]), expected[i]) for i in expected}


def test_a_passage_found_everywhere_brings_no_texts_together(spark, monkeypatch):
    compared = []
    monkeypatch.setattr(near_texts, "screened", lambda members, share, find=near_texts.screened: compared.append(members.count()) or find(members, share))
    g = random.Random(9)
    passage = sentence(g, 60)
    texts = [f"{sentence(g, 100)} {passage} {sentence(g, 100)}" for _ in range(150)]
    texts += [texts[0] + " end", texts[1] + " end"]
    got = {r.doc_id: r.component_id for r in near_texts.near_text_groups(docs_of(spark, texts), 5, 80).collect()}
    assert got == {k: k for k in range(150)} | {150: 0, 151: 1}
    assert compared == [0]


def test_near_vectors(spark):
    g = np.random.default_rng(2)
    base = g.standard_normal((40, 16))
    rows = [base[k % 40] * g.uniform(0.5, 9) + g.standard_normal(16) * 0.3 * (k // 40) for k in range(160)] + [base[0]] * 3 + [np.zeros(16), np.full(16, np.nan)]
    vectors = [(i, v.tolist(), 1) for i, v in enumerate(rows)] + [(900, None, 1), (901, [], 1), (902, [1.0, None], 1), (903, [1.0, 0.0], 1), (904, [2.0, 0.1], 1)]
    unit = {i: np.array(v) / np.linalg.norm(v) for i, v, _ in vectors if v and None not in v and np.isfinite(v).all() and any(v)}
    links = [(i, j) for i, j in itertools.combinations(unit, 2) if len(unit[i]) == len(unit[j]) and unit[i] @ unit[j] >= 0.9]
    expected = roots([v[0] for v in vectors], links)
    got = vector_links.near_vectors(spark.createDataFrame(vectors, "vec_id long, embedding array<double>, label int")).collect()
    assert {r.vec_id: (r.n_links, r.component_id, r.kept) for r in got} == {i: (sum(i in p for p in links), c, c == i) for i, c in expected.items()}


def test_near_vectors_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(vector_links, "TILE", 20)
    monkeypatch.setattr(vector_links, "STRIP", 4)
    monkeypatch.setattr(vector_links, "WIDTH", 8)
    g = np.random.default_rng(5)
    base = g.standard_normal((30, 8))
    rows = np.array([base[k % 30] + g.standard_normal(8) * 0.15 for k in range(150)], dtype=np.float32)
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(rows)], "vec_id long, embedding array<float>")
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1, keepdims=True)
    links = [(i, j) for i, j in itertools.combinations(range(150), 2) if unit[i] @ unit[j] >= 0.9]
    expected = roots(range(150), links)
    assert {r.vec_id: (r.n_links, r.component_id) for r in vector_links.near_vectors(vectors).collect()} == {i: (sum(i in p for p in links), c) for i, c in expected.items()}
    # Each tile that a vector meets gets a copy of it, so a copy must be small.
    sent = vector_links.rotated(vectors).selectExpr("max(length(vector) + length(place))").first()[0]
    assert sent == 8 * (4 + 4)


def test_tokens_equal_the_library(spark):
    ranks = rank_file()
    own = tokens.Codec(ranks)
    library = tiktoken.Encoding("test", pat_str=tokens.PATTERN, mergeable_ranks=own.ranks, special_tokens={})
    g = random.Random(3)
    pool = ["a", "é", "ß", " ", "  ", "\n", "0", "12", "the", "ing", "\t", "'s", "漢", "　", "\x85", "🙂", "-"]
    texts = ["", "a" * 5000, "".join(g.choice("abcdeing") for _ in range(5000))] + ["".join(g.choices(pool, k=50)) for _ in range(200)]
    rows = docs_of(spark, [None, *texts])
    encoded = {r.doc_id: r.ids for r in tokens.encode_texts(rows, ranks).collect()}
    assert encoded == dict(enumerate([[], *map(library.encode_ordinary, texts)]))
    decoded = {r.doc_id: bytes(r.data).decode() for r in tokens.decode_texts(tokens.encode_texts(rows, ranks), ranks).collect()}
    assert decoded == dict(enumerate(["", *texts]))
    digests = {r.doc_id: r for r in tokens.token_digests(rows, ranks).collect()}
    assert digests[2].ids_sha256 == hashlib.sha256(",".join(map(str, encoded[2])).encode()).hexdigest()


def test_leaks_allow_a_tenth_of_edits(spark):
    g = random.Random(4)
    item = sentence(g, 12)
    edited = item[:20] + "x" + item[21:50] + item[51:]
    far = "".join("x" if k % 5 == 0 else c for k, c in enumerate(item))
    docs = docs_of(spark, [None, "", sentence(g, 50), f"before {item.upper()} after", f"before\n{edited.replace(' ', '  ')}", far, item])
    items = spark.createDataFrame([(1, item), (2, None), (3, ""), (4, "sun")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in benchmark_leaks.leaks(docs, items).collect()} == {(3, 1, 0), (4, 1, 2), (6, 1, 0)}
    assert benchmark_leaks.leaks(docs, items.limit(0)).count() == 0


def test_items_too_short_for_an_edit_match_as_whole_words(spark):
    docs = docs_of(spark, ["Who is  Ada?", "who is adam", "who was ada?", "so who is ada"])
    items = spark.createDataFrame([(1, "is ada"), (2, " ")], "item_id long, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in benchmark_leaks.leaks(docs, items).collect()} == {(0, 1, 0), (3, 1, 0)}
    assert benchmark_leaks.leaks(docs, items, min_chars=20).count() == 0


def test_secrets(spark):
    # Made-up credentials.
    key, random_key = "AKIA" + "Q7" * 8, "x9Qz7Kp2Vw4Rt8Lm3Nc6Yb1Hs5"
    digest = "ABCDEF12" * 5
    texts = [None, "", f"id {key}.", 'Password: "short" password = "long-enough1"', f"key {random_key} end", f"sum {digest}", "a" * 40]
    docs = docs_of(spark, texts)
    got = {r.doc_id: r for r in secret_strings.secrets(docs, rank_file()).collect()}
    assert [got[k].spans for k in range(7)] == ["", "", "access:3:23", "assign:18:42", "random:4:30", "", "hex:0:40"]
    assert got[4].base_sha256 == hashlib.sha256(b"").hexdigest()
    clean = {r.doc_id: r.text for r in secret_strings.without_secrets(docs, rank_file()).collect()}
    assert clean[4] == "key [SECRET] end" and clean[0] is None and clean[5] == texts[5]


def test_random_strings_of_letters_are_secrets():
    # Made-up keys.
    key, name = "xQzKpVwRtLmNcYbHsJgDfWqZ", "internationalisation_of_documents"
    text = f"key {key} in {name} 12345678901234567890 {'-' * 30}"
    assert secret_strings.random_spans(text, rank_file(), []) == [(4, 4 + len(key), "random")]


def test_personal_data(spark):
    # Made-up people and numbers; 4111 1111 1111 1111 is a well-known test number.
    known = "mail a.b@c.example or 10.0.0.1, 999.1.1.1; card 4111 1111 1111 1111 and +1 (555) 010-9999"
    named = [f"{w} Zyxwert wrote from zy@mail.example {w}" for w in WORDS[:4]]
    texts = [None, "", known, *named, " ".join(WORDS)]
    got = {r.doc_id: r for r in personal_data.personal_data(docs_of(spark, texts)).collect()}
    assert got[2].spans == "email:5:18,ip:22:30,card:48:67,phone:72:89"
    assert (got[2].n_email, got[2].n_ip, got[2].n_card, got[2].n_phone) == (1, 1, 1, 1)
    assert got[0].spans == got[1].spans == got[7].spans == ""
    assert all(f"term:{t.index('Zyxwert')}:{t.index('Zyxwert') + 7}" in got[3 + k].spans for k, t in enumerate(named))


def plain_spans(text):
    """The spans of the known forms by Python's own patterns."""

    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    forms = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 12 <= len(re.sub("[^0-9]", "", v)) <= 19 and luhn(re.sub("[^0-9]", "", v))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= len(re.sub("[^0-9]", "", v)) <= 15),
    }
    found = [(m.start(), k, kind, m.end()) for k, (kind, (form, valid)) in enumerate(forms.items()) for m in re.finditer(form, text) if valid(m.group())]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_personal_data_in_long_and_random_texts(spark):
    # Made-up addresses and numbers.
    g = random.Random(10)
    bits = ["a", "é", "@", ".", " ", " ", "-", "+", "(", ",", "\n", "7", "10.0.0.1", "a@b.co", "4111 1111 1111 1111", "+1 555 010 9999", "'", "語", "🎉"]
    texts = ["".join(g.choices(bits, k=3000)) for _ in range(20)]
    texts += [" ".join(f"u{k}@mail.example" for k in range(100_000)), "1" * 50_000 + " 10.0.0.1" * 2000]
    got = {r.doc_id: r for r in personal_data.personal_data(docs_of(spark, texts)).collect()}
    for k, text in enumerate(texts):
        want = plain_spans(text)
        assert got[k].base_sha256 == hashlib.sha256(want.encode()).hexdigest()
    assert got[20].n_email == 100_000


def test_disclosing_terms_are_found_away_from_their_entity(spark):
    # Made-up people and addresses.
    filler = [" ".join(f"{w}{k}" for w in WORDS) for k in range(60)]
    beside = [f"{filler[k]} Zyxwert zy@mail.example {filler[k]}" for k in range(20)]
    kinds = [f"{filler[k]} Mailbox u{k}@mail.example {filler[k]}" for k in range(20, 30)]
    away = [f"{filler[40]} {w} {filler[41]} {filler[42]}" for w in ("zyxwert", "MAILBOX", "other")]
    got = {r.doc_id: r.spans for r in personal_data.personal_data(docs_of(spark, [*beside, *kinds, *away, *filler])).collect()}
    at = len(filler[40]) + 1
    assert [got[k] for k in (30, 31, 32)] == [f"term:{at}:{at + 7}"] * 2 + [""]


def test_personal_data_is_generalised_or_removed(spark):
    # Made-up people and numbers.
    named = [f"{w} Zyxwert wrote from zy@mail.example {w}" for w in WORDS[:4]]
    docs = docs_of(spark, [None, "", "é a.b@c.example, 10.0.0.1.", " ".join(WORDS * 9), *named])
    general = personal_data.without_personal_data(docs)
    got = {r.doc_id: r for r in general.collect()}
    assert general.columns == docs.columns and len(got) == 8 and got[4].source == "made up"
    assert [got[k].text for k in range(4)] == [None, "", "é [EMAIL], [IP].", " ".join(WORDS * 9)]
    assert got[4].text == "sun [TERM] [TERM] [TERM] [EMAIL] sun"
    assert {r.doc_id: r.text for r in personal_data.without_personal_data(docs, remove=True).collect()}[2] == "é , ."


def test_languages():
    g = random.Random(5)
    parts = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "ein", "ung", "ver"]}
    text = {k: lambda p=p: " ".join("".join(g.choices(p, k=3)) for _ in range(60)) for k, p in parts.items()}
    model = languages.fit({k: [make() for _ in range(20)] for k, make in text.items()})
    names, scores = languages.predict([None, "", "12 !", *(text[k]() for k in ("aa", "bb", "aa"))], model)
    assert names == ["und", "und", "und", "aa", "bb", "aa"] and scores[:3] == [0, 0, 0] and min(scores[3:]) > 0.5


def test_letters_beyond_the_basic_plane():
    model = languages.fit({"aa": ["kato miru " * 20], "got": ["𐌰𐍄𐍄𐌰 𐌿𐌽𐍃𐌰𐍂 " * 20]})
    names, scores = languages.predict(["😀🎉 🚀", "𐌿𐌽𐍃𐌰𐍂 𐌰𐍄𐍄𐌰", "miru 😀 kato"], model)
    assert names == ["und", "got", "aa"] and scores[0] == 0 < min(scores[1:])


def test_sharding(spark):
    docs = docs_of(spark, [None, "", *(WORDS * 200)])
    for n in (1, 5, 16):
        tree = sharding.tree_of(n)
        rows = sharding.shard_documents(docs, tree, sharding.with_new_region(tree, n)).collect()
        assert all(r.grown_shard in (r.shard, n) for r in rows)
        for shard in range(n):
            slots = sorted(r.slot for r in rows if r.shard == shard)
            assert slots == list(range(len(slots))) and len(slots) > len(rows) / n * 0.6


def test_archives(spark, tmp_path):
    pages = spark.createDataFrame([(3, "u", "<p>é</p>"), (1, None, None), (2, "v", "<p>é</p>"), (4, "w\r\nx", ""), (5, "y", "z" * 3_000_000), (6, "y", "end")], "page_id long, url string, html string")
    index = web_archives.write_archives(pages, str(tmp_path / "archive"))
    rows = {r.page_id: r for r in web_archives.read_archives(spark, str(tmp_path / "archive")).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in rows.items()} == {1: ("response", None), 2: ("response", None), 3: ("revisit", 2), 4: ("revisit", 1), 5: ("response", None), 6: ("response", None)}
    assert rows[3].payload_digest == base64.b32encode(hashlib.sha1("<p>é</p>".encode()).digest()).decode()
    for place in index.collect():
        bundle = pa.BufferReader((tmp_path / "archive" / "bundles" / place.bundle).read_bytes())
        record = web_archives.read_frame(bundle, web_archives.frame_sizes(bundle), place.frame)[place.offset : place.offset + place.length]
        assert web_archives.record_id(place.page_id).encode() in record
    wanted = spark.createDataFrame([(5,), (3,), (3,), (99,)], "page_id long")
    assert sorted(web_archives.read_pages(spark, str(tmp_path / "archive"), wanted).collect()) == [rows[3], rows[5]]


def test_archived_pages_that_repeat_an_id(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "a"), (1, "u", "b"), (2, "v", "b"), (3, "w", "c")], "page_id long, url string, html string")
    web_archives.write_archives(pages, str(tmp_path / "archive"))
    rows = web_archives.read_archives(spark, str(tmp_path / "archive")).collect()
    assert sorted((r.page_id, bytes(r.payload), r.refers_to or 0) for r in rows) == [(1, b"a", 0), (1, b"b", 0), (2, b"", 1), (3, b"c", 0)]


def test_damaged_payloads_are_noticed():
    record = web_archives.warc_record(1, "u", b"content", 1)
    (whole,) = web_archives.parse_records(record)
    assert web_archives.checked(*whole)[0] == 7
    (damaged,) = web_archives.parse_records(record.replace(b"content", b"c0ntent"))
    with pytest.raises(ValueError):
        web_archives.checked(*damaged)


def test_toxicity_finds_the_sentence(spark):
    g = random.Random(6)
    clean = [". ".join(sentence(g, 6) for _ in range(5)) for _ in range(400)]
    toxic = [k % 4 == 0 for k in range(400)]
    texts = [t.replace(". ", ". vile ", 1) if bad else t for t, bad in zip(clean, toxic)]
    docs = docs_of(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(k, int(bad)) for k, bad in enumerate(toxic)] + [(3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels.where("doc_id < 300 OR doc_id IS NULL"))
    got = {r.doc_id: r for r in toxicity.score(docs, model).collect()}
    assert sum(got[k].predicted == toxic[k] for k in range(300, 400)) >= 97
    worst = got[304].sentences[0]
    assert texts[304].encode()[worst.start : worst.start + worst.length].startswith(b"vile")
    assert got[400].score == got[401].score == 0
    assert toxicity.keep_clean(docs, model).columns == docs.columns


def test_long_texts_are_toxic_by_their_words_only(spark):
    g = random.Random(7)
    texts = [". ".join(sentence(g, 6) for _ in range(5)) + (". vile" if k % 4 == 0 else "") for k in range(400)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(400)], "doc_id long, toxic int")
    model = toxicity.train(docs_of(spark, texts), labels)
    long = ". ".join(sentence(g, 6) for _ in range(20_000))
    clean, toxic = toxicity.score(docs_of(spark, [long, long + ". vile"]), model).orderBy("doc_id").collect()
    assert clean.predicted == 0 and toxic.predicted == 1


def test_long_texts_are_learned_from(spark):
    g = random.Random(8)
    texts = [". ".join(sentence(g, 6) for _ in range(400)) + (". vile" if k % 4 == 0 else "") for k in range(60)]
    labels = spark.createDataFrame([(k, int(k % 4 == 0)) for k in range(60)], "doc_id long, toxic int")
    model = toxicity.train(docs_of(spark, texts), labels)
    assert [r.predicted for r in toxicity.score(docs_of(spark, ["vile", "sun"]), model).orderBy("doc_id").collect()] == [1, 0]


def test_near_copies_keep_one_row_of_repeated_ids(spark):
    g = random.Random(9)
    a, b, c = (sentence(g, 40) for _ in range(3))
    rows = [(1, a), (1, a), (2, a), (3, b), (4, c), (4, c), (None, a), (None, a)]
    docs = spark.createDataFrame([(i, t, None, "made up", 0) for i, t in rows], DOCS)
    kept = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert sorted((r.doc_id or 0, r.text) for r in kept.collect()) == sorted([(0, a), (0, a), (1, a), (3, b), (4, c)])


def test_pipeline_keeps_clean_documents(spark, data_root):
    result = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert 0 < result.count() <= spark.read.parquet(os.path.join(data_root, "sf0.001", "documents.parquet")).count()
    assert result.where(F.col("ids").isNull()).count() == 0


def test_items_of_any_length_are_leaks(spark, tmp_path):
    # Made-up items of 5, 15 and 25 characters; one edit is allowed for every ten.
    items = ["plume", "quartz lanterns", "violet harbour bell tower"]
    texts = ["a plume b", "a plumes b", "a plums b", "so quartz lanterns", "so quarts lanterns", "so quarts lantern", "violet harbor bell towers", "violet bell", None]
    spark.createDataFrame(list(enumerate(items)), "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = docs_of(spark, texts)
    found = benchmark_leaks.leaks(docs, spark.read.parquet(str(tmp_path / "benchmark.parquet"))).collect()
    assert sorted(map(tuple, found)) == [(0, 0, 0), (3, 1, 0), (4, 1, 1), (6, 2, 1)]
    kept = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert sorted(r.doc_id for r in kept.collect()) == [1, 2, 5, 7, 8]
