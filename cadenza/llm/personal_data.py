"""Personal data in texts, and the terms that give it away.

Addresses, numbers and cards are found by their form. Other words can reveal them as
well: a name that is mostly seen beside one e-mail address tells as much as the
address. How much a term t discloses about an entity e is their pointwise mutual
information, relative to the information -log2 p(e) of the entity itself. Both are
estimated over the words of the corpus: p(e) is the share of words near e, and p(e | t)
the share of t's places that are near e. The score is 1 when t is never seen away from
e. Terms that score DISCLOSURE or more, seen near e in at least MIN_TEXTS different
texts, are reported as kind `term` wherever they stand, or generalised or removed. Each kind of entity is scored
like an entity, so values that are seen only once or twice count as evidence too.

All of it is done by built-in column functions. Long texts are searched in parts, cut
where neither an entity nor a word can go on, so the work grows in step with their
length. Null texts are empty. Words inside an entity belong to it and are no terms.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cadenza.llm.tables import stored

# The patterns of the known forms. A search that fails at the start of a run of
# characters also fails inside it, so matches start at a run's start or right after
# the match before (\G); possessive quantifiers keep long runs from being retried.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?+[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}

WORD = r"[\p{L}][\p{L}\p{N}'-]{2,}+"
# A stretch of text that ends where no word goes on.
STRETCH = r"(?s).{1,256}+[\p{L}\p{N}'-]*+"
PART_CHARS = 4096
# A longer text is cut after a letter and before a blank, or before a character that
# no word and no known form contains.
PART = rf"(?s).{{{PART_CHARS}}}.*?(?:(?<=\p{{L}})(?= )|(?=[^\p{{L}}\p{{N}}'._%+@ ()-]))|.+"
REACH = 60  # characters on either side of an entity in which a term is near it
MIN_TEXTS = 3
DISCLOSURE = 0.9  # share of an entity's information that a term must disclose
TERM = "term"
SPANS = "array<struct<start:int,rank:int,end:int,kind:string>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(digits: Column) -> Column:
    """Whether a number's check digit fits: every second digit from the right counts
    double, less 9 if above 9, and the sum ends in 0."""
    back = F.transform(F.split(F.reverse(digits), ""), lambda d: d.cast("int"))
    sums = F.transform(back, lambda d, i: F.when(i % 2 == 0, d).otherwise(d * 2 - F.when(d > 4, 9).otherwise(0)))
    return F.aggregate(sums, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    n = F.length(_digits(value))
    if kind == "ip":
        return F.forall(F.split(value, r"\."), lambda p: (F.length(F.ltrim(p, F.lit("0"))) <= 3) & (F.coalesce(F.substring(p, -3, 3).cast("int"), F.lit(0)) <= 255))
    if kind == "card":
        return n.between(12, 19) & _luhn(_digits(value))
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def matches(text: Column, pattern: str) -> Column:
    """All matches of a pattern, as (start, end, value) in characters.

    The text between matches comes from splitting at them, so a match starts where
    the lengths before it add up to."""
    values = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    gaps = F.transform(F.split(text, pattern, -1), F.length)
    none = F.array().cast("array<struct<start:int,end:int,value:string>>")
    found = F.aggregate(
        F.arrays_zip(F.slice(gaps, F.lit(1), F.size(values)).alias("gap"), values.alias("value")),
        F.struct(F.lit(0).alias("at"), none.alias("found")),
        lambda acc, m: F.struct(
            (acc["at"] + m["gap"] + F.length(m["value"])).alias("at"),
            F.concat(
                acc["found"],
                F.array(F.struct((acc["at"] + m["gap"]).alias("start"), (acc["at"] + m["gap"] + F.length(m["value"])).alias("end"), m["value"].alias("value"))),
            ).alias("found"),
        ),
    )["found"]
    return F.when(text.rlike(pattern), found).otherwise(none)


def _entities(text: Column) -> Column:
    """The valid matches of all known forms in a text, by start and then kind."""

    def of_kind(rank: int, kind: str) -> Column:
        return F.transform(
            F.filter(matches(text, PATTERNS[kind]), lambda m: _valid(kind, m["value"])),
            lambda m: F.struct(m["start"].alias("start"), F.lit(rank).alias("rank"), m["end"].alias("end"), F.lit(kind).alias("kind"), m["value"].alias("value")),
        )

    return F.array_sort(F.concat(*[of_kind(rank, kind) for rank, kind in enumerate(PATTERNS)]))


def _moved(spans: Column, by: Column) -> Column:
    return F.transform(spans, lambda s: s.withField("start", s["start"] + by).withField("end", s["end"] + by))


def _count(kind: str) -> Column:
    return F.size(F.filter("known", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def known_entities(docs: DataFrame) -> DataFrame:
    """All columns of `docs` but `text` as `row`, the hash `print` of the text, and its
    `parts`: each part's start in the text, its `value`, the `entities` of the known forms
    in it, as (start, rank, end, kind, value) with places in the part."""
    text = F.col("text")
    whole = F.array(F.struct(F.lit(0).alias("start"), F.length(text).alias("end"), text.alias("value")))
    cut = F.when(F.length(text) > PART_CHARS, matches(text, PART)).otherwise(whole)
    found = docs.select(F.struct(*[c for c in docs.columns if c != "text"]).alias("row"), F.xxhash64("text").alias("print"), cut.alias("parts"))
    return found.withColumn("parts", F.transform("parts", lambda p: p.withField("entities", _entities(p["value"]))))


def replaced(text: Column, spans: Column, by: Callable[[Column, Column], Column]) -> Column:
    """The text with each of its spans, ordered by start, replaced by what `by` makes
    of the span and the end of those before it."""
    done = F.aggregate(
        spans,
        F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts")),
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.concat(acc["parts"], F.array(F.substring(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0))), by(s, acc["at"]))).alias("parts"),
        ),
        lambda acc: F.concat(F.array_join(acc["parts"], ""), F.substring(text, acc["at"] + 1, F.length(text))),
    )
    return F.when(F.size(spans) > 0, done).otherwise(text)


def _blank(span: Column, at: Column) -> Column:
    return F.repeat(F.lit(" "), F.greatest(span["end"] - F.greatest(span["start"], at), F.lit(0)))


def _plain(part: Column) -> Column:
    """A part with blanks in place of its entities."""
    return replaced(part["value"], part["entities"], _blank)


def _words() -> Column:
    """All words of a text outside its entities."""
    return F.flatten(F.transform("parts", lambda p: F.coalesce(F.regexp_extract_all(_plain(p), F.lit(WORD), F.lit(0)), F.array().cast("array<string>"))))


def words_near(found: DataFrame) -> DataFrame:
    """(print, entities, term, start, end) for the words outside the entities, with
    the entities near each word's stretch of text; words far from all are left out.
    Places are counted from the start of the word's part."""

    def with_neighbours(part: Column, i: Column) -> Column:
        around = F.slice("parts", F.greatest(i, F.lit(1)), F.when(i == 0, 2).otherwise(3))
        return F.struct(_plain(part).alias("plain"), F.flatten(F.transform(around, lambda p: _moved(p["entities"], p["start"] - part["start"]))).alias("entities"))

    parts = found.select("print", F.explode(F.transform("parts", with_neighbours)).alias("part")).where(F.size("part.entities") > 0)
    stretches = parts.select("print", F.col("part.entities").alias("entities"), F.explode(matches(F.col("part.plain"), STRETCH)).alias("part"))
    near = F.filter("entities", lambda e: (e["start"] - REACH < F.col("part.end")) & (e["end"] + REACH > F.col("part.start")))
    each = stretches.select("print", near.alias("entities"), "part").where(F.size("entities") > 0)
    each = each.select("print", "entities", F.col("part.start").alias("low"), F.explode(matches(F.col("part.value"), WORD)).alias("m"))
    return each.select("print", "entities", F.lower("m.value").alias("term"), (F.col("low") + F.col("m.start")).alias("start"), (F.col("low") + F.col("m.end")).alias("end"))


def near_terms(found: DataFrame) -> DataFrame:
    """(entity, term, together, texts): how often a term stands within REACH characters
    of an entity, or of any entity of a kind, and in how many different texts."""
    near = F.filter("entities", lambda e: (F.col("start") >= e["start"] - REACH) & (F.col("end") <= e["end"] + REACH))
    both = F.array_distinct(F.flatten(F.transform(near, lambda e: F.array(F.lower(e["value"]), e["kind"]))))
    pairs = words_near(found.where(F.exists("parts", lambda p: F.size(p["entities"]) > 0))).select("print", "term", F.explode(both).alias("entity"))
    by_text = pairs.groupBy("entity", "term", "print").agg(F.count("*").alias("n"))
    return by_text.groupBy("entity", "term").agg(F.sum("n").alias("together"), F.count("*").alias("texts"))


def disclosing_terms(found: DataFrame) -> DataFrame:
    """The terms that disclose an entity or a kind of entity."""
    near = stored(near_terms(found), "near-terms")
    anywhere = stored(
        found.select(F.explode(_words()).alias("word")).groupBy(F.lower("word").alias("term")).agg(F.count("*").alias("anywhere")),
        "terms",
    )
    total = anywhere.agg(F.sum("anywhere")).first()[0] or 1
    information = near.groupBy("entity").agg((-F.log2(F.sum("together") / total)).alias("information")).where("information > 0")
    scored = near.where(F.col("texts") >= MIN_TEXTS).join(anywhere, "term").join(information, "entity")
    score = 1 + F.log2(F.col("together") / F.col("anywhere")) / F.col("information")
    return scored.where(score >= DISCLOSURE).select("term").distinct()


def _places(plain: Column, chosen: Column) -> Column:
    """Spans of the chosen terms in a part without its entities."""

    def within(stretch: Column) -> Column:
        hits = F.filter(matches(stretch["value"], WORD), lambda m: F.array_contains(chosen, F.lower(m["value"])))
        return F.transform(
            hits,
            lambda m: F.struct((stretch["start"] + m["start"]).alias("start"), F.lit(len(PATTERNS)).alias("rank"), (stretch["start"] + m["end"]).alias("end"), F.lit(TERM).alias("kind")),
        )

    return F.when(chosen.isNotNull(), F.flatten(F.transform(matches(plain, STRETCH), within))).otherwise(F.array().cast(SPANS))


def with_spans(docs: DataFrame) -> DataFrame:
    """All columns of `docs` but `text` as `row`, and the `parts` of the text: start,
    value, the spans `known` by their form, and `spans`, these and the disclosing terms;
    ordered by start, with places in the part."""
    found = stored(known_entities(docs), "known-entities")
    terms = stored(disclosing_terms(found), "disclosing-terms")
    held = found.select("print", F.explode(F.array_distinct(_words())).alias("word"))
    chosen = held.select("print", F.lower("word").alias("term")).join(terms, "term").groupBy("print").agg(F.collect_set("term").alias("chosen"))

    def spans(part: Column) -> Column:
        known = F.transform(part["entities"], lambda e: e.dropFields("value"))
        both = F.array_sort(F.concat(known, _places(_plain(part), F.col("chosen"))))
        return F.struct(part["start"].alias("start"), part["value"].alias("value"), known.alias("known"), both.alias("spans"))

    return found.join(stored(chosen, "texts-with-terms"), "print", "left").select("row", F.transform("parts", spans).alias("parts"))


def without_personal_data(docs: DataFrame, remove: bool = False) -> DataFrame:
    """`docs` with the personal data and disclosing terms in its text column
    generalised to their kind, as in [EMAIL], or removed; spans that overlap share
    one. All other columns and all rows stay as they are."""

    def general(span: Column, at: Column) -> Column:
        kind = F.lit("") if remove else F.concat(F.lit("["), F.upper(span["kind"]), F.lit("]"))
        return F.when(span["start"] >= at, kind).otherwise("")

    cleaned = with_spans(docs).withColumn("parts", F.transform("parts", lambda p: replaced(p["value"], p["spans"], general)))
    text = F.when(F.size("parts") == 1, F.col("parts")[0]).otherwise(F.array_join("parts", ""))
    return cleaned.select(*[text.alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def personal_data(docs: DataFrame) -> DataFrame:
    """Per row of `docs` (doc_id, text): doc_id, a count per known kind, the SHA-256
    of the known spans as kind:start:end joined by commas, and all spans so joined."""
    found = with_spans(docs.select("doc_id", "text"))
    known, spans = (F.flatten(F.transform("parts", lambda p: _moved(p[name], p["start"]))).alias(name) for name in ("known", "spans"))
    return found.select("row.doc_id", known, spans).select(
        "doc_id",
        *map(_count, PATTERNS),
        F.sha2(joined(F.col("known")), 256).alias("base_sha256"),
        joined(F.col("spans")).alias("spans"),
    )
