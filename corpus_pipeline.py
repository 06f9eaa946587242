"""From raw documents to training tokens, in five stages.

Each stage takes (spark, docs, sf_dir) and returns a DataFrame; `run` writes each
result to the shared folder and hands the written copy to the next stage. All but the
last return the columns of the documents table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import benchmark_leaks, near_texts, secret_strings, tokens, toxicity
from cadenza.llm.membership import without, without_repeats
from cadenza.llm.queries import rank_file, toxicity_model
from cadenza.llm.tables import read_table, stored

SHINGLE_WORDS = 5
SHARE_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.keep_clean(docs, model)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of near copies, and one
    row of each repeated id and text. Rows without an id are in no group and all stay."""
    docs = without_repeats(docs)
    groups = near_texts.near_text_groups(docs, SHINGLE_WORDS, SHARE_PERCENT)
    others = groups.where("doc_id <> component_id").select("doc_id").distinct()
    others = stored(others, "near-copies")
    return without(docs, others)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item, however short."""
    found = benchmark_leaks.leaks(docs, read_table(spark, sf_dir, "benchmark"))
    return without(docs, stored(found.select("doc_id").distinct(), "leaking"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and n_chars as it is then."""
    clean = secret_strings.without_secrets(docs, rank_file())
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document."""
    return tokens.encode_texts(docs, rank_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("tokens", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
