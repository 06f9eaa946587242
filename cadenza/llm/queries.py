"""The corpus operators applied to the tables of a data folder.

Each function takes (spark, data_dir) and returns one row per row of its table,
unless it says otherwise.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm import (
    benchmark_leaks,
    collocations,
    languages,
    near_texts,
    packing,
    personal_data,
    secret_strings,
    sharding,
    tokens,
    toxicity,
    vector_links,
    web_archives,
)
from cadenza.llm.tables import fresh_folder, read_table

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
WORD_TOKENIZER = "word_bpe_49k.json"


def rank_file(folder: str | None = None) -> bytes:
    """The multilingual rank file of a tokenizer folder, by default TOKENIZER_DIR."""
    return tokens.read_ranks(os.path.join(folder or os.environ["TOKENIZER_DIR"], RANK_FILE))


def word_tokenizer(folder: str | None = None) -> str:
    """The word tokenizer of a tokenizer folder, by default TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], WORD_TOKENIZER), encoding="utf-8") as file:
        return file.read()


def fold(parts: int) -> Column:
    """A document's part in a split of the corpus into so many, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share 85 percent of their four-word shingles."""
    return near_texts.near_text_groups(read_table(spark, data_dir, "documents"), words=4, share=85)


def token_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return tokens.token_digests(read_table(spark, data_dir, "documents"), rank_file())


def leaked_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per document and benchmark item that it holds."""
    return benchmark_leaks.leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document."""
    return secret_strings.secrets(read_table(spark, data_dir, "documents"), rank_file())


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """A model fitted on the labelled documents outside the held-out quarter."""
    return toxicity.train(docs, labels.where(fold(4) != 2))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with its offending sentences."""
    docs = read_table(spark, data_dir, "documents")
    scored = toxicity.score(docs, toxicity_model(docs, read_table(spark, data_dir, "labels")))
    return scored.select("doc_id", F.coalesce(fold(4) == 2, F.lit(False)).alias("held_out"), "score", "predicted", "sentences")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every document, learned outside the held-out fifth."""
    docs = read_table(spark, data_dir, "documents")
    model = languages.train(docs.where(fold(5) != 0))
    # The fold is a function of doc_id, so it is computed from the result.
    return languages.identify(docs, model).select("doc_id", F.coalesce(fold(5) == 0, F.lit(False)).alias("held_out"), "lang_pred", "score")


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document in one of 16 shards, and where it would be with 17."""
    tree = sharding.tree_of(16)
    return sharding.shard_documents(read_table(spark, data_dir, "documents"), tree, sharding.with_new_region(tree, 16))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document, with the terms that disclose it."""
    return personal_data.personal_data(read_table(spark, data_dir, "documents"))


def near_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of embeddings with a cosine of 0.9 or more."""
    return vector_links.near_vectors(read_table(spark, data_dir, "embeddings"), cosine=0.9)


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page, written to web archives and read back from them."""
    folder = fresh_folder(spark, "archives")
    web_archives.write_archives(read_table(spark, data_dir, "pages"), folder)
    return web_archives.read_archives(spark, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's pieces of up to 2048 tokens, and the sequences they are packed in."""
    return packing.packed_documents(read_table(spark, data_dir, "documents"), word_tokenizer(), capacity=2048, keep_ids=False)


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 strongest phrases of two or three words of every language."""
    return collocations.collocations(read_table(spark, data_dir, "documents"))
