"""Clean a corpus of documents for training: languages, copies, near-copies, source weights, token ids."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from shopcast.llm import bpe, exact_dedup, language_id, mixing, simhash
from shopcast.session import materialize


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in one of the languages that the corpus labels; others go."""
    return language_id.keep_known(docs)


def without_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return simhash.drop_near_duplicates(docs, words=4, max_bits=4)


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The sources in their target shares; a document may come up to three times."""
    return mixing.mix_documents(docs).select(*docs.columns)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The token ids of every document of the mix."""
    return bpe.encode_documents(docs, bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")))


#: Each stage takes the documents that its predecessor kept.
STAGES = [
    ("language", known_languages),
    ("exact copies", without_copies),
    ("near copies", without_near_copies),
    ("source mix", mixed_sources),
    ("token ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents; each stage's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, folder), f"corpus-{name.replace(' ', '-')}")
    return docs
