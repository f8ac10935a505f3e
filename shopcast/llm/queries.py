"""Runnable queries over a folder of tables, each ``f(spark, folder)``: one per operator of this package."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shopcast.llm import bpe, divergence, exact_dedup, language_id, mixing, repeats, search, secrets, sharding, simhash, sketch, token_files, toxicity
from shopcast.session import scratch_path


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document among 24 shards of nearly equal bytes."""
    sharded = sharding.shard_documents(_documents(spark, folder), shards=24)
    text = F.coalesce("text", F.lit(""))
    return sharded.select(
        "doc_id", "size", F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"), F.lit("bytes").alias("law"),
        "shard", "slot", F.lit(None).cast("int").alias("grown_shard"),
    )


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the mix takes of every document, next to its source's size and target."""
    drawn = mixing.draw_documents(_documents(spark, folder))
    return drawn.select("doc_id", "size", "source_size", "target", (F.col("size") * F.size("draws")).alias("taken"), F.col("draws.shard").alias("shards"))


def edit_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of every document and of its half-replaced text, and their likeness."""
    compared = sketch.compare_with_edit(_documents(spark, folder))
    return compared.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        sketch.fingerprint(F.col("sketch")).alias("fingerprint"), sketch.fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
        sketch.containment(F.col("sketch"), F.col("edited_sketch")).alias("near_edited"),
        sketch.containment(F.col("sketch"), F.col("next_sketch")).alias("near_next"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """For every document, the one that stays of its group of equal texts."""
    marked = exact_dedup.mark_duplicates(_documents(spark, folder), digest_col="text_sha256")
    return marked.select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes that they decode to."""
    ranks = bpe.read_ranks(_tokenizer_file("byte_bpe_multi_50k.tiktoken"))
    encoded = bpe.encode_documents(_documents(spark, folder), ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2(bpe.decoded(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


@F.arrow_udf(LongType())
def _ids_crc32(ids: pa.Array) -> pa.Array:
    """Unsigned crc32 of each list's ids as little-endian unsigned 32-bit numbers."""
    return pa.array([zlib.crc32(np.asarray(x.values, "<u4")) for x in ids], pa.int64())


def token_files_index(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's ids lie in the corpus's token files, read back from the files."""
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = scratch_path(spark, "token-files")
    token_files.write_token_files(_documents(spark, folder), path, definition)
    read = token_files.read_token_files(spark, path)
    return read.select("doc_id", "start", F.size("token_ids").cast("long").alias("n_tokens"), _ids_crc32("token_ids").alias("ids_crc32"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, by models trained on three quarters of the labelled ones."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    models = language_id.train(docs.where(~held_out & F.col("lang").isNotNull()))
    found = language_id.identify(docs.select("doc_id", "text", held_out.alias("held_out")), models)
    return found.select("doc_id", "held_out", "lang_pred", "score", "cross_entropy", "known")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The SimHash of every document and the group of near-duplicates that it belongs to."""
    grouped = simhash.near_duplicates(_documents(spark, folder), words=4, max_bits=4)
    return grouped.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for every document, learned from four fifths of the labelled ones."""
    docs = _documents(spark, folder)
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    model = toxicity.train(docs.select("doc_id", "text").where(~held_out).join(labels, "doc_id"))
    scored = toxicity.score(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return scored.select("doc_id", "held_out", F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, and a digest of the rest."""
    cut = repeats.remove_repeats(_documents(spark, folder))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Which sources of a language differ most in their words, and by which terms."""
    return divergence.source_divergence(_documents(spark, folder))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets: counts by pattern, a digest of those spans, and all spans."""
    ranks = bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken"))
    found = secrets.find_secrets(_documents(spark, folder), ranks)
    of_kind = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    by_pattern = secrets.span_list(F.filter("spans", lambda s: s["kind"] != "random"))
    return found.select("doc_id", of_kind("assign"), of_kind("access"), of_kind("hex"), F.sha2(by_pattern, 256).alias("base_sha256"), secrets.span_list(F.col("spans")).alias("spans"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 50 documents that match each benchmark item best by their words."""
    return search.rank_documents(_documents(spark, folder), spark.read.parquet(f"{folder}/benchmark.parquet"))
