"""Exact deduplication by progressive refinement: length, then a hash of the start, then the full text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"


def normalized(text: Column) -> Column:
    """The text with every run of ASCII white space made one space; null counts as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), WHITE_SPACE, " ")


def _keyed(docs: DataFrame, id_col: str, text_col: str, prefix_chars: int) -> DataFrame:
    norm = normalized(F.col(text_col))
    return docs.select(F.col(id_col).alias("id"), norm.alias("norm")).select(
        "id", "norm", F.length("norm").alias("n"), F.xxhash64(F.substring("norm", 1, prefix_chars)).alias("head")
    )


def mark_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", prefix_chars: int = 64, digest_col: str | None = None) -> DataFrame:
    """One row per input row: id, n_chars, text_hash, keep_id, group_size and kept.

    Texts are equal when they are identical after ``normalized``.  Of equal
    texts the row with the smallest id stays; its id is ``keep_id``.

    Rows are grouped by length first, groups of several by a hash of their
    first ``prefix_chars`` characters, and only rows that still share both with
    another row have their full text hashed (SHA-256, ``text_hash``; null for
    the others, which are unique).  Each stage counts with map-side partial
    aggregation and writes its surviving keys, so a length or text that holds a
    third of all rows is spread over many tasks.

    Null and empty texts are equal.  Rows repeated under one id are copies of
    each other: one of them stays.  A null id sorts after every other id.  An
    empty table gives no rows.  Other columns are ignored.

    With ``digest_col``, a column of that name holds the SHA-256 of every row's
    normalised text, unique or not.
    """
    digest = [] if digest_col is None else [digest_col]
    keyed = _keyed(docs, id_col, text_col, prefix_chars)
    narrow = materialize(keyed.select("n", "head"), "dedup-keys")
    lengths = materialize(narrow.groupBy("n").count().where("count > 1").select("n"), "dedup-lengths")
    heads = materialize(
        narrow.join(lengths, "n", "left_semi").groupBy("n", "head").count().where("count > 1")
        .select("n", "head", F.lit(True).alias("shared")),
        "dedup-heads",
    )
    hashed = materialize(
        keyed.join(heads, ["n", "head"], "left")
        .select("id", "n", F.when(F.col("shared"), F.sha2("norm", 256)).alias("text_hash"), *[F.sha2("norm", 256).alias(c) for c in digest])
        .withColumn("row", F.monotonically_increasing_id()),
        "dedup-hashes",
    )
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row"))
    groups = materialize(
        hashed.where("text_hash is not null").groupBy("text_hash").agg(first.alias("first"), F.count("*").alias("rows")),
        "dedup-groups",
    )
    marked = hashed.where("text_hash is not null").join(groups, "text_hash").select(
        "id", "n", "text_hash", F.col("first.id").alias("keep_id"), F.col("rows").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"), *digest,
    )
    unique = hashed.where("text_hash is null").select(
        "id", "n", "text_hash", F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(True).alias("kept"), *digest
    )
    return marked.unionByName(unique).withColumnsRenamed({"id": id_col, "n": "n_chars"})


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that ``mark_duplicates`` keeps, with all their columns.

    Different texts under one id, or without an id, are different documents and
    all stay.  The rows are written with a key of their own that tells them apart.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"))
    rows = materialize(docs.select(doc.alias("doc"), key.alias("key")), "dedup-rows")
    marked = mark_duplicates(rows.select("key", F.col("doc").getField(text_col).alias("text")), "key", "text")
    kept = marked.where("kept").select(F.col("key.row").alias("kept_row"))
    return rows.join(kept, F.col("key.row") == F.col("kept_row"), "left_semi").select("doc.*")
