"""Document fingerprints: every shingle hash below a fixed fraction, comparable between short and long texts."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopcast.session import materialize

#: A hash is kept if its first ``SCALE_BITS`` bits are zero, that is one hash in 2 ** SCALE_BITS, or if it is the text's smallest.
SCALE_BITS = 2
#: Bits kept of such a hash.
HASH_BITS = 32


def sketch(text: Column) -> Column:
    """Sorted distinct hashes of the text's five-word shingles that fall below the fixed fraction, or else the smallest one.

    A shorter text is one shingle; a text without words has none.  So every
    text with words has a sketch.  One that holds only a hash above the
    fraction matches texts with the same smallest hash, but is not found
    within a longer text, which keeps only hashes below the fraction.
    """
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    # one-element transform: the value is computed once, not once per use
    let = lambda value, use: F.get(F.transform(F.array(value), use), 0)

    def hashes(w: Column) -> Column:
        at = F.sequence(F.lit(0), F.greatest(F.size(w) - 5, F.lit(0)))
        each = F.transform(at, lambda i: F.shiftrightunsigned(F.xxhash64(*[F.get(w, i + k) for k in range(5)]), 64 - SCALE_BITS - HASH_BITS))
        low = lambda e: let(F.array_min(e), lambda least: F.filter(e, lambda h: (h < 2**HASH_BITS) | (h == least)))
        kept = F.transform(let(each, low), lambda h: h.bitwiseAND(F.lit(2**HASH_BITS - 1)))
        return F.when(F.size(w) > 0, F.array_sort(F.array_distinct(kept))).otherwise(F.array().cast("array<bigint>"))

    return let(words, hashes)


def fingerprint(hashes: Column) -> Column:
    """The sketch as text: eight hexadecimal digits for each hash, in order."""
    return F.array_join(F.transform(hashes, lambda h: F.lower(F.lpad(F.hex(h), HASH_BITS // 4, "0"))), "")


def containment(a: Column, b: Column) -> Column:
    """Estimated share of the smaller text's shingles that the other one has; 1 if neither has words, 0 if only one has."""
    least = F.least(F.size(a), F.size(b))
    return F.when(least > 0, F.size(F.array_intersect(a, b)) / least).otherwise((F.size(a) == F.size(b)).cast("double"))


def followers(docs: DataFrame) -> DataFrame:
    """(id, taker, n_taker): for each id, the next greater one and its text's length; the greatest goes to the smallest.

    ``docs`` has the columns id and n.  The ids are sorted by ranges; only the
    bounds of the ranges meet in one window.
    """
    ids = docs.groupBy("id").agg(F.max("n").alias("n")).repartitionByRange("id")
    ids = materialize(ids.withColumn("part", F.spark_partition_id()), "sketch-ids")
    inside = Window.partitionBy("part").orderBy("id")
    taker = F.struct(F.col("id").alias("taker"), F.col("n").alias("n_taker"))
    near = ids.withColumn("next", F.lead(taker).over(inside))
    bounds = ids.groupBy("part").agg(F.min(taker).alias("first"))
    across = Window.orderBy("part")
    everything = Window.partitionBy(F.lit(1))
    bounds = bounds.select("part", F.coalesce(F.lead("first").over(across), F.min("first").over(everything)).alias("first"))
    return near.join(bounds, "part").select("id", F.coalesce("next", "first").alias("next")).select("id", "next.*")


def compare_with_edit(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """How well fingerprints find an edited text, and how rarely an unrelated one.

    The edited text has the document's last half replaced by the start of the
    next document in descending id order (after the last: the first).  Columns:
    the id, n_chars, text, edited, sketch, edited_sketch and next_sketch.

    A null text counts as empty.  Rows repeated under one id all stay; a
    neighbour that is repeated gives its smallest text.  A null id is ignored.
    """
    base = docs.where(F.col(id_col).isNotNull()).select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    pairs = followers(base.select("id", F.char_length("text").alias("n")))
    given = base.join(pairs, "id").select("taker", F.expr("substring(text, 1, int(n_taker div 2))").alias("head"), sketch(F.col("text")).alias("next_sketch"))
    given = given.groupBy("taker").agg(F.min(F.struct("head", "next_sketch")).alias("given"))
    n = F.char_length("text")
    edited = F.expr("concat(substring(text, 1, char_length(text) - int(char_length(text) div 2)), substring(given.head, 1, int(char_length(text) div 2)))")
    whole = base.join(given, F.col("id") == F.col("taker")).select("id", "text", edited.alias("edited"), F.col("given.next_sketch").alias("next_sketch"))
    return whole.select(
        F.col("id").alias(id_col), n.cast("long").alias("n_chars"), "text", "edited",
        sketch(F.col("text")).alias("sketch"), sketch(F.col("edited")).alias("edited_sketch"), "next_sketch",
    )
