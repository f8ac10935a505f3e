"""SimHash near-duplicates: fingerprints that share a variant within half the radius, linked into groups."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.llm.components import connected_components
from shopcast.session import materialize

#: Variants that a task holds at once.
VARIANTS = 4_000_000
#: Fingerprints for which a shuffle partition key is made.
FINGERPRINTS_PER_KEY = 4096


def simhash(text: str | None, words: int = 4, seed: int = 42) -> int:
    """The unsigned 64-bit SimHash of the text's shingles.

    A-Z are lower-cased; words are runs of anything but ASCII white space; each
    shingle of ``words`` words, repeats included, is joined by spaces and hashed
    with XXH64.  A bit is set if it is set in over half the hashes.  A shorter
    text is one shingle, and a text without words has fingerprint 0.
    """
    found = (text or "").encode("utf-8", "replace").lower().split()
    if not found:
        return 0
    joined, ends = b" ".join(found), np.cumsum([len(w) + 1 for w in found])
    starts = np.concatenate([[0], ends[:-1]]).tolist()
    stops = (ends - 1).tolist()[min(words, len(found)) - 1 :]
    counts, digest = np.zeros(64, "int64"), xxhash.xxh64_intdigest
    for at in range(0, len(stops), 65_536):
        part = [digest(joined[a:b], seed) for a, b in zip(starts[at : at + 65_536], stops[at : at + 65_536])]
        counts += np.unpackbits(np.array(part, ">u8").view("u1").reshape(-1, 8), axis=1).sum(axis=0, dtype="int64")
    return int.from_bytes(np.packbits(counts * 2 > len(stops)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, text_col: str = "text", words: int = 4, seed: int = 42) -> DataFrame:
    """``docs`` with the column fingerprint: the SimHash as a signed 64-bit number."""

    @F.arrow_udf("long")
    def each(texts: pa.Array) -> pa.Array:
        return pa.array(np.fromiter((simhash(t.as_py(), words, seed) for t in texts), "u8", len(texts)).view("i8"))

    return docs.withColumn("fingerprint", each(text_col))


def _near(prints: np.ndarray, left: np.ndarray, bits: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs of fingerprints that have a common variant, one link for each fingerprint of a variant.

    ``left`` is how many of the low ``bits`` bits a fingerprint may still change.
    While there are too many variants, the next bit splits them: a fingerprint
    goes with its own value of the bit and, if it may, with the other one.
    """
    if len(prints) < 2:
        return
    each = np.array([sum(math.comb(bits, k) for k in range(r + 1)) for r in range(left.max() + 1)])
    if each[left].sum() > VARIANTS and bits > 1:
        top = (prints[:, 0] >> np.uint64(bits - 1)) & np.uint64(1)
        for value in (0, 1):
            rest = left - (top != value)
            own = rest >= 0
            yield from _near(prints[own], rest[own], bits - 1)
        return
    single = np.uint64(1) << np.arange(bits, dtype="u8")
    masks, level = [np.zeros(1, "u8")], np.zeros(1, "u8")
    last = np.full(1, -1)
    for _ in range(left.max()):
        picks = [(m | single[i + 1 :], np.arange(i + 1, bits)) for m, i in zip(level, last, strict=True)]
        level, last = np.concatenate([p[0] for p in picks]), np.concatenate([p[1] for p in picks])
        masks.append(level)
    low = prints[:, 0] & np.uint64((1 << bits) - 1)
    variants, owner = [], []
    for changed, mask in enumerate(masks):
        own = np.flatnonzero(left >= changed)
        variants.append((low[own][:, None] ^ mask).ravel())
        owner.append(np.repeat(own, len(mask)))
    variants, owner = np.concatenate(variants), np.concatenate(owner)
    order = np.lexsort((owner, variants))
    variants, owner = variants[order], owner[order]
    first = np.concatenate([[True], variants[1:] != variants[:-1]])
    centre = owner[np.flatnonzero(first)[np.cumsum(first) - 1]]
    links = np.unique(np.stack([centre[~first], owner[~first]], axis=1), axis=0)
    if len(links):
        yield prints[links[:, 0], 0], prints[links[:, 1], 0]


def near_pairs(prints: DataFrame, max_bits: int = 4) -> DataFrame:
    """Links (a, b) between different fingerprints at most ``max_bits`` bits apart (an even number).

    Two such fingerprints have a common variant that differs from each in at
    most half as many bits.  Every fingerprint goes to the partition keys of all
    its variants: a key is a prefix, as long as the number of fingerprints asks
    for.  There its variants are made, and all fingerprints of a variant are
    linked to one of them, which loses no connection and makes no pairs within
    a group.  The links are made unique and their distance is verified.
    """
    count = prints.count()
    length = max(1, math.ceil(math.log2(max(count, 1) / FINGERPRINTS_PER_KEY))) if count > FINGERPRINTS_PER_KEY else 1
    radius = max_bits // 2
    masks = [(m, m.bit_count()) for m in _masks(length, radius)]
    changes = F.array(*[F.struct(F.lit(m).alias("mask"), F.lit(radius - n).alias("left")) for m, n in masks])
    prefix = F.shiftrightunsigned("fingerprint", 64 - length)
    sent = prints.select("fingerprint", prefix.alias("prefix"), F.explode(changes).alias("c")).select(
        "fingerprint", F.col("prefix").bitwiseXOR(F.col("c.mask")).alias("key"), F.col("c.left").alias("left")
    )

    def link(group: pa.Table) -> pa.Table:
        own = group["fingerprint"].to_numpy().view("u8")[:, None]
        found = list(_near(own, group["left"].to_numpy().astype("int64"), 64 - length))
        a, b = (np.concatenate([x[i] for x in found]).view("i8") if found else np.zeros(0, "i8") for i in (0, 1))
        return pa.table({"a": np.minimum(a, b), "b": np.maximum(a, b)})

    links = sent.groupBy("key").applyInArrow(link, "a long, b long").distinct()
    return links.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits)


def _masks(bits: int, radius: int) -> list[int]:
    """All numbers of ``bits`` bits with at most ``radius`` ones."""
    found = [0]
    for _ in range(radius):
        found = sorted({m | 1 << i for m in found for i in range(bits)} | {*found})
    return found


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, max_bits: int = 4, seed: int = 42) -> DataFrame:
    """One row per document: its id, fingerprint and component_id, the smallest id that it is linked to.

    Fingerprints link at ``max_bits`` or fewer differing bits, and links carry
    on: a component holds everything reachable.  Equal fingerprints are joined
    before any variant is made, so copies cost nothing more.

    Null and empty texts have fingerprint 0, which links like any other.  Rows
    repeated under one id all stay; a null id counts as larger than any other;
    an empty table gives no rows; other columns are ignored.
    """
    own = add_fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("_text")), "_text", words, seed)
    own = materialize(own.select("id", "fingerprint"), "simhash")
    prints = materialize(own.groupBy("fingerprint").agg(F.min("id").alias("least")), "simhash-distinct")
    roots = materialize(connected_components(near_pairs(prints.select("fingerprint"), max_bits)), "simhash-components")
    placed = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select("fingerprint", "least", F.coalesce("root", "fingerprint").alias("root"))
    placed = materialize(placed, "simhash-placed")
    named = materialize(placed.groupBy("root").agg(F.min("least").alias("component_id")), "simhash-names")
    found = materialize(placed.join(named, "root").select("fingerprint", "component_id"), "simhash-groups")
    return own.join(found, "fingerprint").select(F.col("id").alias(id_col), "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 4, max_bits: int = 4) -> DataFrame:
    """The document with the smallest id of every component, with all its columns.

    A null id counts as larger than any other.  Different texts under one id,
    or without an id, are different documents; of equal ids in a component one
    row stays.  The rows are written with a key of their own that tells them apart.
    """
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    key = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.monotonically_increasing_id().alias("row"))
    rows = materialize(docs.select(doc.alias("doc"), key.alias("key")), "simhash-rows")
    grouped = near_duplicates(rows.select("key", F.col("doc").getField(text_col).alias("text")), "key", "text", words, max_bits)
    kept = grouped.where(F.col("key.row") == F.col("component_id.row")).select(F.col("key.row").alias("kept"))
    return rows.join(kept, F.col("key.row") == F.col("kept"), "left_semi").select("doc.*")
