"""Mix sources to target weights: exact quotas of hashed blocks, split among shards by a hypergeometric tree."""

from __future__ import annotations

import json
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
#: A document's place in its source's permutation: 40 hashed bits.
PLACE_BITS = 40


def word_count(text: Column) -> Column:
    """Number of words (runs of anything but ASCII white space); null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_targets(sizes: Sequence[int], weights: Sequence[float], most: float) -> list[float]:
    """Share the sum of ``sizes`` by weight, but give none more than ``most`` times its size.

    What a capped source cannot take is shared again among the others by weight.
    """
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if unit * weights[i] >= most * sizes[i]}
        for i in full or open_:
            targets[i] = float(most * sizes[i]) if full else unit * weights[i]
        left -= sum(targets[i] for i in full)
        open_ -= full or open_
    return targets


def split_quotas(quotas: np.ndarray, shards: int, rng: np.random.Generator) -> np.ndarray:
    """Blocks of each source (column) in each shard (row).

    The shards are halved again and again; each half draws its share of the
    blocks without replacement (multivariate hypergeometric), so every source's
    blocks add up exactly and all shards hold equally many blocks, within one.
    """
    if shards == 1:
        return quotas[None, :]
    left = shards // 2
    drawn = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * left // shards, method="marginals")
    return np.vstack([split_quotas(drawn, left, rng), split_quotas(quotas - drawn, shards - left, rng)])


def _rows(df: DataFrame, rows: list[dict], schema: str) -> DataFrame:
    """A few computed rows as a DataFrame."""
    made = df.sparkSession.range(1).select(F.explode(F.from_json(F.lit(json.dumps(rows)), f"array<struct<{schema}>>")).alias("r"))
    return made.select("r.*")


def _cut(placed: DataFrame, rest: dict[int, float], bits: int = 10) -> tuple[dict[int, int], dict[int, float]]:
    """For each source, the place below which its documents hold at most ``rest`` words, and what is left of these.

    Places are counted in 2 ** ``bits`` slices of every source at once; the slice
    that crosses the wanted number is then sliced again, down to single documents.
    """
    start, width, have = dict.fromkeys(rest, 0), 1 << PLACE_BITS, dict.fromkeys(rest, 0)
    while width > 1:
        step = max(1, width >> bits)
        bounds = _rows(placed, [{"source_no": k, "low": v} for k, v in start.items()], "source_no int, low long")
        inside = placed.join(F.broadcast(bounds), "source_no").where((F.col("place") >= F.col("low")) & (F.col("place") < F.col("low") + width))
        slices = inside.groupBy("source_no", F.floor((F.col("place") - F.col("low")) / step).alias("slice")).agg(F.sum("size").alias("size")).collect()
        by = {k: sorted((r["slice"], r["size"]) for r in slices if r["source_no"] == k) for k in rest}
        for k, found in by.items():
            at = start[k]
            for no, size in found:
                at = start[k] + no * step
                if have[k] + size > rest[k]:
                    break
                have[k] += size
                at += step
            start[k] = at
        width = step
    return start, {k: rest[k] - have[k] for k in rest}


def _fill(placed: DataFrame, cut: dict[int, int], gap: dict[int, float], rounds: int = 6) -> dict[int, list[int]]:
    """Places above the cuts whose documents fill what a long document left open at the cut.

    Each round gives every source the longest document that still fits.
    """
    also: dict[int, list[int]] = {k: [] for k in cut}
    for _ in range(rounds):
        open_ = [{"source_no": k, "low": cut[k], "room": int(v), "taken": also[k]} for k, v in gap.items() if v >= 1]
        if not open_:
            break
        room = _rows(placed, open_, "source_no int, low long, room long, taken array<long>")
        fits = placed.join(F.broadcast(room), "source_no").where(
            "place >= low and size > 0 and size <= room and not array_contains(taken, place)"
        )
        found = fits.groupBy("source_no", "place").agg(F.sum("size").alias("size"), F.first("room").alias("room")).where("size <= room")
        best = found.groupBy("source_no").agg(F.max(F.struct("size", "place")).alias("best")).collect()
        for r in best:
            also[r["source_no"]].append(r["best"]["place"])
            gap[r["source_no"]] -= r["best"]["size"]
        gap = {r["source_no"]: gap[r["source_no"]] for r in best}
    return also


def draw_documents(
    docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_repeats: int = 3, shards: int = 64, blocks: int = 256,
    seed: int = 11, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
) -> DataFrame:
    """The documents with size, source_size, target and draws.

    Sources sorted by code point, null last, get the ``weights`` in turn, from
    the first again when they run out.  Their targets share the words of all
    documents by weight; a target ends at ``max_repeats`` times its source's words.

    A hash of the id orders a source's documents and deals them into ``blocks``
    blocks.  A source gives whole passes over its blocks and, for what is left
    of its target, the blocks up to an exact cut and a few single documents.  ``split_quotas`` decides how
    many blocks of each source a shard gets; the blocks are permuted and dealt
    accordingly.  ``draws`` lists, for every time the document is taken, the
    shard and a random order within it; it is empty for documents left out.

    Only sums per source and block reach the driver, never documents.  No
    document moves: the plan of sources x blocks rows joins them where they are.
    The same input and seed give the same draws.  Texts without words have size
    0; an empty table gives no rows; rows repeated under one id share its draws.
    Columns of the four names are replaced.
    """
    own = docs.drop("size", "source_size", "target", "draws").withColumns({
        "size": word_count(F.col(text_col)),
        "_place": F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(id_col)), 64 - PLACE_BITS),
    })
    sized = materialize(own.select(F.col(source_col).alias("source"), F.col("_place").alias("place"), "size"), "mix-sizes")
    totals = sized.groupBy("source").agg(F.sum("size").alias("size")).collect()
    totals = sorted(totals, key=lambda r: (r["source"] is None, r["source"] or ""))
    sizes = [r["size"] for r in totals]
    share = [weights[i % len(weights)] for i in range(len(totals))]
    targets = capped_targets(sizes, share, max_repeats)
    passes = [int(t // s) if s else 0 for t, s in zip(targets, sizes, strict=True)]
    names = _rows(docs, [{"source": r["source"], "source_no": i} for i, r in enumerate(totals)], "source string, source_no int")
    names = names.withColumnRenamed("source", "_source")
    placed = sized.join(F.broadcast(names), F.col("source").eqNullSafe(F.col("_source"))).select("source_no", "place", "size")
    rest = {i: t - p * s for i, (t, p, s) in enumerate(zip(targets, passes, sizes, strict=True))}
    cut, gap = _cut(placed, rest)
    also = _fill(placed, cut, gap)

    width = (1 << PLACE_BITS) // blocks
    rng = np.random.default_rng(seed)
    drawn = []  # of each source: the (pass, block) pairs that the mix takes, the last pass in part
    for i, p in enumerate(passes):
        last = {*range(-(-cut[i] // width)), *(x // width for x in also[i])}
        drawn.append([(k, b) for k in range(p) for b in range(blocks)] + [(p, b) for b in sorted(last)])
    quotas = split_quotas(np.array([len(x) for x in drawn], "int64"), shards, rng) if drawn else None
    plan = []
    for i, pairs in enumerate(drawn):
        shard_of = np.empty(len(pairs), "int64")
        shard_of[rng.permutation(len(pairs))] = np.repeat(np.arange(shards), quotas[:, i])
        takes: dict[int, list[dict]] = {b: [] for b in range(blocks)}
        for (k, b), shard in zip(pairs, shard_of, strict=True):
            takes[b].append({"pass": k, "shard": int(shard), "upto": cut[i] if k == passes[i] else 1 << PLACE_BITS})
        plan += [{"_no": i, "_block": b, "source_size": sizes[i], "target": targets[i], "also": also[i], "takes": t} for b, t in takes.items()]
    dealt = _rows(docs, plan, "_no int, _block long, source_size long, target double, also array<long>, takes array<struct<pass: int, shard: int, upto: long>>")
    numbered = own.join(F.broadcast(names), F.col(source_col).eqNullSafe(F.col("_source")))
    here = (F.col("source_no") == F.col("_no")) & (F.least(F.floor(F.col("_place") / width), F.lit(blocks - 1)) == F.col("_block"))
    draws = F.transform(
        F.filter("takes", lambda t: (F.col("_place") < t["upto"]) | F.array_contains("also", F.col("_place"))),
        lambda t: F.struct(t["shard"].alias("shard"), F.xxhash64(F.lit(seed), t["pass"], F.col("_place")).alias("order")),
    )
    return numbered.join(F.broadcast(dealt), here).withColumn("draws", draws).drop("_place", "_source", "source_no", "_no", "_block", "also", "takes")


def mix_documents(docs: DataFrame, shards: int = 64, **options) -> DataFrame:
    """The mixed corpus: one row per draw, with the columns of ``docs`` and its shard.

    Each shard's documents are brought together and shuffled locally.  See
    ``draw_documents`` for the options and for the draws.
    """
    drawn = draw_documents(docs, shards=shards, **options).select(*[F.col(f"`{c}`") for c in docs.columns], F.explode("draws").alias("_draw"))
    return drawn.repartition(shards, F.col("_draw.shard")).sortWithinPartitions("_draw.shard", "_draw.order").withColumn("shard", F.col("_draw.shard")).drop("_draw")
