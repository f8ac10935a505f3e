"""How the sources of a language differ in their words, by counting terms per cell of equal counts."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopcast.session import materialize

#: Probabilities are whole parts of this.
UNIT = 1_000_000_000
#: Terms that a task holds before it passes their counts on.
HELD_TERMS = 1_000_000
#: Counts that a task compares at a time: terms times sources.
HELD_COUNTS = 2_000_000
#: Keeps UTF-8 bytes of letters and of characters beyond ASCII, lowers A to Z, and makes a space of the rest.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def term_counts(docs: DataFrame) -> DataFrame:
    """One row per lang and term: ``count``, ``documents`` and ``by_source``, the count of every source that has it.

    Each lang also has a row without a term, which lists all its sources.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, documents = defaultdict(Counter), defaultdict(Counter)

        def table() -> Iterator[pa.RecordBatch]:
            for (lang, source), found in counts.items():
                terms, n = [None, *found], len(found) + 1
                columns = [pa.array([lang] * n, pa.string()), pa.array([source] * n, pa.string()), pa.array(terms, pa.binary()).cast(pa.string())]
                columns += [pa.array([0, *found.values()], pa.int64()), pa.array([0, *map(documents[lang, source].__getitem__, found)], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "count", "documents"])
            counts.clear(), documents.clear()

        held = 0
        for b in batches:
            for lang, source, text in zip(b["lang"].to_pylist(), b["source"].to_pylist(), b["text"], strict=True):
                words, group = text.as_py().translate(TERM_BYTES).split(), counts[lang, source]
                held -= len(group)
                group.update(words)
                documents[lang, source].update(set(words))
                held += len(group)
                if held >= HELD_TERMS:
                    yield from table()
                    held = 0
        yield from table()

    text = lambda name: F.coalesce(F.col(name), F.lit(""))
    parts = docs.select(text("lang").alias("lang"), text("source").alias("source"), text("text").cast("binary").alias("text")).mapInArrow(
        run, "lang string, source string, term string, count long, documents long")
    # one exchange serves both aggregations; the tasks' rows hardly shrink before it
    found = parts.repartition("lang", "term").groupBy("lang", "term", "source").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"))
    each = F.collect_list(F.struct("source", "count")).alias("by_source")
    return found.groupBy("lang", "term").agg(F.sum("count").alias("count"), F.sum("documents").alias("documents"), each)


def share(count: Column, total: Column, terms: Column) -> Column:
    """The smoothed share of a term, in parts of ``UNIT``."""
    exact = (count + 1).cast("decimal(20,0)") * F.lit(UNIT).cast("decimal(10,0)")
    return F.call_function("div", exact, (total + terms).cast("decimal(20,0)")) + 1


def divergence(p: Column, q: Column) -> Column:
    """The squared distance of two shares relative to the second, in whole parts."""
    return F.call_function("div", (p - q) * (p - q), q)


def shares(counts: np.ndarray, totals: np.ndarray) -> np.ndarray:
    """``share`` of many counts, by long division to stay exact in 64 bits; ``totals`` include the number of terms."""
    whole, rest = np.divmod(counts + 1, totals)
    for _ in range(3):  # UNIT is 1000 ** 3
        more, rest = np.divmod(rest * 1000, totals)
        whole = whole * 1000 + more
    return whole + 1


def _groups(counts: DataFrame) -> DataFrame:
    """Every (lang, source) with ``total``, its occurrences of kept terms, and its lang's ``lang_total`` and ``terms``."""
    langs = counts.groupBy("lang").agg(F.sum("count").alias("lang_total"), F.count("term").alias("terms"))
    totals = counts.select("lang", F.explode("by_source").alias("s")).groupBy("lang", "s.source").agg(F.sum("s.count").alias("total"))
    return totals.join(langs, "lang")


def _telling_terms(kept: DataFrame, groups: DataFrame, top: int) -> DataFrame:
    """The ``top`` terms per group that are likelier there than in the lang, by cells of (group count, lang count)."""
    used = kept.select("lang", "term", F.col("count").alias("lang_count"), F.explode("by_source").alias("s")).select("lang", "s.source", "term", "s.count", "lang_count")
    cell = ["lang", "source", "count", "lang_count"]
    p, q = share(F.col("count"), F.col("total"), F.col("terms")), share(F.col("lang_count"), F.col("lang_total"), F.col("terms"))
    cells = used.groupBy(cell).agg(F.count("*").alias("n")).join(groups, ["lang", "source"]).withColumns({"p": p, "q": q})
    cells = cells.where("p > q").select(*cell, "n", divergence(F.col("p"), F.col("q")).alias("value"))
    # at most ``top`` different values are needed, so each group's running sum stays short
    values = Window.partitionBy("lang", "source").orderBy(F.col("value").desc())
    merged = cells.groupBy("lang", "source", "value").agg(F.sum("n").alias("n")).withColumn("place", F.row_number().over(values)).where(F.col("place") <= top)
    before = F.coalesce(F.sum("n").over(values.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    wanted = cells.join(merged.withColumn("before", before).where(F.col("before") < top).select("lang", "source", "value"), ["lang", "source", "value"], "left_semi")
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "term")
    ranked = used.join(wanted, cell).withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return ranked.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), "value", "rank")


def _source_pairs(kept: DataFrame, groups: DataFrame) -> DataFrame:
    """Every other source of each group's lang by the divergence summed over all kept terms."""
    known = {}
    for g in groups.collect():  # one row per group, while the result has a row for every two of a lang
        known.setdefault(g["lang"], []).append((g["source"], g["total"] + g["terms"]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {}
        for b in batches:
            step = max(1, HELD_COUNTS // max(map(len, known.values()), default=1))
            for at in range(0, len(b), step):
                part = b.slice(at, step)
                langs = np.array(part["lang"].to_pylist(), object)
                for lang in set(langs):
                    own = part.filter(pa.array(langs == lang))
                    names, totals = zip(*known[lang])
                    number, lists = {name: i for i, name in enumerate(names)}, own["by_source"]
                    counts = np.zeros((len(own), len(names)), "int64")
                    term = np.repeat(np.arange(len(own)), lists.value_lengths().to_numpy())
                    entries = lists.flatten()
                    counts[term, [number[s] for s in entries.field("source").to_pylist()]] = entries.field("count").to_numpy()
                    p = shares(counts, np.array(totals))
                    total = sums.setdefault(lang, (names, np.zeros((len(names), len(names)), "int64")))[1]
                    for i in range(len(names)):
                        total[i] += ((p[:, i : i + 1] - p) ** 2 // p).sum(0)
        for lang, (names, total) in sums.items():
            n = len(names)
            columns = [pa.array([lang] * n * n), pa.array(np.repeat(np.array(names, object), n)), pa.array(list(names) * n), pa.array(total.ravel())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "item", "value"])

    compared = kept.select("lang", "by_source").mapInArrow(run, "lang string, source string, item string, value long")
    named = groups.select("lang", "source")
    pairs = named.join(named.withColumnRenamed("source", "item"), "lang").withColumn("value", F.lit(0).cast("long"))  # a lang without kept terms has pairs, too
    summed = pairs.unionByName(compared).where("source <> item").groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    return summed.select("lang", "source", F.lit("pair").alias("part"), "item", "value", F.row_number().over(order).alias("rank"))


def source_divergence(docs: DataFrame, least_documents: int = 3, top: int = 200) -> DataFrame:
    """Which sources of a lang differ most, and by which terms: lang, source, part, item, value and rank.

    Terms are runs of letters and characters beyond ASCII, with A to Z lowered.
    A lang keeps those in ``least_documents`` of its documents.  Each group (lang
    and source) and each lang gives every kept term a smoothed share of its
    occurrences.  Part ``pair`` ranks the other sources of the group's lang by
    the divergence of the group's shares from theirs; part ``term`` ranks the
    ``top`` terms that are likelier in the group than in its lang.  All
    arithmetic is exact; equal values are in UTF-8 order of their items.

    Null text, lang and source count as ''.  Repeated rows count as often as they
    occur; a group without kept terms still has its pairs; an empty table gives no rows.  Other
    columns are ignored.
    """
    counts = materialize(term_counts(docs).where((F.col("documents") >= least_documents) | F.col("term").isNull()).drop("documents"), "term-counts")
    kept, groups = counts.where("term is not null"), materialize(_groups(counts), "term-groups")
    return _source_pairs(kept, groups).unionByName(_telling_terms(kept, groups, top))
