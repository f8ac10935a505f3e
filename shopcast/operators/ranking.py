"""Distributed global ranks and exact quantiles.

A window with no partition key would pull every row into one task.  For a
rank, the rows are range-partitioned and sorted on the order keys, each row
gets its position inside its partition, the result is written so later steps
see exactly the same partitions, and per-partition row counts (one number per
partition) give each partition's offset.  Quantiles need neither a sort nor a
shuffle of the values: counting them in ever narrower bins leads to the wanted
order statistics.
"""

from __future__ import annotations

import functools
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopcast.session import materialize

_POS_BITS = 33
# Bins that a range is split into at a time, and the range in which their widths are computed.
_BINS = 4096
_LARGEST = 8e307


def global_rank(df: DataFrame, order_cols: list, name: str = "rank", partitions: int | None = None) -> DataFrame:
    """Add a 1-based ``name`` column: the row's position in the total order of ``order_cols``.

    ``order_cols`` should make the order total (end with a unique key) so the
    ranks are deterministic.
    """
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = df.repartitionByRange(n, *order_cols).sortWithinPartitions(*order_cols)
    tagged = materialize(ordered.withColumn("_mid", F.monotonically_increasing_id()))
    pid = F.shiftright(F.col("_mid"), _POS_BITS)
    counts = tagged.groupBy(pid.alias("_pid")).count().collect()
    offsets, total = {}, 0
    for row in sorted(counts, key=lambda r: r["_pid"]):
        offsets[int(row["_pid"])] = total
        total += int(row["count"])
    if not offsets:
        return tagged.drop("_mid").withColumn(name, F.lit(None).cast("bigint"))
    offset_map = F.create_map(*[x for k, v in offsets.items() for x in (F.lit(k), F.lit(v))])
    pos = F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1))
    return tagged.withColumn(name, (F.element_at(offset_map, pid) + pos + 1).cast("bigint")).drop("_mid")


def grouped_quantiles(df: DataFrame, groups, value: str, qs, extents: dict | None = None) -> dict:
    """Exact quantiles of ``value`` per group, with linear interpolation between order statistics.

    The first pass finds each group's count and range.  Every further pass
    counts the values of the bins of each range that holds a wanted order
    statistic, for all groups at once, and goes on with the bin that holds it;
    a bin of equal values ends the search.  Only counts per bin are shuffled, so
    a value or group that holds most rows does no harm, and money or day
    counts need two to four passes.  Returns {group tuple: [float, ...]};
    nulls and NaN are ignored, and groups without values are absent.  Known
    ``extents``, {group tuple: (least, greatest, count)}, save the first pass.
    """
    groups = list(groups)
    named = [F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)]
    values = df.select(*named, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    kinds = [values.schema[f"_g{i}"].dataType.simpleString() for i in range(len(groups))]
    extent = [F.min("_v").alias("low"), F.max("_v").alias("high"), F.count("_v").alias("n")]
    ranges = extents or {tuple(r[:-3]): tuple(r[-3:]) for r in values.groupBy(*values.columns[:-1]).agg(*extent).collect()}
    ranges = {g: r for g, r in ranges.items() if r[2]}
    # (group, position) -> the range that holds it and the number of values below that range
    wanted = {}
    for g, (low, high, n) in ranges.items():
        for q in qs:
            h = (n - 1) * q
            wanted.update({(g, p): (low, high, 0) for p in (math.floor(h), math.ceil(h))})
    while open_ranges := sorted({(g, low, high) for (g, _), (low, high, _) in wanted.items() if low < high}, key=str):
        table = df.sparkSession.createDataFrame([(i, *g, low, high) for i, (g, low, high) in enumerate(open_ranges)], ", ".join(
            ["_i int", *[f"_k{i} {kind}" for i, kind in enumerate(kinds)], "_low double", "_high double"]))
        same = [F.col(f"_g{i}").eqNullSafe(F.col(f"_k{i}")) for i in range(len(groups))]
        # a few ranges per group; those of one group do not overlap
        inside = values.join(F.broadcast(table), functools.reduce(Column.__and__, same, F.col("_v").between(F.col("_low"), F.col("_high"))))
        half = lambda c: F.greatest(F.lit(-_LARGEST), F.least(F.lit(_LARGEST), F.col(c))) / 2  # differences stay finite
        share = F.coalesce(F.try_divide(half("_v") - half("_low"), half("_high") - half("_low")), F.lit(0.0))
        place = F.when(F.col("_v") == F.col("_high"), F.lit(_BINS - 1)).otherwise(F.least(F.lit(_BINS - 1), F.floor(share * _BINS).cast("int")))
        bins = inside.groupBy("_i", place.alias("_bin")).agg(*extent).collect()
        found: dict = {}
        for r in sorted(bins, key=lambda r: (r["_i"], r["_bin"])):
            found.setdefault(open_ranges[r["_i"]], []).append((r["low"], r["high"], r["n"]))
        for (g, p), (low, high, below) in wanted.items():
            for a, b, n in found.get((g, low, high), ()):
                if p < below + n:
                    wanted[g, p] = (a, b, below)
                    break
                below += n
    out = {}
    for g, (_, _, n) in ranges.items():
        out[g] = []
        for q in qs:
            h = (n - 1) * q
            a, b = (wanted[g, p][0] for p in (math.floor(h), math.ceil(h)))
            out[g].append(a if a == b else a + (h - math.floor(h)) * (b - a))
    return out


def exact_quantiles(df: DataFrame, col: str, qs, tie_cols=()) -> list:
    """Exact quantiles of ``col`` with linear interpolation (a list of floats, None for an empty input).

    ``tie_cols`` is accepted for callers that order ties; quantiles do not
    depend on the order among equal values.
    """
    got = grouped_quantiles(df, (), col, qs)
    return got.get((), [None for _ in qs])
