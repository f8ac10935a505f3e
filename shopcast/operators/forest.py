"""Random forests over day-grain training rows: every task has all rows and grows a share of the trees.

Nothing is shuffled but the rows themselves, packed once, and the finished
trees.  Splits are exact: for each feature the rows stay sorted by its values
within every node, and one pass of running sums scores all places to split.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.trees import Trees
from shopcast.session import materialize

# Training rows that a task holds at most (50 MB with 135 features).
HELD_ROWS = 50_000
NODES = {"feature": "int64", "threshold": "float64", "left": "int64", "right": "int64", "value": "float64"}


def _best_cuts(x: np.ndarray, node: np.ndarray, w: np.ndarray, s: np.ndarray, weight: np.ndarray, total: np.ndarray, least: int):
    """(nodes, gains, cuts) of one feature, whose rows come by node and value; ``weight`` and ``total`` are the nodes' sums."""
    w = np.cumsum(w) - (np.cumsum(weight) - weight)[node]
    s = np.cumsum(s) - (np.cumsum(total) - total)[node]
    rest = weight[node] - w
    at = np.flatnonzero((node[:-1] == node[1:]) & (x[:-1] < x[1:]) & (w[:-1] >= least) & (rest[:-1] >= least))
    own, w, s = node[at], w[at], s[at]
    gain = s ** 2 / w + (total[own] - s) ** 2 / rest[at] - (total ** 2 / weight)[own]
    nodes, first = np.unique(own, return_index=True)
    if not len(nodes):
        return nodes, gain, gain
    top = np.maximum.reduceat(gain, first)
    hits = np.flatnonzero(gain == np.repeat(top, np.diff([*first, len(gain)])))
    best = at[hits[np.searchsorted(hits, first)]]
    middle = x[best] + (x[best + 1] - x[best]) / 2
    return nodes, top, np.where(middle < x[best + 1], middle, x[best])


def grow_tree(columns: np.ndarray, order: np.ndarray, label: np.ndarray, draws: np.ndarray, depth: int, least: int) -> tuple[dict, np.ndarray]:
    """One regression tree, level by level: its nodes, and how much each feature's splits reduced the squared error.

    ``order`` sorts the rows by each of the ``columns``; a row counts as often
    as it was drawn, and every leaf has at least ``least`` draws.
    """
    drawn = draws * label
    rows = order[draws[order] > 0].reshape(len(columns), -1)
    node, first, count = np.zeros(len(label), "int64"), 0, 1
    levels, gains, noise = [], np.zeros(len(columns)), 1e-12 * float(drawn @ label)
    for level in range(depth + 1):
        some = rows[0]
        weight, total = np.bincount(node[some], draws[some], count), np.bincount(node[some], drawn[some], count)
        feature, cut, best = np.zeros(count, "int64"), np.full(count, np.inf), np.full(count, noise)
        for f in range(len(columns) if level < depth else 0):
            own = rows[f]
            nodes, gain, cuts = _best_cuts(columns[f][own], node[own], draws[own], drawn[own], weight, total, least)
            better = gain > best[nodes]
            nodes = nodes[better]
            feature[nodes], cut[nodes], best[nodes] = f, cuts[better], gain[better]
        split = np.isfinite(cut)
        np.add.at(gains, feature[split], best[split])
        below, own = 2 * (np.cumsum(split) - 1), first + np.arange(count)
        levels.append({"feature": feature, "threshold": cut, "left": np.where(split, first + count + below, own),
                       "right": np.where(split, first + count + below + 1, own), "value": np.where(split, 0.0, total / weight)})
        if not split.any():
            break
        at = node[some]
        node[some] = np.where(split[at], below[at] + (columns[feature[at], some] > cut[at]), -1)
        first, count = first + count, 2 * int(split.sum())
        rows = rows[node[rows] >= 0].reshape(len(columns), -1)
        rows = np.take_along_axis(rows, np.argsort(node[rows].astype("uint16"), axis=1, kind="stable"), axis=1)
    return {c: np.concatenate([n[c] for n in levels]) for c in NODES}, gains


def fit_forest(train: DataFrame, features, label: str, trees: int, depth: int, least: int, seed: int) -> tuple[Trees, np.ndarray]:
    """The mean of ``trees`` trees, each on as many rows as there are, drawn with repeats; and the features' importances.

    ``train`` has no missing values and at most ``HELD_ROWS`` rows.  The trees
    depend on the rows and the seed only, not on the order or the number of tasks.
    """
    width = len(features)
    plain = train.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)], F.col(label).cast("double").alias("y"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        if len(rows):
            cells = np.stack([c.to_numpy() for c in rows.columns])
            yield pa.RecordBatch.from_arrays([pa.array([cells.tobytes()], pa.binary())], names=["cells"])

    block = materialize(plain.repartition(1).sortWithinPartitions(*plain.columns).mapInArrow(packed, "cells binary"), "forest-rows")

    def grown(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for r in range(len(b)):
                cells = np.frombuffer(b["cells"][r].as_buffer(), "f8").reshape(width + 1, -1)
                order, n = np.argsort(cells[:-1], axis=1, kind="stable").astype("int32"), cells.shape[1]
                for tree in range(b["id"][r].as_py(), trees, tasks):
                    draws = np.bincount(np.random.default_rng([seed, tree]).integers(n, size=n), minlength=n).astype("f8")
                    nodes, gains = grow_tree(cells[:-1], order, cells[-1] - cells[-1].mean(), draws, depth, least)
                    yield pa.RecordBatch.from_pydict({"tree": pa.array([tree], pa.int32()), "gains": [gains.tolist()],
                                                      **{c: pa.array([v.tobytes()], pa.binary()) for c, v in nodes.items()}})

    spark = train.sparkSession
    tasks = min(trees, 2 * spark.sparkContext.defaultParallelism)
    shares = spark.range(0, tasks, 1, tasks).crossJoin(F.broadcast(block))
    kind = "tree int, gains array<double>, " + ", ".join(f"{c} binary" for c in NODES)
    rows = sorted(shares.mapInArrow(grown, kind).collect(), key=lambda r: r["tree"])
    nodes = {c: [np.frombuffer(r[c], t) for r in rows] for c, t in NODES.items()}
    roots = np.cumsum([0, *[len(v) for v in nodes["value"]]])[:-1]
    for side in ("left", "right"):
        nodes[side] = [v + root for v, root in zip(nodes[side], roots)]
    flat = {c: np.concatenate(v) for c, v in nodes.items()}
    gains = np.array([r["gains"] for r in rows])
    shares_of_gain = gains / np.maximum(gains.sum(axis=1, keepdims=True), 1e-300)
    mean = float(plain.agg(F.avg("y")).first()[0])
    return Trees(**flat | {"value": flat["value"] / trees}, roots=roots, depth=depth, base=mean), shares_of_gain.sum(axis=0)
