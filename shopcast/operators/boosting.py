"""Gradient-boosted regression trees from histograms of binned features.

Every column is binned once.  A tree grows level by level: for each node, the
residuals and the number of its rows are summed per feature and bin, and the
best split of a node is read off these sums.  Rows lie in blocks of a bounded
size, written once.  With several blocks, one Spark job per level (for all
targets together) adds the blocks' histograms up on the executors, per target
and feature, and only each feature's best split reaches the driver.  With one
block, its task already has the whole sums and grows all trees without
waiting for the driver; the trees are the same.
"""

from __future__ import annotations

import dataclasses
import math
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.functions.trees import Trees
from shopcast.session import materialize

BINS = 128
# Rows in a block: 27 MB with 135 features.
BLOCK_ROWS = 200_000


@dataclasses.dataclass(frozen=True)
class Boosting:
    """Settings: ``rows`` and ``columns`` are the shares drawn for each tree, ``penalty`` shrinks small leaves."""
    rounds: int = 500
    depth: int = 4
    rate: float = 0.03
    rows: float = 0.85
    columns: float = 0.85
    penalty: float = 1.0
    seed: int = 2026


@dataclasses.dataclass
class Splits:
    """The best split of every node of a level; ``left`` and ``whole`` hold residual sums and numbers of rows."""
    feature: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    left: np.ndarray
    whole: np.ndarray


def best_splits(sums: np.ndarray, penalty: float, allowed: np.ndarray | None = None) -> Splits:
    """Best splits from histograms of (2, nodes, features, bins); of equal ones the first feature and bin.

    A node that no split improves sends all its rows left.
    """
    left = sums.cumsum(axis=-1)
    whole = left[:, :, :1, -1:]
    right = whole - left
    score = lambda s: s[0] ** 2 / (s[1] + penalty)
    gain = score(left) + score(right) - score(whole)
    gain[(left[1] < 0.5) | (right[1] < 0.5)] = 0.0
    if allowed is not None:
        gain[:, ~allowed] = 0.0
    nodes = np.arange(len(gain))
    flat = gain.reshape(len(gain), -1)
    place = flat.argmax(axis=1)
    feature, cut = np.divmod(place, BINS)
    best = flat[nodes, place]
    none = best <= 1e-12
    feature[none], cut[none], best[none] = 0, BINS - 1, 0.0
    # a copy, as a view would keep the whole histogram for as long as the tree
    return Splits(feature, cut, best, left[:, nodes, feature, cut].T, whole[:, :, 0, 0].T.copy())


def leaf_values(last: Splits, setup: Boosting) -> np.ndarray:
    """The predictions of the leaves below a tree's last level, from left to right."""
    sums = np.stack([last.left, last.whole - last.left], axis=1).reshape(-1, 2)
    return np.where(sums[:, 1] > 0.5, setup.rate * sums[:, 0] / (sums[:, 1] + setup.penalty), 0.0)


class Block:
    """One block's rows for one target: how far predictions are off, and where rows stand in the current tree."""

    def __init__(self, number: int, bins: np.ndarray, label: np.ndarray, start: float, setup: Boosting):
        self.number, self.bins, self.setup = number, bins, setup
        self.codes = bins.astype("int64") + BINS * np.arange(len(bins))[:, None]
        self.known = ~np.isnan(label)
        self.error = np.where(self.known, label - start, 0.0)
        self.grown, self.levels = 0, -1  # finished trees; levels of the current one, -1 before it starts

    def _start(self) -> None:
        draw = np.random.default_rng([self.setup.seed, self.grown, self.number]).random(len(self.known))
        self.drawn = self.known & (draw < self.setup.rows)
        self.node, self.parents, self.levels = np.zeros(len(draw), "int64"), None, 0

    def _split(self, s: Splits) -> None:
        above = self.bins[s.feature[self.node], np.arange(len(self.node))] > s.cut[self.node]
        self.node, self.levels = 2 * self.node + above, self.levels + 1

    def catch_up(self, trees: list, levels: list[Splits]) -> None:
        """Apply the finished trees and the current tree's levels that this block has not seen yet."""
        while True:
            if self.levels < 0:
                self._start()
            behind = self.grown < len(trees)
            for s in (trees[self.grown][0] if behind else levels)[self.levels:]:
                self._split(s)
            if not behind:
                return
            self.error -= np.where(self.known, trees[self.grown][1][self.node], 0.0)
            self.grown, self.levels = self.grown + 1, -1

    def histograms(self) -> np.ndarray:
        """Residual sums and row counts per node, feature and bin; larger siblings by subtraction from the parent."""
        width, features = 2 ** self.levels, len(self.bins)
        counted = self.drawn
        known = self.parents is not None and self.parents.shape[1] * 2 == width
        if known:
            sizes = np.bincount(self.node[self.drawn], minlength=width)
            small = 2 * np.arange(width // 2) + (sizes[0::2] > sizes[1::2])
            wanted = np.zeros(width, bool)
            wanted[small] = True
            counted = self.drawn & wanted[self.node]
        rows = np.flatnonzero(counted)
        place = (self.codes[:, rows] + self.node[rows] * (features * BINS)).ravel()
        size = width * features * BINS
        sums = np.stack([np.bincount(place, np.tile(self.error[rows], features), size), np.bincount(place, minlength=size)])
        sums = sums.reshape(2, width, features, BINS)
        if known:
            sums[:, small ^ 1] = self.parents - sums[:, small]
        self.parents = sums
        return sums


def boost(find: Callable[[dict, dict], dict[str, Splits]], targets, setup: Boosting) -> dict[str, list]:
    """Grow each target's trees; ``find(trees, levels)`` returns the best splits of the current trees' next level."""
    trees: dict[str, list] = {t: [] for t in targets}
    for _ in range(setup.rounds):
        levels: dict[str, list] = {t: [] for t in targets}
        for _ in range(setup.depth):
            for t, s in find(trees, levels).items():
                levels[t].append(s)
        for t in targets:
            trees[t].append((levels[t], leaf_values(levels[t][-1], setup)))
    return trees


def _columns(setup: Boosting, tree: int, features: int) -> np.ndarray:
    """Which features a tree may split on."""
    allowed = np.zeros(features, bool)
    order = np.random.default_rng([setup.seed, tree]).permutation(features)
    allowed[order[:max(1, math.ceil(setup.columns * features))]] = True
    return allowed


# Blocks of the last distributed fit, by (fit, block, target): a worker process keeps them between
# levels, and builds a block again from its written rows and the trees so far where it has none.
_HELD: dict[tuple, Block] = {}


def _rows_in(batches: Iterator[pa.RecordBatch], features: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    for b in batches:
        for r in range(len(b)):
            bins = np.frombuffer(b["bins"][r].as_buffer(), "u1").reshape(features, -1)
            yield b["block"][r].as_py(), bins, np.frombuffer(b["labels"][r].as_buffer(), "f8").reshape(-1, bins.shape[1])


def _distributed(blocks: DataFrame, targets: tuple, starts: dict, features: int, setup: Boosting) -> dict[str, list]:
    """One job per level: histograms are summed per target and feature on the executors."""
    fit = uuid.uuid4().hex

    def find(trees: dict, levels: dict) -> dict[str, Splits]:
        tree = len(trees[targets[0]])
        allowed = _columns(setup, tree, features)

        def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for key in [k for k in _HELD if k[0] != fit]:
                del _HELD[key]
            total = {}
            for number, bins, labels in _rows_in(batches, features):
                for i, t in enumerate(targets):
                    held = _HELD.get((fit, number, t))
                    if held is None or (held.grown, held.levels) > (tree, len(levels[t])):
                        held = _HELD[fit, number, t] = Block(number, bins, labels[i], starts[t], setup)
                    held.catch_up(trees[t], levels[t])
                    total[t] = total.get(t, 0) + held.histograms()
            for t, found in total.items():
                own = [found[:, :, f].tobytes() for f in range(features)]
                columns = [pa.array([t] * features), pa.array(range(features), pa.int32()), pa.array(own, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["target", "feature", "sums"])

        def best(table: pa.Table) -> pa.Table:
            parts = [np.frombuffer(s.as_buffer(), "f8").reshape(2, -1, 1, BINS) for s in table["sums"]]
            feature, n = table["feature"][0].as_py(), parts[0].shape[1]
            s = best_splits(sum(parts[1:], parts[0]), setup.penalty, allowed[[feature]])
            return pa.table({"target": [table["target"][0].as_py()] * n, "feature": pa.array([feature] * n, pa.int32()),
                             "node": pa.array(range(n), pa.int32()), "cut": pa.array(s.cut, pa.int32()), "gain": s.gain,
                             "stats": np.concatenate([s.left, s.whole], axis=1).tolist()})

        kind = "target string, feature int, node int, cut int, gain double, stats array<double>"
        rows = blocks.mapInArrow(sums, "target string, feature int, sums binary").groupBy("target", "feature") \
            .applyInArrow(best, kind).collect()  # one row per target, feature and node of the level
        out = {}
        for t in targets:
            chosen: dict = {}
            for r in rows:
                if r["target"] == t and (r["node"] not in chosen or (-r["gain"], r["feature"]) < chosen[r["node"]][0]):
                    chosen[r["node"]] = ((-r["gain"], r["feature"]), r)
            own = [chosen[i][1] for i in range(len(chosen))]
            stats = np.array([r["stats"] for r in own])
            out[t] = Splits(*(np.array([r[c] for r in own]) for c in ("feature", "cut", "gain")), stats[:, :2], stats[:, 2:])
        return out

    return boost(find, targets, setup)


def _in_one_task(blocks: DataFrame, targets: tuple, starts: dict, features: int, setup: Boosting) -> dict[str, list]:
    """The only block holds all rows: one task per target grows its trees."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            target = b["target"][0].as_py()
            (number, bins, labels), = _rows_in([b], features)
            block = Block(number, bins, labels[targets.index(target)], starts[target], setup)

            def find(trees: dict, levels: dict) -> dict[str, Splits]:
                block.catch_up(trees[target], levels[target])
                return {target: best_splits(block.histograms(), setup.penalty, _columns(setup, len(trees[target]), features))}

            levels = [(i, s, values) for i, (own, values) in enumerate(boost(find, (target,), setup)[target]) for s in own]
            yield pa.RecordBatch.from_pydict({
                "target": [target] * len(levels), "tree": pa.array([i for i, _, _ in levels], pa.int32()),
                "feature": [s.feature.tolist() for _, s, _ in levels], "cut": [s.cut.tolist() for _, s, _ in levels],
                "gain": [s.gain.tolist() for _, s, _ in levels], "leaves": [v.tolist() for _, _, v in levels]})

    kind = "target string, tree int, feature array<long>, cut array<long>, gain array<double>, leaves array<double>"
    each = blocks.withColumn("target", F.explode(F.array(*[F.lit(t) for t in targets]))).repartition(len(targets), "target")
    out: dict[str, list] = {t: [] for t in targets}
    for r in sorted(each.mapInArrow(run, kind).collect(), key=lambda r: (r["tree"], len(r["feature"]))):
        if len(r["feature"]) == 1:
            out[r["target"]].append(([], np.array(r["leaves"])))
        none = np.zeros((0, 2))
        out[r["target"]][-1][0].append(Splits(np.array(r["feature"]), np.array(r["cut"]), np.array(r["gain"]), none, none))
    return out


def _flat(trees: list, edges: list[np.ndarray], depth: int, start: float) -> Trees:
    """Complete binary trees as arrays: node i of a tree has the children 2i + 1 and 2i + 2."""
    inner, size = 2 ** depth - 1, 2 ** (depth + 1) - 1
    bounds = np.full((len(edges), BINS), np.inf)
    for f, e in enumerate(edges):
        bounds[f, :len(e)] = e
    first = (np.arange(len(trees)) * size)[:, None]
    feature, threshold, value = np.zeros((len(trees), size), "int64"), np.full((len(trees), size), np.inf), np.zeros((len(trees), size))
    left = first + np.arange(size)
    right = left.copy()
    for i, (levels, leaves) in enumerate(trees):
        feature[i, :inner] = np.concatenate([s.feature for s in levels])
        threshold[i, :inner] = bounds[feature[i, :inner], np.concatenate([s.cut for s in levels])]
        value[i, inner:] = leaves
    left[:, :inner] = first + 2 * np.arange(inner) + 1
    right[:, :inner] = left[:, :inner] + 1
    return Trees(feature.ravel(), threshold.ravel(), left.ravel(), right.ravel(), value.ravel(), first.ravel(), depth, start)


def fit_boosted(train: DataFrame, features, targets, setup: Boosting, block_rows: int = BLOCK_ROWS) -> dict[str, tuple[Trees, np.ndarray]]:
    """Per target: its trees, and how much each feature's splits reduced the squared error.

    ``train`` has no missing features; a row without a target's value does not
    count for that target.  Bins lie between quantiles of each feature.
    """
    features, targets = tuple(features), tuple(targets)
    cuts = F.array(*[F.lit(i / BINS) for i in range(1, BINS)])
    label = lambda t: F.nanvl(F.col(t).cast("double"), F.lit(None).cast("double"))  # NaN counts as missing
    row = train.agg(F.count(F.lit(1)).alias("n"), *[F.avg(label(t)).alias(f"t{i}") for i, t in enumerate(targets)],
                    *[F.percentile_approx(F.col(c).cast("double"), cuts, F.lit(10_000)).alias(f"c{i}") for i, c in enumerate(features)]).first()
    starts = {t: float(row[f"t{i}"] or 0.0) for i, t in enumerate(targets)}
    edges = [np.unique(np.array(row[f"c{i}"] or [], float)) for i in range(len(features))]
    count = max(1, math.ceil(row["n"] / block_rows))

    def binned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches)
        if not len(rows):
            return
        bins = np.stack([np.searchsorted(e, rows[f"x{i}"].to_numpy()).astype("u1") for i, e in enumerate(edges)])
        labels = np.stack([rows[f"y{i}"].to_numpy().astype("f8") for i in range(len(targets))])
        columns = [pa.array([rows["block"][0].as_py()], pa.int32()), pa.array([bins.tobytes()], pa.binary()), pa.array([labels.tobytes()], pa.binary())]
        yield pa.RecordBatch.from_arrays(columns, names=["block", "bins", "labels"])

    plain = train.select(*[F.col(c).cast("double").alias(f"x{i}") for i, c in enumerate(features)],
                         *[label(t).alias(f"y{i}") for i, t in enumerate(targets)])
    dealt = plain.repartition(count).sortWithinPartitions(*plain.columns).withColumn("block", F.spark_partition_id())
    blocks = materialize(dealt.mapInArrow(binned, "block int, bins binary, labels binary"), "boosting-blocks")
    grow = _in_one_task if count == 1 else _distributed
    trees = grow(blocks, targets, starts, len(features), setup)
    out = {}
    for t in targets:
        gains = np.zeros(len(features))
        for levels, _ in trees[t]:
            for s in levels:
                np.add.at(gains, s.feature, s.gain)
        out[t] = _flat(trees[t], edges, setup.depth, starts[t]), gains
    return out
