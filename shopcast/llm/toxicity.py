"""Toxicity scores by weak supervision: many word and pattern voters, a label model, a linear classifier."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopcast.llm.words import letter_words, numbered_words
from shopcast.session import materialize

#: Lengths of the word beginnings that serve as patterns.
STEMS = range(4, 8)


@dataclass
class ToxicityModel:
    """A weight for each feature (a word, or a word's beginning followed by ``*``) and the bias."""

    weights: dict[str, float]
    bias: float


def features_of(word: str) -> list[str]:
    """The word itself and its beginnings."""
    return [word, *(word[:n] + "*" for n in STEMS if len(word) >= n)]


def _fired(texts: pa.Array, features: dict[str, int]) -> tuple[np.ndarray, np.ndarray]:
    """(row, feature number) of every feature that occurs in a text, once each."""
    numbers, codes, offsets = numbered_words(texts.to_pylist(), letter_words)
    own = [[features[f] for f in features_of(w) if f in features] for w in numbers]
    size = np.fromiter(map(len, own), "int64", len(own))
    at = np.flatnonzero(size[codes]) if len(codes) else codes
    row = np.searchsorted(offsets, at, side="right") - 1
    pairs = np.unique(row * max(1, len(own)) + codes[at]) if len(at) else np.zeros(0, "int64")
    row, code = np.divmod(pairs, max(1, len(own)))
    votes = np.array([f for c in code.tolist() for f in own[c]], "int64")
    found = np.unique(np.repeat(row, size[code]) * max(1, len(features)) + votes) if len(votes) else votes
    return np.divmod(found, max(1, len(features)))


def find_voters(labelled: DataFrame, voters: int, least_rows: int = 3, least_share: float = 0.8) -> list[str]:
    """The words and word beginnings that most toxic texts contain and few others do.

    ``labelled`` has the columns text and toxic.  A voter occurs in at least
    ``least_rows`` texts, of which ``least_share`` are toxic.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, toxic = Counter(), Counter()
        for b in batches:
            for text, label in zip(b["text"], b["toxic"].to_pylist(), strict=True):
                found = {f for w in set(letter_words(text.as_py() or "")) for f in features_of(w)}
                rows.update(found)
                if label:
                    toxic.update(found)
        yield pa.RecordBatch.from_arrays([pa.array([*toxic], pa.string()), pa.array([*toxic.values()], pa.int64()), pa.array([rows[f] for f in toxic], pa.int64())], names=["feature", "toxic", "rows"])
        clean = [f for f in rows if f not in toxic]
        yield pa.RecordBatch.from_arrays([pa.array(clean, pa.string()), pa.array([0] * len(clean), pa.int64()), pa.array([rows[f] for f in clean], pa.int64())], names=["feature", "toxic", "rows"])

    counted = labelled.select("text", "toxic").mapInArrow(count, "feature string, toxic long, rows long")
    summed = counted.groupBy("feature").agg(F.sum("toxic").alias("toxic"), F.sum("rows").alias("rows"))
    good = summed.where((F.col("toxic") >= least_rows) & (F.col("toxic") >= least_share * F.col("rows")))
    return [r["feature"] for r in good.orderBy(F.desc("toxic"), "feature").limit(voters).collect()]


def label_posteriors(votes: np.ndarray, prior: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Probability of the hidden label 1 for each row of 0/1 ``votes``, from a generative model of the voters.

    The model has each row's own prior and, for each voter, its chance to fire
    given the label and one other voter, the one it is most correlated with
    beyond the label (a maximum spanning tree of conditional mutual
    information).  So voters that repeat each other count about once.
    Expectation maximisation begins with the priors, which come from given labels
    or are all the label's share.
    """
    k = votes.shape[1]
    v, prior = votes.astype("float64"), np.clip(prior.astype("float64"), 0.01, 0.99)
    post = prior
    for _ in range(rounds):
        share = np.clip(post.mean(), 1e-4, 1 - 1e-4)
        joint = []
        for w in (1 - post, post):  # smoothed counts of both, one and no voter firing
            both, own = v.T @ (v * w[:, None]), w @ v
            a = np.stack([np.stack([w.sum() - own[:, None] - own[None, :] + both, own[None, :] - both]), np.stack([own[:, None] - both, both])])
            joint.append((a + 0.05) / (a + 0.05).sum(axis=(0, 1)))
        information = 0.0
        for p, weight in zip(joint, (1 - share, share), strict=True):
            information = information + weight * (p * np.log(p / (p.sum(axis=1, keepdims=True) * p.sum(axis=0, keepdims=True)))).sum(axis=(0, 1))
        parent, link = np.full(k, -1), np.full(k, -1.0)
        done = np.zeros(k, bool)
        for _ in range(k):
            j = int(np.argmax(np.where(done, -2, link)))
            done[j] = True
            closer = ~done & (information[j] > link)
            parent[closer], link[closer] = j, information[j][closer]
        odds = np.log(prior / (1 - prior))
        for sign, p in ((-1, joint[0]), (1, joint[1])):
            for j in range(k):
                if parent[j] < 0:
                    fires = p[1, :, j, j].sum()
                    odds += sign * np.log(np.where(votes[:, j], fires, 1 - fires))
                else:
                    pair = p[:, :, j, parent[j]]
                    odds += sign * np.log((pair / pair.sum(axis=0))[votes[:, j].astype(int), votes[:, parent[j]].astype(int)])
        post = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return post


def fit_linear(votes: np.ndarray, labels: np.ndarray, penalty: float = 0.02, rounds: int = 25) -> np.ndarray:
    """Logistic regression weights (the bias last) for labels between 0 and 1, by Newton's method."""
    x = np.column_stack([votes, np.ones(len(votes))]).astype("float64")
    w, ridge = np.zeros(x.shape[1]), np.diag([penalty] * votes.shape[1] + [1e-3])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (labels - p) - ridge @ w)
        w += np.clip(step, -5, 5)
        if np.abs(step).max() < 1e-6:
            break
    return w


def train(labelled: DataFrame, text_col: str = "text", label_col: str = "toxic", sample_rows: int = 20_000, voters: int = 200) -> ToxicityModel:
    """Learn from texts with a 0/1 label.

    At most about ``sample_rows`` labelled rows are used, chosen by a hash of
    the text; rows without a label are ignored.  The labels find the voters and
    start the label model; the classifier learns that model's posteriors.
    """
    rows = labelled.where(F.col(label_col).isNotNull()).select(F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.col(label_col).cast("int").alias("toxic"))
    share = min(1.0, sample_rows / max(1, rows.count()))
    chosen = materialize(rows.where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < int(share * 1_000_000)), "toxicity-sample")
    names = find_voters(chosen, voters)
    features = {f: i for i, f in enumerate(names)}

    def vote(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            row, feature = _fired(b["text"], features)
            parts = np.split(feature, np.searchsorted(row, np.arange(1, len(b))))
            yield pa.RecordBatch.from_arrays([b["toxic"], pa.array([p.tolist() for p in parts], pa.list_(pa.int64()))], names=["toxic", "votes"])

    cast = chosen.mapInArrow(vote, "toxic int, votes array<long>").toArrow()  # bounded by sample_rows
    labels = np.array(cast["toxic"].to_pylist(), "float64")
    if not names or not len(labels):
        return ToxicityModel({}, -5.0)
    votes = np.zeros((len(labels), len(names)), bool)
    for i, fired in enumerate(cast["votes"].to_pylist()):
        votes[i, fired] = True
    weights = fit_linear(votes, label_posteriors(votes, 0.1 + 0.8 * labels))
    return ToxicityModel(dict(zip(names, weights.tolist(), strict=False)), float(weights[-1]))


def score(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with the column toxicity, from 0 to 1.

    Each feature counts once, wherever it stands in the text.  Null and empty
    texts have the score of a text without any feature.
    """
    features = {f: i for i, f in enumerate(model.weights)}
    weights = np.array([*model.weights.values()], "float64")

    @F.arrow_udf("double")
    def each(texts: pa.Array) -> pa.Array:
        row, feature = _fired(texts, features)
        total = model.bias + np.bincount(row, weights=weights[feature], minlength=len(texts))
        return pa.array(1 / (1 + np.exp(-np.clip(total, -30, 30))))

    return docs.withColumn("toxicity", each(text_col))
