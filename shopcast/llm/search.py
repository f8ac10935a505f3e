"""Rank all documents for each of a set of texts, with a tree of the documents' terms that rules out most of them."""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from shopcast.session import materialize

#: Keeps UTF-8 bytes of digits, letters and characters beyond ASCII, lowers A to Z, and makes a space of the rest.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))
#: Different terms whose items are searched for together; bounds what the driver and each task hold of the items.
BLOCK_TERMS = 20_000
#: Term entries of the documents in one tree.
TREE_ENTRIES = 4_000_000
#: A subtree of at most so many documents is a leaf.
LEAF_DOCUMENTS = 64

VECTORS = "doc_id long, n long, terms array<int>, tf array<int>"


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def _item_blocks(items: DataFrame, item_col: str, text_col: str, block_terms: int) -> Iterator[list[tuple[object, list[bytes]]]]:
    """Items with their distinct terms, in blocks of a bounded number of terms; an item is never split."""
    texts = items.select(F.col(item_col).alias("item"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))
    joined = texts.groupBy("item").agg(F.array_sort(F.collect_set("text")).alias("texts")).orderBy("item")
    block, held = [], 0
    for row in joined.toLocalIterator():
        terms = sorted({t for text in row["texts"] for t in terms_of(bytes(text))})
        if block and held + len(terms) > block_terms:
            yield block
            block, held = [], 0
        block.append((row["item"], terms))
        held += len(terms)
    if block:
        yield block


def _vectors(docs: DataFrame, id_col: str, text_col: str, vocabulary: dict[bytes, int]) -> DataFrame:
    """Each document's id, number of terms, and its occurrences of the vocabulary's terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            lengths, offsets, terms, tf = [], [0], [], []
            for text in b["text"]:
                words = terms_of(text.as_py() or b"")
                for word, n in Counter(words).items():
                    if word in vocabulary:
                        terms.append(vocabulary[word])
                        tf.append(n)
                lengths.append(len(words))
                offsets.append(len(terms))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(v, pa.int32())) for v in (terms, tf)]
            yield pa.RecordBatch.from_arrays([b["id"], pa.array(lengths, pa.int64()), *lists], names=["doc_id", "n", "terms", "tf"])

    return docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("binary").alias("text")).mapInArrow(run, VECTORS)


class TermTree:
    """Documents whose terms, the most frequent first, share the paths of a tree.

    A node holds the greatest number of occurrences of every term below it and
    the least length penalty, so it bounds the score of all its documents.
    """

    def __init__(self, ids: np.ndarray, unnamed: np.ndarray, penalty: np.ndarray, offsets: np.ndarray, terms: np.ndarray, tf: np.ndarray, n_terms: int):
        """``terms`` are numbered from the most frequent one and ascend within each document."""
        coded = terms.astype(">u4").tobytes()
        paths = [coded[4 * a : 4 * b] for a, b in zip(offsets, offsets[1:])]
        order = np.array(sorted(range(len(ids)), key=paths.__getitem__), "int64")
        self.paths, self.ids, self.unnamed = [paths[i] for i in order], ids[order], unnamed[order]
        sizes = np.diff(offsets)[order]
        self.offsets = np.concatenate([[0], np.cumsum(sizes)])
        entries = np.repeat(offsets[:-1][order] - self.offsets[:-1], sizes) + np.arange(self.offsets[-1])
        self.terms, tf, each = terms[entries], tf[entries].astype("int64"), np.repeat(penalty[order], sizes)
        self.gain = gain(tf, each)
        self.ranges, self.children = [], []
        self._grow()
        most, least = np.zeros((len(self.ranges), n_terms), "int64"), np.full(len(self.ranges), np.iinfo("int64").max // 100)
        for node in reversed(range(len(self.ranges))):  # children come after their parent
            low, high = self.ranges[node]
            if self.children[node]:
                most[node], least[node] = most[self.children[node]].max(0), least[self.children[node]].min()
            else:
                own = slice(self.offsets[low], self.offsets[high])
                np.maximum.at(most[node], self.terms[own], tf[own])
                least[node] = penalty[order[low:high]].min()
        self.bound = gain(most, least[:, None]).astype("int32")

    def _grow(self) -> None:
        """Split the documents by their next term, down to leaves; every node comes after its parent."""
        self.ranges.append((0, len(self.paths)))
        self.children.append([])
        depths = [0]  # bytes that all paths of a node share
        for node, (low, high) in enumerate(self.ranges):  # grows on the way
            depth = depths[node]
            first, last = self.paths[low], self.paths[high - 1]  # sorted, so what these share all share
            while first[depth : depth + 4] == last[depth : depth + 4] and depth < len(first):
                depth += 4
            if high - low <= LEAF_DOCUMENTS or first == last:
                continue
            start = low
            while start < high:
                end, shared = self._end(start, high, depth), depth + 4
                while end < high and (after := self._end(end, high, depth)) - start <= LEAF_DOCUMENTS:
                    end, shared = after, depth  # small neighbours share a leaf
                self.children[node].append(len(self.ranges))
                self.ranges.append((start, end))
                self.children.append([])
                depths.append(min(shared, len(self.paths[start])))
                start = end

    def _end(self, low: int, high: int, depth: int) -> int:
        """Where the documents end that have the same term after ``depth`` bytes as document ``low``."""
        branch = self.paths[low][: depth + 4]
        below = lambda i: self.paths[i][: depth + 4] == branch
        step = 1
        while low + step < high and below(low + step):
            low, step = low + step, step * 2
        high = min(high, low + step)
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if below(middle) else (low, middle)
        return high

    def search(self, terms: np.ndarray, weights: np.ndarray, best: tuple[np.ndarray, ...], top: int) -> tuple[np.ndarray, ...]:
        """``best`` (scores, unnamed, ids) with the documents of this tree that belong to the ``top``."""
        bounds = self.bound[:, terms] @ weights[terms]
        stack = [0]
        while stack:
            node = stack.pop()
            least = best[0][-1] if len(best[0]) >= top else 1
            if bounds[node] < least:
                continue
            if self.children[node]:
                stack += sorted(self.children[node], key=bounds.__getitem__)  # the likeliest is next
                continue
            low, high = self.ranges[node]
            own = slice(self.offsets[low], self.offsets[high])
            sums = np.concatenate([[0], np.cumsum(weights[self.terms[own]] * self.gain[own])])
            edges = self.offsets[low : high + 1] - self.offsets[low]
            scores = sums[edges[1:]] - sums[edges[:-1]]
            hit = np.flatnonzero(scores >= least)
            if len(hit):
                best = best_of(best, (scores[hit], self.unnamed[low:high][hit], self.ids[low:high][hit]), top)
        return best


def gain(tf: np.ndarray, penalty: np.ndarray) -> np.ndarray:
    """What a term of weight 1 adds to the score of a document."""
    return (1_000_000_000 * tf) // (1000 * tf + 20 * penalty)


def best_of(a: tuple[np.ndarray, ...], b: tuple[np.ndarray, ...], top: int) -> tuple[np.ndarray, ...]:
    both = [np.concatenate(pair) for pair in zip(a, b, strict=True)]
    order = np.lexsort((both[2], both[1], -both[0]))[:top]
    return tuple(x[order] for x in both)


def _search_block(vectors: DataFrame, block: list[tuple[object, list[bytes]]], vocabulary: dict[bytes, int], top: int) -> DataFrame:
    """The best documents of every task for the block's items: number of the item, doc_id and score."""
    documents, length = vectors.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    found = {r["term"]: r["count"] for r in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect()}  # at most one row per term of the items
    frequency = np.array([found.get(i, 0) for i in range(len(vocabulary))], "int64")
    ranks = np.empty(len(vocabulary), "int64")
    ranks[np.argsort(-frequency, kind="stable")] = np.arange(len(vocabulary))
    weights = np.zeros(len(vocabulary), "int64")
    weights[ranks] = [math.floor(1000 * math.log((2 * documents + 2) / (2 * int(df) + 1))) for df in frequency]
    items = [ranks[[vocabulary[t] for t in terms]] for _, terms in block]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, "int64"), np.zeros(0, bool), np.zeros(0, "int64"))] * len(items)
        held, entries = [], 0

        def search() -> None:
            b = pa.Table.from_batches(held).combine_chunks()
            lists = b["terms"].combine_chunks(), b["tf"].combine_chunks()
            sizes = lists[0].value_lengths().to_numpy()
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            terms, tf = ranks[lists[0].flatten().to_numpy()], lists[1].flatten().to_numpy()
            order = np.lexsort((terms, np.repeat(np.arange(len(sizes)), sizes)))
            penalty = 50 + (50 * b["n"].to_numpy() * documents) // length
            unnamed = b["doc_id"].is_null().to_numpy()
            tree = TermTree(b["doc_id"].fill_null(0).to_numpy(), unnamed, penalty, offsets, terms[order], tf[order], len(ranks))
            for i, wanted in enumerate(items):
                own = np.zeros(len(ranks), "int64")
                own[wanted] = weights[wanted]
                best[i] = tree.search(wanted, own, best[i], top)

        for b in batches:
            held.append(b)
            entries += len(b["terms"].flatten())
            if entries >= TREE_ENTRIES:
                search()
                held, entries = [], 0
        if sum(map(len, held)):
            search()
        for i, (scores, unnamed, ids) in enumerate(best):
            if len(ids):
                yield pa.RecordBatch.from_arrays([pa.array([i] * len(ids), pa.int32()), pa.array(ids, mask=unnamed), pa.array(scores)], names=["item", "doc_id", "score"])

    return vectors.where("size(terms) > 0").mapInArrow(run, "item int, doc_id long, score long")


def rank_documents(docs: DataFrame, items: DataFrame, top: int = 50, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id",
                   item_text_col: str = "text", block_terms: int = BLOCK_TERMS) -> DataFrame:
    """The ``top`` documents for the text of each item: item, rank (from 1), doc_id and score.

    Terms are runs of digits, letters and characters beyond ASCII, with A to Z
    lowered.  A document scores for each different term of the item by its
    occurrences, which saturate, by its rarity, and against the document's
    length relative to the mean.  Documents without any of the terms are left
    out; equal scores are in order of ids, null ids last.

    The documents are reduced to the items' terms first.  Each task then builds
    trees of its documents and searches them for one item after the other,
    skipping subtrees that can't reach the item's best documents so far.

    Null texts have no terms.  Rows repeated under one id rank separately.
    Texts under one item id, null included, make up one item.  Empty tables give
    no rows, and other columns are ignored.
    """
    spark = docs.sparkSession
    kind = items.schema[item_col].dataType.simpleString()
    result = spark.createDataFrame([], f"`{item_col}` {kind}, rank int, doc_id long, score long").withColumnRenamed("doc_id", id_col)
    for block in _item_blocks(items, item_col, item_text_col, block_terms):
        vocabulary = {t: i for i, t in enumerate(sorted({t for _, terms in block for t in terms}))}
        vectors = materialize(_vectors(docs, id_col, text_col, vocabulary), "term-vectors")
        found = _search_block(vectors, block, vocabulary, top)
        order = Window.partitionBy("item").orderBy(F.col("score").desc(), F.col("doc_id").asc_nulls_last())
        ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(block)], f"item int, name {kind}")
        result = result.unionByName(ranked.join(names, "item").select(F.col("name").alias(item_col), "rank", F.col("doc_id").alias(id_col), "score"))
    return result
