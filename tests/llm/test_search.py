import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from shopcast.llm import queries, search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _words(text):
    return ["".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in w) for w in TERM.findall(text or "")]


def _expected(docs, items, top=50):
    """Every item's best documents by scoring all of them."""
    counted = [(doc_id, Counter(_words(text))) for doc_id, text in docs]
    full = sum(1 for _, c in counted if c)
    length, df = sum(c.total() for _, c in counted), Counter(w for _, c in counted for w in c)
    weight = lambda w: math.floor(1000 * math.log((2 * full + 2) / (2 * df[w] + 1)))
    out = []
    for item, text in items:
        wanted, scores = set(_words(text)), []
        for doc_id, c in counted:
            m = 50 + 50 * c.total() * full // max(length, 1)
            score = sum(weight(w) * (10**9 * c[w] // (1000 * c[w] + 20 * m)) for w in wanted)
            scores += [(-score, doc_id is None, doc_id or 0)] if score else []
        out += [(item, i + 1, None if none else doc_id, -s) for i, (s, none, doc_id) in enumerate(sorted(scores)[:top])]
    return sorted(out, key=str)


@pytest.fixture()
def corpus():
    rng = random.Random(8)
    words = [f"w{i}" for i in range(300)] + ["The", "THE", "Été", "x1", "\U0001f600"]
    text = lambda n: " ".join(rng.choice(words[: rng.choice([20, 305])]) + rng.choice(["", ",", "-"]) for _ in range(n))
    docs = [(i * 3, text(rng.choice([1, 5, 50, 200]))) for i in range(900)]
    docs += [(5000 + i, docs[7][1]) for i in range(150)]  # copies, whose scores tie
    docs += [(9000 + i, " ".join(f"w{k}" for k in range(i))) for i in range(200)]  # each continues the one before
    docs += [(1, None), (2, ""), (4, "the " * 200_000), (None, "w1 w2"), (12, "w1 w2"), (12, "w1 w2")]
    items = [(i, text(20)) for i in range(30)] + [(40, docs[7][1]), (41, None), (42, "unseen"), (43, "w1 w2 w1")]
    return docs, items


@pytest.mark.parametrize("block_terms", [20_000, 60])
def test_equals_scoring_every_document(spark, corpus, monkeypatch, block_terms):
    docs, items = corpus
    table = spark.createDataFrame([(*d, -1) for d in docs], "doc_id long, text string, score int").repartition(3)
    got = search.rank_documents(table, spark.createDataFrame(items, "item_id long, text string"), block_terms=block_terms)
    assert sorted(map(tuple, got.collect()), key=str) == _expected(docs, items)


def test_bounds_hold_for_every_document_below(corpus):
    docs, _ = corpus
    counted = [Counter(_words(text)) for _, text in docs if text]
    rank = {w: i for i, (w, _) in enumerate(sum(counted, Counter()).most_common())}
    sizes = [len(c) for c in counted]
    terms = np.array([t for c in counted for t in sorted(rank[w] for w in c)])
    tf = np.array([c[w] for c in counted for w in sorted(c, key=rank.__getitem__)])
    ids = np.arange(len(counted))
    tree = search.TermTree(ids, ids < 0, np.array([50 + c.total() for c in counted]), np.concatenate([[0], np.cumsum(sizes)]), terms, tf, len(rank))
    assert sorted(d for (low, high), below in zip(tree.ranges, tree.children) if not below for d in range(low, high)) == ids.tolist()
    for node, (low, high) in enumerate(tree.ranges):
        own = slice(tree.offsets[low], tree.offsets[high])
        assert (tree.gain[own] <= tree.bound[node][tree.terms[own]]).all()


def test_query_and_empty_tables(spark, folder):
    got = queries.benchmark_matches(spark, folder([(3, "a b", "en", "s"), (2, "a b", "en", "s"), (9, "c", "en", "s")], [(7, "B? a!")]))
    assert dict(got.dtypes) == {"item_id": "bigint", "rank": "int", "doc_id": "bigint", "score": "bigint"}
    assert [tuple(r) for r in got.orderBy("rank").collect()] == _expected([(3, "a b"), (2, "a b"), (9, "c")], [(7, "a b")])
    assert queries.benchmark_matches(spark, folder([], [(7, "a")])).count() == 0
    assert queries.benchmark_matches(spark, folder([(1, "a", "en", "s")])).count() == 0
