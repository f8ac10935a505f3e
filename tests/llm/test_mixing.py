from collections import Counter

import numpy as np
import pytest

from shopcast.llm.mixing import capped_targets, draw_documents, mix_documents, split_quotas


def test_targets_share_by_weight_and_stop_at_the_cap():
    assert capped_targets([10, 100, 100], [3, 1, 2], 3) == pytest.approx([30, 60, 120])
    assert capped_targets([0, 10], [1, 1], 3) == pytest.approx([0, 10])
    assert sum(capped_targets([1, 5, 50, 7], [3, 2, 1, 1], 3)) == pytest.approx(63)


def test_quotas_are_split_exactly():
    quotas = np.array([100, 3, 0, 57])
    split = split_quotas(quotas, 7, np.random.default_rng(1))
    assert (split.sum(axis=0) == quotas).all() and (split >= 0).all()
    assert np.ptp(split.sum(axis=1)) <= 2


def test_sources_meet_their_targets(documents):
    docs = documents([(i, "w " * (1 + i * 7 % 90), ["a", "b", "c", None][i * i % 4 if i % 9 else 3]) for i in range(2000)])
    rows = draw_documents(docs, shards=5).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r.source] += r["size"] * len(r.draws)
        target[r.source] = r.target
        assert len(r.draws) <= 3 and r["size"] == len(r.text.split())
    assert sum(target.values()) == pytest.approx(sum(r["size"] for r in rows))
    assert all(taken[s] == pytest.approx(target[s], rel=0.01) for s in target)
    assert sorted(map(str, rows)) == sorted(map(str, draw_documents(docs, shards=5).collect()))


def test_the_mix_repeats_documents_as_drawn(documents):
    docs = documents([(i, "one two", "small" if i < 10 else "x") for i in range(200)])
    drawn = {r.doc_id: Counter(d.shard for d in r.draws) for r in draw_documents(docs, weights=(5, 1), shards=4).collect()}
    mixed = {}
    for r in mix_documents(docs, weights=(5, 1), shards=4).collect():
        assert r.key == "extra"
        mixed.setdefault(r.doc_id, Counter())[r.shard] += 1
    assert mixed == {k: v for k, v in drawn.items() if v}


def test_texts_without_words_and_empty_tables(documents):
    rows = draw_documents(documents([(1, None, "a"), (2, " \n", None)])).collect()
    assert [(r["size"], r.target) for r in rows] == [(0, 0.0)] * 2
    assert draw_documents(documents([])).count() == 0
