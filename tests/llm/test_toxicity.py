import random

import numpy as np

from shopcast.llm.toxicity import label_posteriors, score, train

#: Made-up words: harmless ones, insults, and a stem that only insults have.
PLAIN = [f"word{c}" for c in "abcdefghijklmnopqrstuvwxyz"]
INSULTS = ["blockhead", "nitwit", "grumbolo", "grumbari", "grumbesk"]


def _rows(rng, count):
    rows = []
    for i in range(count):
        toxic = rng.random() < 0.2
        words = rng.choices(PLAIN, k=rng.randrange(5, 60)) + (rng.choices(INSULTS, k=2) if toxic else [])
        rng.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    return rows


def test_held_out_accuracy_and_unseen_forms(spark):
    rng = random.Random(9)
    model = train(spark.createDataFrame(_rows(rng, 600), "doc_id long, text string, toxic int"))
    new = _rows(rng, 300) + [(900, "wordx grumbundi", 1), (901, None, 0), (902, "", 0)]
    got = score(spark.createDataFrame(new, "doc_id long, text string, toxic int"), model).collect()
    assert sum((r.toxicity >= 0.5) == r.toxic for r in got) >= 300
    assert all(0 <= r.toxicity <= 1 for r in got)
    assert next(r for r in got if r.doc_id == 900).toxicity > 0.5


def test_copied_voters_count_about_once():
    rng = np.random.default_rng(3)
    truth = rng.random(4000) < 0.4
    good = (rng.random((4000, 3)) < np.where(truth[:, None], 0.8, 0.15))
    weak = rng.random(4000) < np.where(truth, 0.55, 0.45)
    votes = np.column_stack([good, *[weak] * 8])
    post = label_posteriors(votes, good.mean(axis=1))
    assert ((post > 0.5) == truth).mean() > 0.85


def test_no_labels(spark):
    model = train(spark.createDataFrame([(1, "a", None)], "doc_id long, text string, toxic int"))
    assert score(spark.createDataFrame([("a",)], "text string"), model).first().toxicity < 0.5
