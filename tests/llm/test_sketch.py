import random

from pyspark.sql import functions as F

from shopcast.llm.sketch import compare_with_edit, containment, fingerprint, sketch


def _text(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def test_edited_text_takes_the_next_documents_start(documents):
    rng = random.Random(3)
    texts = {i * 7: _text(rng, rng.choice([0, 1, 3, 40, 300])) + "é" for i in range(60)} | {1000: None, 1001: ""}
    got = {r.doc_id: r for r in compare_with_edit(documents([(i, t, "s") for i, t in texts.items()])).collect()}
    order = sorted(texts, reverse=True)
    for doc, after in zip(order, [*order[1:], order[0]], strict=True):
        own, head = texts[doc] or "", texts[after] or ""
        half = len(own) // 2
        assert got[doc].edited == own[: len(own) - half] + head[:half]
        assert got[doc].n_chars == len(own)


def test_containment_is_close_to_the_shared_share(spark):
    rng = random.Random(5)
    whole = _text(rng, 20_000)
    part = " ".join(whole.split()[3000:5000]) + " " + _text(rng, 2000)
    df = spark.createDataFrame([(whole, part)], "a string, b string").select(sketch(F.col("a")).alias("a"), sketch(F.col("b")).alias("b"))
    row = df.select(containment(F.col("a"), F.col("b")).alias("share"), F.size("a").alias("n"), fingerprint(F.col("a")).alias("text")).first()
    assert abs(row.share - 0.5) < 0.06
    assert abs(row.n - 5000) < 250 and len(row.text) == 8 * row.n


def test_short_texts_match_their_copies_only(spark):
    texts = [f"short{i} text" for i in range(40)] + [" ".join(f"w{i}x{k}" for k in range(7)) for i in range(40)]
    df = spark.createDataFrame(list(zip(texts, texts[1:] + texts[:1])), "a string, b string").select(sketch(F.col("a")).alias("a"), sketch(F.col("b")).alias("b"))
    rows = df.select(containment(F.col("a"), F.col("a")).alias("same"), containment(F.col("a"), F.col("b")).alias("other"), fingerprint(F.col("a")).alias("text")).collect()
    assert all(r.same == 1 and r.other == 0 and len(r.text) % 8 == 0 for r in rows)
    assert len({r.text for r in rows}) == len(texts) and "" not in {r.text for r in rows}


def test_texts_without_words(spark):
    df = spark.createDataFrame([("", " \n", "a")], "a string, b string, c string").select(*[sketch(F.col(c)).alias(c) for c in "abc"])
    assert tuple(df.select(containment(F.col("a"), F.col("b")), containment(F.col("a"), F.col("c"))).first()) == (1, 0)


def test_odd_rows(documents):
    assert compare_with_edit(documents([])).count() == 0
    only = compare_with_edit(documents([(4, "abcd", "s")])).first()
    assert only.edited == "abab"
    twice = compare_with_edit(documents([(1, "ab", "s"), (1, "ab", "s"), (2, "xyz", "s"), (None, "q", "s")])).collect()
    assert sorted((r.doc_id, r.edited) for r in twice) == [(1, "ax"), (1, "ax"), (2, "xya")]
