import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from shopcast.llm import divergence, queries

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
COLUMNS = {"lang": "string", "source": "string", "part": "string", "item": "string", "value": "bigint", "rank": "int"}


def _lowered(word):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in word)


def _expected(rows, top):
    """Every group's ranks from plain counting, term by term."""
    counts, documents, out = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        words = [_lowered(w) for w in TERM.findall(text or "")]
        counts[lang or "", source or ""].update(words)
        documents[lang or ""].update(set(words))
    for lang, found in documents.items():
        kept = [w for w, n in found.items() if n >= 3]
        groups = {s: c for (l, s), c in counts.items() if l == lang}
        shares = lambda c: {w: 1 + 10**9 * (c[w] + 1) // (sum(c[v] for v in kept) + len(kept)) for w in kept}
        p, q = {s: shares(c) for s, c in groups.items()}, shares(sum(groups.values(), Counter()))
        f = lambda a, b: (a - b) ** 2 // b
        for s in groups:
            pairs = sorted((-sum(f(p[s][w], p[o][w]) for w in kept), o.encode()) for o in groups if o != s)
            terms = sorted((-f(p[s][w], q[w]), w.encode()) for w in kept if groups[s][w] and p[s][w] > q[w])[:top]
            out |= {(lang, s, part, item.decode(), -v, i + 1) for part, ranked in (("pair", pairs), ("term", terms)) for i, (v, item) in enumerate(ranked)}
    return out


@pytest.mark.parametrize("top", [5, 200])
def test_equals_plain_counting(spark, top):
    rng = random.Random(top)
    words = ["The", "the", "é", "ÉTÉ", "zu-zu", "1a2", "\U0001f600", "z", *(f"w{'abcdefghij'[i % 10] * (i // 10 + 1)}" for i in range(80))]
    texts = lambda: " ".join(rng.choice(words[: rng.choice([6, 40, 88])]) for _ in range(rng.randrange(30)))
    rows = [(rng.choice([None, "", texts(), texts(), texts()]), rng.choice([None, "", "en", "en", "de"]), rng.choice([None, "a", "b", "c", "é", "only"])) for _ in range(300)]
    rows += [("unseen elsewhere", "xx", "s1"), (None, "xx", "s2"), ("the " * 100_000, "en", "a")] + [("same text twice", "en", "b")] * 40
    docs = spark.createDataFrame([(*r, "clash", -1) for r in rows], "text string, lang string, source string, term string, count int")
    got = divergence.source_divergence(docs, top=top).collect()
    assert len(got) == len({tuple(r) for r in got})
    assert {tuple(r) for r in got} == _expected(rows, top)


def test_counts_beyond_64_bits_stay_exact(spark):
    df = spark.range(1).selectExpr("20000000000 as c", "900000000000 as n", "1000000 as v")
    exact = 1 + 10**9 * (20_000_000_000 + 1) // (900_000_000_000 + 1_000_000)
    assert df.select(divergence.share(df.c, df.n, df.v)).first()[0] == exact
    assert divergence.shares(np.array([20_000_000_000]), np.array([900_001_000_000])).tolist() == [exact]


def test_query_of_an_empty_table(spark, folder):
    got = queries.source_divergence(spark, folder([]))
    assert dict(got.dtypes) == COLUMNS and got.count() == 0


def test_query(spark, folder):
    rows = [(i, text, "en", s) for i, (text, s) in enumerate([("a b", "x"), ("a b", "y"), ("a a a", "x"), ("b", "y"), (None, "z")])]
    got = queries.source_divergence(spark, folder(rows))
    assert {tuple(r) for r in got.collect()} == _expected([r[1:] for r in rows], 200)
