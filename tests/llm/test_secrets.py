import hashlib
import os
import random
import re
import string

from shopcast.llm import bpe, queries, secrets

# The secrets in this file are made up for the tests.
AWS = "AKIA" + "Q7" * 9
HEX = "0123456789abcdef" * 2


def _found(spark, texts):
    ranks = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    docs = spark.createDataFrame([(i, t, -1) for i, t in enumerate(texts)], "doc_id long, text string, spans int")
    return {r.doc_id: r for r in secrets.find_secrets(docs, ranks).collect()}


def _patterns(text):
    """The spans that the plain patterns find, by (start, kind, end)."""
    word = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    out = [(m.start(), 0, m.end()) for m in re.finditer(word, text, re.I | re.A) if len(m[2]) >= 6]
    out += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    return sorted(out + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24])


def test_pattern_spans_equal_the_plain_patterns(spark):
    rng = random.Random(4)
    parts = ["token", "TOKEN=", "Api_Key", "passwd' : ", ' = "', ": ", " ", "é", "abc", "x" * 6, "=", AWS, AWS[:12], HEX, HEX[:20], "\n", "ſecret=abcdefg ", "\U0001f511"]
    texts = ["".join(rng.choice(parts) for _ in range(rng.randrange(40))) for _ in range(400)]
    found = _found(spark, texts)
    for i, text in enumerate(texts):
        own = [(s.start, secrets.KINDS.index(s.kind), s.end) for s in found[i].spans]
        assert [s for s in own if s[1] < 3] == _patterns(text)
        assert own == sorted(own)


def test_random_strings_are_found_and_words_are_not(spark):
    rng = random.Random(5)
    keys = ["".join(rng.choice(string.ascii_letters + string.digits) for _ in range(rng.randrange(20, 60))) for _ in range(200)]
    found = _found(spark, [f"Der Schlüssel {k} gilt." for k in keys])
    assert all([(s.kind, s.start, s.end) for s in found[i].spans] == [("random", 14, 14 + len(k))] for i, k in enumerate(keys))
    assert found[0].masked == "Der Schlüssel <SECRET> gilt."
    harmless = ["Donaudampfschifffahrtsgesellschaftskapitän", "internationalizationandlocalization", "9F86D081884C7D659A2FEAA0C55AD015", "123e4567-E89B-12d3-a456-426614174000",
                "2024-01-01/2024-12-31/000", "4556737586899855 1234", "some/path/of/the/project/readme", "-" * 80]
    assert not any(r.spans for r in _found(spark, harmless).values())


def test_masking_joins_overlapping_spans(spark):
    text = f'a token = "{HEX}" b {AWS}'
    row = _found(spark, [text])[0]
    assert [s.kind for s in row.spans] == ["assign", "hex", "access"]
    assert row.masked == 'a <SECRET>" b <SECRET>'


def test_odd_rows(spark):
    long = "word " * 300_000 + "Zk8" * 7000
    found = _found(spark, [None, "", long, "plain"])
    assert [found[i].masked for i in (0, 1, 3)] == [None, "", "plain"] and not any(found[i].spans for i in (0, 1, 3))
    assert [(s.start, s.end) for s in found[2].spans] == [(1_500_000, len(long))]
    assert not _found(spark, [])


def test_query_columns(spark, folder):
    rows = [(1, f"secret: hunter42 {HEX}", "en", "a"), (1, None, None, None), (None, "clean", "en", "a")]
    got = queries.document_secrets(spark, folder(rows))
    assert dict(got.dtypes) == {"doc_id": "bigint", "n_assign": "bigint", "n_access": "bigint", "n_hex": "bigint", "base_sha256": "string", "spans": "string"}
    spans = "assign:0:16,hex:17:49"
    empty = hashlib.sha256(b"").hexdigest()
    want = {(1, 1, 0, 1, hashlib.sha256(spans.encode()).hexdigest(), spans), (1, 0, 0, 0, empty, ""), (None, 0, 0, 0, empty, "")}
    assert {tuple(r) for r in got.collect()} == want
