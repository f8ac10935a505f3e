import os

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shopcast.llm.token_files import BLOCK, WordEncoder, pack, read_token_files, unpack, write_token_files
from shopcast.session import in_small_batches

from .test_bpe import TEXTS


@settings(max_examples=60, deadline=None)
@given(st.integers(0, 3 * BLOCK), st.sampled_from([1, 2, 300, 50_000, 2**32]), st.floats(0, 0.3), st.integers(0, 2**32 - 1))
def test_packing_is_exact(n, below, odd, seed):
    rng = np.random.default_rng(seed)
    ids = np.where(rng.random(n) < odd, rng.integers(0, 2**32, n), rng.integers(0, below, n)).astype("<u4")
    data = pack(ids)
    assert (unpack(data) == ids).all()
    low, high = sorted(rng.integers(0, n + 1, 2))
    assert (unpack(data, low, high) == ids[low:high]).all()


def test_outliers_do_not_widen_a_block():
    ids = np.arange(BLOCK) % 16
    few = ids.copy()
    few[::50] = 50_000
    assert len(pack(few)) < len(pack(ids)) + 8 * 21 + 1


def test_remembered_words_keep_their_ids(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    texts = [t for t in TEXTS if t and len(t) < 100]
    encoder = WordEncoder(definition)
    first = encoder.encode(texts, 0)
    monkeypatch.setattr("shopcast.llm.token_files.REMEMBERED_WORDS", 5)
    for batch in (texts[::-1], ["new words", None], texts[::-1]):
        last = encoder.encode(batch, 0)
    assert [x.tolist() for x in last[::-1]] == [x.tolist() for x in first]
    assert encoder.encode(["", None], 0)[1].tolist() == [0]


def test_common_words_outlast_rare_ones(monkeypatch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        encoder = WordEncoder(f.read())
    monkeypatch.setattr("shopcast.llm.token_files.REMEMBERED_WORDS", 40)
    for i in range(30):
        encoder.encode([" common words" + "".join(f" rare{chr(97 + i)}{chr(97 + k)}" for k in range(20))], 0)
        assert len(encoder.numbers) <= 40 + 22
    encoder.keep(2)
    assert set(encoder.numbers) == {" common", " words"}


def test_texts_reach_python_in_small_batches(spark, documents, monkeypatch):
    key = "spark.sql.execution.arrow.maxBytesPerBatch"
    spark.conf.unset(key)
    monkeypatch.setattr("shopcast.session.BATCH_BYTES", 50_000)

    def count(batches):
        for b in batches:
            yield pa.RecordBatch.from_pydict({"n": pa.array([b.nbytes], pa.int64())})

    try:
        docs = in_small_batches(documents([(i, "a text " * 500, None) for i in range(200)])).coalesce(1)
        assert max(r.n for r in docs.mapInArrow(count, "n long").collect()) < 60_000
        spark.conf.set(key, "70000")
        in_small_batches(docs)
        assert spark.conf.get(key) == "70000"
    finally:
        spark.conf.unset(key)


def test_files_hold_all_documents_in_order(spark, documents, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    path = str(tmp_path / "tokens")
    write_token_files(documents([(100 - 3 * i, t, None) for i, t in enumerate(TEXTS)]), path, definition)
    rows = sorted(read_token_files(spark, path).collect(), key=lambda r: r.doc_id)
    tokenizer, start = Tokenizer.from_str(definition), 0
    tokenizer.encode_special_tokens = True
    assert [r.doc_id for r in rows] == sorted(100 - 3 * i for i in range(len(TEXTS)))
    for r in rows:
        text = TEXTS[(100 - r.doc_id) // 3] or ""
        assert r.token_ids == [*tokenizer.encode(text, add_special_tokens=False).ids, 0]
        assert r.start == start
        start += len(r.token_ids)


def test_empty_table(spark, documents, tmp_path):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        write_token_files(documents([]), str(tmp_path / "none"), f.read())
    assert read_token_files(spark, str(tmp_path / "none")).count() == 0
