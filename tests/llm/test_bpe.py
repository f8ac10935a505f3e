import os

import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shopcast.llm import bpe

TEXTS = [
    "The cat's  hat\n\n  isn't here, it’s 12345!!", None, "", " ", "\x00a\x00", "naïve café 漢字 １２３ ½  x y\x85z", "'s's ''S <|endoftext|>",
    "word " * 40_000, "\t\r\n 　", "emoji 👩‍👩‍👧 end", "The cat's  hat\n\n  isn't here, it’s 12345!!",
]


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def test_equals_encoding_whole_texts_and_decodes_to_them(documents, ranks):
    docs = documents([(i, t, None) for i, t in enumerate(TEXTS)])
    rows = bpe.encode_documents(docs, ranks, block_chars=50).withColumn("bytes", bpe.decoded(F.col("ids"), ranks)).collect()
    whole = bpe._encoding(ranks, bpe.SPLIT_PATTERN)
    assert sorted(r.doc_id for r in rows) == list(range(len(TEXTS)))
    for r in rows:
        text = TEXTS[r.doc_id] or ""
        assert r.ids == whole.encode_ordinary(text)
        assert bytes(r.bytes) == text.encode()


def test_repeated_rows_null_ids_and_empty_tables(documents, ranks):
    rows = bpe.encode_documents(documents([(1, "a b", None), (1, "a b", None), (None, "c", None)]), ranks).collect()
    assert sorted(str(r.doc_id) for r in rows) == ["1", "1", "None"]
    assert bpe.encode_documents(documents([]), ranks).count() == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aZ09' \t\n\r\x0b\x0c\x00\x1c\x1f\x7f_!-strevmld"), max_size=30))
def test_ascii_texts_split_the_same_way(text):
    assert bpe.word_splitter()(text) == regex.findall(bpe.SPLIT_PATTERN, text)


@settings(max_examples=300, deadline=None)
@given(st.lists(st.none() | st.text(st.sampled_from("  \n\t''stmdrevla19., \u0085\u00a0\x1c\u00e9\u00bd\u65e5\u0301\U0001f600"), max_size=12), max_size=4))
def test_texts_are_split_side_by_side(texts):
    words, ends = bpe.split_words(texts)
    words, ends = words.to_pylist(), [0, *ends.tolist()]
    assert [words[a:b] for a, b in zip(ends, ends[1:])] == [regex.findall(bpe.SPLIT_PATTERN, t or "") for t in texts]
