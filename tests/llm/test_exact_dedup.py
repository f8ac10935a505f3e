import hashlib

from shopcast.llm import queries
from shopcast.llm.exact_dedup import drop_duplicates, mark_duplicates

LONG = "word " * 30_000


def test_equal_texts_keep_the_smallest_id(documents):
    rows = [(5, "a  b", "x"), (3, "a\tb", None), (9, "a b ", "x"), (1, None, "x"), (2, "", None), (7, LONG, "x"), (8, LONG + " ", "x"), (4, LONG + "!", "x")]
    got = {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in mark_duplicates(documents(rows)).collect()}
    assert got == {
        5: (3, 2, False), 3: (3, 2, True), 9: (9, 1, True), 1: (1, 2, True), 2: (1, 2, False),
        7: (7, 2, True), 8: (7, 2, False), 4: (4, 1, True),
    }


def test_same_start_and_length_is_not_enough(documents):
    start = "s" * 100
    rows = mark_duplicates(documents([(1, start + "a", "x"), (2, start + "b", "x")])).collect()
    assert all(r.kept and r.group_size == 1 for r in rows)


def test_a_row_repeated_under_one_id_stays_once(documents):
    docs = documents([(1, "same", "x"), (1, "same", "x"), (2, "same", "x"), (1, "other", "x")])
    assert sum(r.kept for r in mark_duplicates(docs).collect()) == 2
    assert sorted((r.doc_id, r.text, r.key) for r in drop_duplicates(docs).collect()) == [(1, "other", "extra"), (1, "same", "extra")]


def test_copies_that_share_an_id_with_another_text_go(documents):
    rows = [(1, "copy", "x"), (2, "copy", "x"), (2, "else", "x"), (None, "copy", "x"), (None, "next", "x")]
    assert sorted(r.text for r in drop_duplicates(documents(rows)).collect()) == ["copy", "else", "next"]


def test_empty_table(documents):
    assert mark_duplicates(documents([])).count() == 0
    assert drop_duplicates(documents([])).columns == documents([]).columns


def test_query_returns_every_row_once(spark, documents, tmp_path):
    rows = [(None, "a  b", "x"), (None, "c", "x"), (1, "a b", "x"), (1, "d", "x"), (1, "d", "x")]
    documents(rows).write.parquet(str(tmp_path / "documents.parquet"))
    got = [(r.doc_id, r.text_sha256) for r in queries.exact_duplicates(spark, str(tmp_path)).collect()]
    assert sorted(got, key=str) == sorted([(i, hashlib.sha256(" ".join(t.split()).encode()).hexdigest()) for i, t, _ in rows], key=str)
