from pyspark.sql import functions as F

from shopcast.llm.sharding import shard_documents


def _shards(rows):
    by = {}
    for r in rows:
        by.setdefault(r.shard, []).append(r)
    return by


def test_shards_have_nearly_equal_bytes_and_gapless_slots(documents):
    docs = documents([(i, "é" * (i % 50), "s") for i in range(3000)])
    by = _shards(shard_documents(docs, shards=7, piece_bytes=20_000).collect())
    sizes = [sum(r.size for r in rows) for rows in by.values()]
    assert len(by) == 7 and max(sizes) - min(sizes) <= 0.01 * sum(sizes) / 7 + 2 * 108
    for rows in by.values():
        assert sorted(r.slot for r in rows) == list(range(len(rows)))
        assert all(r["size"] == 8 + 2 * (r.doc_id % 50) for r in rows)


def test_a_group_of_copies_larger_than_a_shard_is_cut(documents):
    docs = documents([(i, "copy" if i % 2 else f"text {i}", None) for i in range(4000)])
    by = _shards(shard_documents(docs, shards=8).collect())
    sizes = [sum(r.size for r in rows) for rows in by.values()]
    assert len(by) == 8 and max(sizes) < 1.05 * min(sizes)


def test_small_groups_of_copies_stay_together(documents):
    docs = documents([(i, f"text {i // 4}", "s") for i in range(4000)])
    where = {}
    for r in shard_documents(docs, shards=5, tolerance=0.02).collect():
        where.setdefault(r.text, set()).add(r.shard)
    assert all(len(x) == 1 for x in where.values())


def test_nulls_repeated_rows_and_empty_tables(documents):
    rows = shard_documents(documents([(1, None, None), (1, None, None), (2, "", "s")]), shards=3).collect()
    assert sorted((r.doc_id, r["size"]) for r in rows) == [(1, 8), (1, 8), (2, 8)]
    assert shard_documents(documents([]), shards=3).count() == 0


def test_slots_are_gapless_where_pieces_meet_within_copies(spark):
    docs = spark.range(300_000).selectExpr("id % 1000 as doc_id", "'copy' as text")
    rows = shard_documents(docs, shards=2, piece_bytes=200_000).groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last"))
    assert all(r.n == r.slots == r.last + 1 for r in rows.collect())
