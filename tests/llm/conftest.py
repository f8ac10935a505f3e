import pytest

from shopcast.session import scratch_path

DOCUMENTS = "doc_id long, text string, lang string, source string, shard int, key string"


@pytest.fixture()
def documents(spark):
    """Build a table of documents from (doc_id, text, source) with extra columns whose names operators use too."""

    def build(rows):
        full = [(i, text, None, source, -1, "extra") for i, text, source in rows]
        return spark.createDataFrame(full, DOCUMENTS)

    return build


@pytest.fixture()
def folder(spark):
    """Write a table of documents from (doc_id, text, lang, source), and one of benchmark items, for a query to read."""

    def build(rows, items=()):
        path = scratch_path(spark, "test-corpus")
        full = [(i, text, lang, source, -1, "extra") for i, text, lang, source in rows]
        spark.createDataFrame(full, DOCUMENTS).write.parquet(f"{path}/documents.parquet")
        spark.createDataFrame(list(items), "item_id long, text string").write.parquet(f"{path}/benchmark.parquet")
        return path

    return build
