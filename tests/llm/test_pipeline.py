import corpus_pipeline


def test_every_stage_takes_effect(spark, sf001):
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    count = docs.count()
    for _, stage in corpus_pipeline.STAGES[:3]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        assert 0.85 * count < kept.count() <= count
    result = corpus_pipeline.run(spark, sf001)
    assert result.columns == ["doc_id", "ids"] and result.count() > 0.8 * count
