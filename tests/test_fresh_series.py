from shopcast.plans import forecasting


def test_changed_tables_give_a_new_series(spark, sf001, tmp_path):
    for name in ("order_items", "shop_orders", "products"):
        spark.read.parquet(f"{sf001}/{name}.parquet").write.parquet(f"{tmp_path}/{name}.parquet")
    total = lambda: forecasting._history(spark, str(tmp_path)).selectExpr("sum(revenue) AS r").first().r
    before = total()
    spark.read.parquet(f"{sf001}/order_items.parquet").write.mode("append").parquet(f"{tmp_path}/order_items.parquet")
    assert total() == 2 * before
