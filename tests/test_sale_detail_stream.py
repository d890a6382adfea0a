"""The sale-detail stream taken batch by batch, and what it reads of its stored tables."""

from __future__ import annotations
from shoppulse.sources.tables import read_table
from shoppulse.streaming import sale_detail


def test_changed_orders_are_found_in_one_reading(spark, tmp_path):
    path = str(tmp_path / "orders")
    spark.createDataFrame([(1, 10), (2, 20), (3, 30), (4, None), (None, 50), (5, 10)], "order_id long, user_id long").write.parquet(path)
    lines, changes = (spark.createDataFrame(ids, "order_id long") for ids in ([(2,), (2,), (9,)], [(4,), (None,)]))
    members = spark.createDataFrame([(10,), (10,), (None,)], "user_id long")
    found = sale_detail.changed_orders(spark.read.parquet(path), lines, changes, members).select("order_id", "user_id")
    assert sorted(map(tuple, found.collect()), key=lambda r: r[0]) == [(1, 10), (2, 20), (4, None), (5, 10)]
    assert found._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
