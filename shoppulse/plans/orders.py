"""Order, order line and member jobs over the change feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import orders as od
from shoppulse.plans.inputs import EXAMPLE_DAY, table, within_days
from shoppulse.schemas import MEMBER_COLUMNS, MEMBER_STORED, ORDER_COLUMNS
from shoppulse.settings import LOCAL_TZ
from shoppulse.sources import sinks
from shoppulse.streaming.orders import merge_orders, read_orders
from shoppulse.streaming.sale_detail import stored_members


def _stamp() -> str:
    return f"{dt.datetime.now():%Y%m%d%H%M%S%f}"


def orders_created(spark: SparkSession, base: str, day: str, days: int = 1, tz: str = LOCAL_TZ) -> DataFrame:
    """Latest versions of the orders created in the local days [day, day+days).

    All versions of an order carry the same create_time, so the range can
    be applied to the change rows and reaches the scan.
    """
    return od.latest_orders(within_days(table(spark, base, "order_changes"), "create_time", day, days, tz), tz)


def ingest_orders(spark: SparkSession, base: str, out: str | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """Upsert the latest version of every order into the order table (partitioned by create_date)."""
    out = out or sinks.table_dir(spark, f"orders-{_stamp()}")
    merge_orders(out, table(spark, base, "order_changes"), tz)
    return read_orders(spark, out, tz=tz).select(*ORDER_COLUMNS)


def ingest_order_lines(spark: SparkSession, base: str, out: str | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """Deduplicated lines of known orders, by create_date; orphans to a quarantine folder."""
    out = out or sinks.table_dir(spark, f"order-lines-{_stamp()}")
    lines = table(spark, base, "order_line_changes")
    orders = table(spark, base, "order_changes")
    kept = od.order_lines(lines, orders, tz)
    sinks.overwrite_partitions(kept, f"{out}/lines", ["create_date"])
    od.orphan_order_lines(lines, orders).write.mode("overwrite").parquet(f"{out}/orphans")
    return sinks.read_partitioned(spark, f"{out}/lines", kept.schema).select(
        "detail_id", "order_id", "sku_id", "order_price", "sku_num", "create_date")


def orphan_order_lines(spark: SparkSession, base: str) -> DataFrame:
    """Lines whose order never arrives."""
    return od.orphan_order_lines(table(spark, base, "order_line_changes"), table(spark, base, "order_changes"))


def sync_members(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Merge the latest version of each member into the member table."""
    out = out or sinks.table_dir(spark, f"members-{_stamp()}")
    sinks.add_rows(stored_members(table(spark, base, "member_changes")), out, "bucket")
    return stored_members(sinks.read_partitioned(spark, out, MEMBER_STORED)).select(*MEMBER_COLUMNS)


def order_amount_total(spark: SparkSession, base: str, day: str = EXAMPLE_DAY, tz: str = LOCAL_TZ) -> DataFrame:
    """order_amount of orders created on ``day``."""
    return od.order_amount_total(orders_created(spark, base, day, tz=tz), day)


def order_amount_hourly(spark: SparkSession, base: str, day: str = EXAMPLE_DAY, tz: str = LOCAL_TZ) -> DataFrame:
    """create_hour, order_amount for ``day``."""
    return od.order_amount_hourly(orders_created(spark, base, day, tz=tz), day)


# Reference SQL (DuckDB, raw tables as views) for the example day 2026-03-10 at UTC+8.
ORDERS_SQL = """
WITH o AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY order_id
                                                        ORDER BY operate_time DESC, captured_at DESC) AS rn
                          FROM order_changes) WHERE rn = 1),
orders AS (SELECT order_id, user_id, province_id, order_status, total_amount, payment_way, create_time, operate_time,
                  strftime(make_timestamp((epoch_ms(create_time) + 28800000) * 1000), '%Y-%m-%d') AS create_date,
                  strftime(make_timestamp((epoch_ms(create_time) + 28800000) * 1000), '%H') AS create_hour
           FROM o)
"""
INGEST_ORDERS_SQL = ORDERS_SQL + "SELECT * FROM orders"
ORDER_AMOUNT_TOTAL_SQL = ORDERS_SQL + "SELECT sum(total_amount) AS order_amount FROM orders WHERE create_date = '2026-03-10'"
ORDER_AMOUNT_HOURLY_SQL = ORDERS_SQL + """
SELECT create_hour, sum(total_amount) AS order_amount FROM orders WHERE create_date = '2026-03-10' GROUP BY create_hour"""
SYNC_MEMBERS_SQL = """
SELECT user_id, login_name, nick_name, gender, birthday, user_level, email, province_id, create_time, operate_time
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY operate_time DESC, captured_at DESC) AS rn
      FROM member_changes) WHERE rn = 1"""
INGEST_ORDER_LINES_SQL = """
SELECT DISTINCT detail_id, order_id, sku_id, order_price, sku_num,
       strftime(make_timestamp((epoch_ms(create_time) + 28800000) * 1000), '%Y-%m-%d') AS create_date
FROM order_line_changes WHERE order_id IN (SELECT order_id FROM order_changes)"""
ORPHAN_ORDER_LINES_SQL = """
SELECT DISTINCT detail_id, order_id, sku_id, order_price, sku_num, captured_at
FROM order_line_changes WHERE order_id NOT IN (SELECT order_id FROM order_changes)"""
