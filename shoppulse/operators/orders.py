"""Order, order line and member tables from their change feeds.

Change rows may be redelivered as exact copies, captured late or arrive out
of order; every table here keeps the latest version per key, so the result
never depends on row order and reruns change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.timecols import local_date, local_hour
from shoppulse.schemas import MEMBER_COLUMNS, ORDER_COLUMNS
from shoppulse.settings import LOCAL_TZ

_ORDER_CARRIED = ["user_id", "province_id", "order_status", "total_amount", "payment_way", "create_time"]
_MEMBER_CARRIED = ["login_name", "nick_name", "gender", "birthday", "user_level", "email", "province_id",
                   "create_time"]


def latest_version(changes: DataFrame, key: str, carried: list[str]) -> DataFrame:
    """Per ``key`` the version with the latest operate_time, then captured_at.

    ``max`` over a struct is a two-phase aggregate: copies and many versions
    of one key collapse before the shuffle.
    """
    w = F.max(F.struct("operate_time", "captured_at", *carried)).alias("w")
    return changes.groupBy(key).agg(w).select(
        key, *[F.col(f"w.{c}").alias(c) for c in carried], F.col("w.operate_time").alias("operate_time"),
        F.col("w.captured_at").alias("captured_at"),
    )


def latest_orders(order_changes: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """The order table: latest version per order_id with local create_date and create_hour."""
    latest = latest_version(order_changes, "order_id", _ORDER_CARRIED)
    return latest.withColumn("create_date", local_date("create_time", tz)).withColumn(
        "create_hour", local_hour("create_time", tz)
    )


def stored_orders(order_changes: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """The order table as stored: published columns plus the version's captured_at for merges."""
    return latest_orders(order_changes, tz).select(*ORDER_COLUMNS, "captured_at")


def stored_members(member_changes: DataFrame) -> DataFrame:
    """The member table as stored: published columns plus captured_at for merges."""
    return latest_members(member_changes).select(*MEMBER_COLUMNS, "captured_at")


def latest_members(member_changes: DataFrame) -> DataFrame:
    """The member table: latest version per user_id, values as stored."""
    return latest_version(member_changes, "user_id", _MEMBER_CARRIED)


def unique_lines(line_changes: DataFrame) -> DataFrame:
    """One row per detail_id; copies of a line are identical, so any one is kept."""
    return line_changes.dropDuplicates(["detail_id"])


def known_orders(order_changes: DataFrame) -> DataFrame:
    return order_changes.select("order_id").distinct()


def order_lines(line_changes: DataFrame, order_changes: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """detail_id, order_id, sku_id, order_price, sku_num, create_date for lines whose order arrived."""
    lines = unique_lines(line_changes).join(known_orders(order_changes), "order_id", "left_semi")
    return lines.select(
        "detail_id", "order_id", "sku_id", "order_price", "sku_num",
        local_date("create_time", tz).alias("create_date"),
    )


def orphan_order_lines(line_changes: DataFrame, order_changes: DataFrame) -> DataFrame:
    """Lines whose order_id occurs nowhere in the order feed: the quarantine report."""
    lines = unique_lines(line_changes).join(known_orders(order_changes), "order_id", "left_anti")
    return lines.select("detail_id", "order_id", "sku_id", "order_price", "sku_num", "captured_at")


def order_amount_total(orders: DataFrame, day: str) -> DataFrame:
    """order_amount: exact decimal sum of the day's order totals; null when none has an amount."""
    return orders.where(F.col("create_date") == day).agg(F.sum("total_amount").alias("order_amount"))


def order_amount_hourly(orders: DataFrame, day: str) -> DataFrame:
    """create_hour, order_amount for the hours of ``day`` holding an order."""
    return orders.where(F.col("create_date") == day).groupBy("create_hour").agg(
        F.sum("total_amount").alias("order_amount")
    )


def order_amount_by_hour(orders: DataFrame) -> DataFrame:
    """create_date, create_hour, order_amount over all days."""
    return orders.groupBy("create_date", "create_hour").agg(F.sum("total_amount").alias("order_amount"))
