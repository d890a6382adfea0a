"""Rebuild every stored table from the raw inputs and publish them together."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.timecols import local_date
from shoppulse.operators import collector as col
from shoppulse.operators import orders as od
from shoppulse.operators import sales as sl
from shoppulse.operators.activity import first_launch
from shoppulse.operators.startups import startups
from shoppulse.plans.inputs import posts, table
from shoppulse.schemas import DAU_COLUMNS, MEMBER_COLUMNS, ORDER_COLUMNS, SALE_DETAIL_COLUMNS
from shoppulse.settings import LOCAL_TZ, job_dir
from shoppulse.sources import sinks, versions

# What is summed in the report of a table.
AMOUNTS = {"order_info": "total_amount", "order_detail": "order_price * sku_num", "sale_detail": "order_amount"}
# Tables cut from the ledger of requests, which is laid out by day once for all of them.
# The few rejects are gathered by day when they are written, or each task would leave a small file.
BY_DAY = ("archive", "startup", "event")


def tables(spark: SparkSession, base: str, tz: str = LOCAL_TZ) -> dict[str, tuple[DataFrame, F.Column]]:
    """The rows of every stored table, and the column expression of the day that parts it. Requests are parsed once for four of them."""
    raw = {n: table(spark, base, n) for n in ("order_changes", "order_line_changes", "member_changes", "sku_catalog", "category_tree")}
    ledger = sinks.cut_lineage(col.collect_rows(col.classify_logs(posts(spark, base), tz)).hint("rebalance", F.col("logdate")))
    orders, lines = od.latest_orders(raw["order_changes"], tz), od.order_lines(raw["order_line_changes"], raw["order_changes"], tz)
    logdate = F.col("logdate")
    return {
        "archive": (ledger.where("archived").select("logdate", "request_id", F.col("value").alias("line")), logdate),
        "startup": (ledger.where("topic = 'startup'").select("request_id", "value", "logdate"), logdate),
        "event": (ledger.where("topic = 'event'").select("request_id", "value", "logdate"), logdate),
        "quarantine": (ledger.where("reject_reason is not null").select("request_id", "received_at", "body", "reject_reason", "logdate"), logdate),
        "dau": (first_launch(startups(posts(spark, base), tz)).select(*DAU_COLUMNS), logdate),
        "order_info": (orders.select(*ORDER_COLUMNS), F.col("create_date")),
        "order_detail": (lines, F.col("create_date")),
        "user_info": (od.latest_members(raw["member_changes"]).select(*MEMBER_COLUMNS), local_date("create_time", tz)),
        "sale_detail": (sl.build_sale_detail(
            raw["order_line_changes"], raw["order_changes"], raw["member_changes"], raw["sku_catalog"], raw["category_tree"], tz).select(
                *SALE_DETAIL_COLUMNS), F.col("dt")),
    }


def rebuild_warehouse(spark: SparkSession, base: str, root: str | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """table_name, date, row_count, amount: what each rebuilt table holds per day.

    All tables are written first and then published as one version. A run that
    fails before that leaves readers with the tables they had.
    """
    root = root or job_dir(spark, "warehouse")
    before, built = versions.current(spark, root), tables(spark, base, tz)
    parts = {name: (versions.write_placed if name in BY_DAY else versions.write_parts)(rows, day, root, name)
             for name, (rows, day) in built.items()}
    version = versions.publish(spark, root, before, parts, whole=True)

    def summary(name: str) -> DataFrame:
        rows, day = built[name]
        stored = versions.read(spark, version, name, rows.schema)
        amount = F.sum(F.expr(AMOUNTS[name])) if name in AMOUNTS else F.lit(None)
        return stored.groupBy(F.lit(name).alias("table_name"), day.alias("date")).agg(
            F.count(F.lit(1)).alias("row_count"), amount.cast("decimal(28, 2)").alias("amount"))

    return reduce(DataFrame.unionByName, map(summary, built))
