"""The order table and hourly order amounts kept current from the order change stream."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.functions.timecols import local_date
from shoppulse.operators import orders as od
from shoppulse.schemas import ORDER_STORED
from shoppulse.settings import LOCAL_TZ
from shoppulse.sources import sinks
from shoppulse.streaming.runner import start


def merge_orders(table: str, changes: DataFrame, tz: str = LOCAL_TZ) -> None:
    """Add a batch of order changes, reduced to each order's latest version, to the order table."""
    sinks.add_rows(od.stored_orders(changes, tz).select(*ORDER_STORED.fieldNames()), table, "create_date")


def read_orders(spark, table: str, days: list[str] | None = None, tz: str = LOCAL_TZ) -> DataFrame:
    """The latest version of every stored order, or of those created on ``days``.

    The latest operate_time, then captured_at, wins, so copies and stale
    versions change nothing. All versions of an order lie in the same day.
    """
    stored = sinks.read_partitioned(spark, table, ORDER_STORED)
    if days is not None:
        stored = stored.where(F.col("create_date").isin(days))
    return od.stored_orders(stored, tz).select(*ORDER_STORED.fieldNames())


def run_orders(stream: DataFrame, table: str, checkpoint: str, once: bool = False,
               tz: str = LOCAL_TZ) -> StreamingQuery:
    """Upsert every batch of order changes into the order table by order_id."""
    writer = stream.writeStream.foreachBatch(lambda df, bid: merge_orders(table, df, tz))
    return start(writer, checkpoint, once)


def run_order_amounts(stream: DataFrame, table: str, hourly: str, checkpoint: str, once: bool = False,
                      tz: str = LOCAL_TZ) -> StreamingQuery:
    """Maintain the order table and, from it, the hourly amounts of every day a batch touches.

    Touched days are recomputed from the table and overwritten, so an hour
    is revised when an order's amount changes and a retried batch rewrites
    the same sums.
    """
    spark = stream.sparkSession

    def update(df: DataFrame, batch_id: int) -> None:
        merge_orders(table, df, tz)
        days = sinks.touched_values(df.select(local_date("create_time", tz).alias("create_date")), "create_date")
        if not days:
            return
        orders = read_orders(spark, table, days, tz)
        sums = sinks.cut_lineage(od.order_amount_by_hour(orders))
        sinks.overwrite_partitions(sums, hourly, ["create_date"])

    return start(stream.writeStream.foreachBatch(update), checkpoint, once)
