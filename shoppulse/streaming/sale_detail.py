"""The sale-detail table kept current from the order, order line and member change streams.

The three streams are read as one: each change travels as JSON in a common
envelope. Each micro-batch merges its changes into the stored line, order
and member tables, then recomputes the sale-detail days the batch touches.
Lines whose order has not arrived wait in the line table; when the order
arrives its day is touched and the lines join it then.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.functions.timecols import local_date
from shoppulse.operators import orders as od
from shoppulse.operators import sales as sl
from shoppulse.schemas import SALE_DETAIL_COLUMNS, LINE_STORED, MEMBER_CHANGES, MEMBER_STORED, ORDER_CHANGES, ORDER_LINE_CHANGES
from shoppulse.settings import LOCAL_TZ
from shoppulse.sources import sinks
from shoppulse.streaming.orders import merge_orders, read_orders
from shoppulse.streaming.runner import start

MEMBER_BUCKETS = 64
_SALE_DETAIL_STORED = (
    "user_id STRING, sku_id STRING, user_gender STRING, user_age INT, user_level INT, order_price DECIMAL(18,2), "
    "sku_name STRING, sku_tm_id STRING, sku_category1_id STRING, sku_category2_id STRING, "
    "sku_category3_id STRING, sku_category1_name STRING, sku_category2_name STRING, sku_category3_name STRING, "
    "spu_id STRING, sku_num BIGINT, order_count BIGINT, order_amount DECIMAL(18,2), dt STRING"
)
_KINDS = {"line": ORDER_LINE_CHANGES, "order": ORDER_CHANGES, "member": MEMBER_CHANGES}


def envelope(lines: DataFrame, orders: DataFrame, members: DataFrame) -> DataFrame:
    """One stream of (kind, payload) from the three change streams."""
    def wrap(df, kind):
        return df.select(F.lit(kind).alias("kind"), F.to_json(F.struct(*df.columns)).alias("payload"))
    return wrap(lines, "line").unionByName(wrap(orders, "order")).unionByName(wrap(members, "member"))


def parsed(batch: DataFrame) -> DataFrame:
    """The changes of an ``envelope`` batch, each parsed once into the column of its kind."""
    return batch.select("kind", *[
        F.when(F.col("kind") == kind, F.from_json("payload", schema)).alias(kind) for kind, schema in _KINDS.items()])


def _open(batch: DataFrame, kind: str) -> DataFrame:
    return batch.where(F.col("kind") == kind).select(f"{kind}.*")


def stored_lines(changes: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    return od.unique_lines(changes).withColumn("create_date", local_date("create_time", tz)).select(
        *LINE_STORED.fieldNames())


def stored_members(changes: DataFrame) -> DataFrame:
    return od.stored_members(changes).withColumn(
        "bucket", F.pmod(F.col("user_id"), F.lit(MEMBER_BUCKETS)).cast("int")).select(*MEMBER_STORED.fieldNames())


def changed_orders(orders: DataFrame, lines: DataFrame, order_changes: DataFrame, members: DataFrame) -> DataFrame:
    """The stored ``orders`` with new lines, versions of their own or versions of their buyer, in one reading of the table."""
    own = lines.select("order_id").union(order_changes.select("order_id")).distinct().withColumn("own", F.lit(True))
    buyers = members.select("user_id").distinct().withColumn("buyer", F.lit(True))
    marked = orders.join(own, "order_id", "left").join(buyers, "user_id", "left")
    return marked.where("own or buyer").drop("own", "buyer")


def apply_changes(spark: SparkSession, root: str, batch: DataFrame, skus: DataFrame, categories: DataFrame,
                  tz: str = LOCAL_TZ) -> list[str]:
    """Merge one batch of ``parsed`` changes and rewrite the sale-detail days it touches; returns those days."""
    lines_new = _open(batch, "line")
    orders_new = _open(batch, "order")
    members_new = _open(batch, "member")
    tables = {k: f"{root}/{k}" for k in ("lines", "orders", "members", "sale_detail")}

    sinks.add_rows(stored_lines(lines_new, tz), tables["lines"], "create_date")
    merge_orders(tables["orders"], orders_new, tz)
    sinks.add_rows(stored_members(members_new), tables["members"], "bucket")

    orders = read_orders(spark, tables["orders"], tz=tz)
    lines = stored_lines(sinks.read_partitioned(spark, tables["lines"], LINE_STORED), tz)
    members = stored_members(sinks.read_partitioned(spark, tables["members"], MEMBER_STORED))
    touched = changed_orders(orders, lines_new, orders_new, members_new).select("create_date").union(
        orders_new.select(local_date("create_time", tz).alias("create_date")))
    days = sinks.touched_values(touched, "create_date")
    if not days:
        return []
    day_orders = read_orders(spark, tables["orders"], days, tz)
    # Lines of other days find no order here and fall out.
    rows = sl.build_sale_detail(lines, day_orders, members, skus, categories, tz)
    sinks.overwrite_partitions(sinks.cut_lineage(rows), tables["sale_detail"], ["dt"])
    return days


def run_sale_detail(lines: DataFrame, orders: DataFrame, members: DataFrame, skus: DataFrame,
                    categories: DataFrame, root: str, checkpoint: str, once: bool = False,
                    tz: str = LOCAL_TZ) -> StreamingQuery:
    spark = lines.sparkSession
    stream = envelope(lines, orders, members)

    def each(df: DataFrame, batch_id: int) -> None:
        df = parsed(df).persist()
        try:
            apply_changes(spark, root, df, skus, categories, tz)
        finally:
            df.unpersist()

    return start(stream.writeStream.foreachBatch(each), checkpoint, once)


def read_sale_detail(spark: SparkSession, root: str) -> DataFrame:
    path = f"{root}/sale_detail"
    return sinks.read_partitioned(spark, path, _SALE_DETAIL_STORED).select(*SALE_DETAIL_COLUMNS)
