"""What each day's captures change in the sale-detail table: rows to insert, update and delete in a search index.

Nothing is rebuilt day by day. Every captured version holds from the day it
arrives until a later one replaces it, so each order line adds its units when
it and its order are known and takes them back when the order changes. Running
sums of these signed amounts give every row's state on the days it changes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.timecols import local_date
from shoppulse.operators.sales import completed_years, products
from shoppulse.schemas import SALE_DETAIL_COLUMNS

KEY = ["dt", "user_id", "sku_id"]
SUMS = ["sku_num", "order_count", "order_amount"]


def versions_by_day(changes: DataFrame, key: str, carried: list[Column], tz: str) -> DataFrame:
    """``key``, since, until and the ``carried`` values that hold from the end of one day to that of another (null: still)."""
    day = local_date("captured_at", tz).alias("since")
    last = changes.groupBy(key, day).agg(F.max(F.struct("operate_time", "captured_at", F.struct(*carried).alias("row"))).alias("v"))
    in_order = Window.partitionBy(key).orderBy("since")
    best = last.withColumn("v", F.max("v").over(in_order)).withColumn("before", F.lag("v.row").over(in_order))
    new = best.where("before is null or not (before <=> v.row)")
    return new.select(key, "since", F.lead("since").over(in_order).alias("until"), "v.row.*")


def sums_by_day(line_changes: DataFrame, order_changes: DataFrame, tz: str) -> DataFrame:
    """dt, user_id, sku_id, day and the units, orders and amount from that day on."""
    orders = versions_by_day(order_changes, "order_id", [F.col("user_id"), local_date("create_time", tz).alias("dt")], tz)
    lines = line_changes.groupBy("detail_id").agg(
        F.min(F.struct(local_date("captured_at", tz).alias("known"), "order_id", "sku_id", "sku_num", "order_price")).alias("l"))
    held = lines.select("l.*").join(orders, "order_id").where("until is null or known < until")
    # Each line counts from the day on which both it and this version of its order are known, until the next version.
    turns = F.array(F.struct(F.greatest("known", "since").alias("day"), F.lit(1).alias("sign")),
                    F.struct(F.col("until").alias("day"), F.lit(-1).alias("sign")))
    signed = held.select(*KEY, "order_id", "sku_num", "order_price", F.explode(turns).alias("t")).where("t.day is not null")
    per_order = signed.groupBy(*KEY, "order_id", F.col("t.day").alias("day")).agg(
        F.sum("t.sign").alias("lines"), F.sum(F.col("t.sign") * F.col("sku_num")).alias("sku_num"),
        F.sum(F.col("t.sign") * F.col("order_price") * F.col("sku_num")).alias("order_amount"))
    so_far = Window.partitionBy(*KEY, "order_id").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    there = F.sum("lines").over(so_far)
    counted = per_order.withColumn("order_count", (there > 0).cast("int") - (there - F.col("lines") > 0).cast("int"))
    days = counted.groupBy(*KEY, "day").agg(*[F.sum(c).alias(c) for c in SUMS])
    until_now = Window.partitionBy(*KEY).orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return days.select(*KEY, "day", *[F.sum(c).over(until_now).alias(c) for c in SUMS])


def sale_detail_changes(line_changes: DataFrame, order_changes: DataFrame, member_changes: DataFrame,
                        skus: DataFrame, categories: DataFrame, tz: str) -> DataFrame:
    """change_date, op and the new row (for a delete the old one) wherever the table differs from that of the day before.

    Applied in order of change_date to an empty table, the changes give the
    whole sale-detail table. Copies and outdated versions change nothing.
    """
    sums = sums_by_day(line_changes, order_changes, tz)
    attributes = [F.col("gender").alias("user_gender"), F.col("user_level"), F.col("birthday")]
    buyers = versions_by_day(member_changes, "user_id", attributes, tz)
    buyers = buyers.select("user_id", F.col("since").alias("day"), F.struct("user_gender", "user_level", "birthday").alias("buyer"))
    sold = sums.select(*KEY, "day", F.struct(*SUMS).alias("sold"), F.lit(None).cast(buyers.schema["buyer"].dataType).alias("buyer"))
    told = sums.select(*KEY).distinct().join(buyers, "user_id").select(
        *KEY, "day", F.lit(None).cast(sold.schema["sold"].dataType).alias("sold"), "buyer")
    turns = sold.union(told).groupBy(*KEY, "day").agg(F.max("sold").alias("sold"), F.max("buyer").alias("buyer"))

    in_order = Window.partitionBy(*KEY).orderBy("day")
    state = turns.select(*KEY, "day", *[F.last(c, ignorenulls=True).over(in_order).alias(c) for c in ("sold", "buyer")])
    row = F.struct("buyer.user_gender", completed_years("buyer.birthday", F.to_date("dt")).alias("user_age"), "buyer.user_level",
                   F.col("sold.sku_num").cast("long").alias("sku_num"), F.col("sold.order_count").cast("long").alias("order_count"),
                   F.col("sold.order_amount").cast("decimal(18,2)").alias("order_amount"))
    state = state.withColumn("new", F.when((F.col("sold.order_count") > 0) & F.col("buyer").isNotNull(), row))
    state = state.withColumn("old", F.lag("new").over(in_order)).where("not (new <=> old)")
    op = F.when(F.col("old").isNull(), "insert").when(F.col("new").isNull(), "delete").otherwise("update")
    changed = state.select(F.col("day").alias("change_date"), op.alias("op"), *KEY, F.coalesce("new", "old").alias("r"))
    out = changed.select("change_date", "op", *KEY, "r.*").join(products(skus, categories), "sku_id")
    return out.withColumns({c: F.col(c).cast("string") for c in ("user_id", "sku_id")}).select("change_date", "op", *SALE_DETAIL_COLUMNS)
