"""Members and products seen over all their activity: profiles, and what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.operators.journeys import CART
from shoppulse.operators.orders import latest_orders, order_lines
from shoppulse.operators.startups import logs_of_devices


def log_activity(posts: DataFrame, tz: str) -> DataFrame:
    """uid, launches, devices, active_days, last_launch, cart_adds of every account in the log.

    Requests are counted by account, day and device first, so a member with
    very many of them is spread over all tasks that read the log.
    """
    logs = logs_of_devices(posts, tz, need_device=False).where(F.col("startup") | (F.col("evid") == CART)).where("uid is not null")
    once = logs.select("request_id", "uid", "startup", "logdate", F.when(F.col("startup"), F.col("mid")).alias("mid")).dropDuplicates(
        ["request_id"])
    days = once.groupBy("uid", "logdate", "mid").agg(
        F.count_if("startup").alias("launches"), F.count_if(~F.col("startup")).alias("cart_adds"))
    launched = F.when(F.col("launches") > 0, F.col("logdate"))
    return days.groupBy("uid").agg(
        F.sum("launches").alias("launches"), F.count_distinct("mid").alias("devices"), F.count_distinct(launched).alias("active_days"),
        F.max(launched).alias("last_launch"), F.sum("cart_adds").alias("cart_adds"))


def member_profile(posts: DataFrame, order_changes: DataFrame, line_changes: DataFrame, member_changes: DataFrame,
                   skus: DataFrame, categories: DataFrame, tz: str) -> DataFrame:
    """One row per member: launches, devices, days, cart adds, orders, amount and the category bought most.

    Counts are 0 and other columns null where there is nothing. Of equally
    bought categories, the smallest id counts.
    """
    orders = latest_orders(order_changes, tz).select("order_id", "user_id", "total_amount", "create_date")
    bought = orders.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total_amount").cast("decimal(28, 2)").alias("amount"),
        F.max("create_date").alias("last_order"))
    category = skus.join(categories, "category3_id").select("sku_id", "category1_id")
    units = order_lines(line_changes, order_changes, tz).join(category, "sku_id").join(orders.select("order_id", "user_id"), "order_id")
    favourite = units.groupBy("user_id", "category1_id").agg(F.sum("sku_num").alias("n")).groupBy("user_id").agg(
        F.max(F.struct("n", -F.col("category1_id"), "category1_id"))["category1_id"].alias("top_category1_id"))
    active = log_activity(posts, tz)
    members = member_changes.select("user_id").distinct().withColumn("uid", F.col("user_id").cast("string"))
    whole = members.join(active, "uid", "left").join(bought, "user_id", "left").join(favourite, "user_id", "left")

    def count(name: str):
        return F.coalesce(name, F.lit(0)).alias(name)

    return whole.select("user_id", count("launches"), count("devices"), count("active_days"), "last_launch", count("cart_adds"),
                        count("orders"), "amount", "last_order", "top_category1_id")


def bought_together(line_changes: DataFrame, order_changes: DataFrame, tz: str) -> DataFrame:
    """sku_id, other_sku_id, orders, share, lift for every two products that an order holds together.

    Each pair is counted once, with the smaller id first, and turned round
    at the end. An order makes as many pairs as its own products allow.
    """
    held = order_lines(line_changes, order_changes, tz).select("order_id", "sku_id").distinct()
    pairs = held.join(held.withColumnRenamed("sku_id", "other_sku_id"), "order_id").where("sku_id < other_sku_id").groupBy(
        "sku_id", "other_sku_id").agg(F.count(F.lit(1)).alias("orders"))
    both = pairs.unionByName(pairs.select(F.col("other_sku_id").alias("sku_id"), F.col("sku_id").alias("other_sku_id"), "orders"))
    single = held.groupBy("sku_id").agg(F.count(F.lit(1)).alias("n"))
    total = held.agg(F.count_distinct("order_id").alias("total"))
    other = single.select(F.col("sku_id").alias("other_sku_id"), F.col("n").alias("other_n"))
    share = F.col("orders") / F.col("n")
    # One row with the number of all orders.
    return both.join(single, "sku_id").join(other, "other_sku_id").crossJoin(F.broadcast(total)).select(
        "sku_id", "other_sku_id", "orders", share.alias("share"), (share / (F.col("other_n") / F.col("total"))).alias("lift"))
