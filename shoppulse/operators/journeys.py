"""What devices and members do one after the other: visits, the launch before an order, the steps to a purchase.

One device or member can send a large share of all rows. So nothing here
orders all rows of a key in one task: rows are ordered within an hour or a
day of a key, and only one summary of each such part is ordered over time.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.timecols import local_date
from shoppulse.operators.startups import logs_of_devices
from shoppulse.sources.sinks import stored

PAUSE = dt.timedelta(minutes=30)
HOUR_MS = 3_600_000
CART = "addCart"


def attribute_orders(orders: DataFrame, startups: DataFrame) -> DataFrame:
    """order_id, create_date, total_amount, mid, ch, launch_ts: each order with its buyer's last launch before it.

    ``orders`` has one row per order, with create_time. A launch at the very
    time of the order counts; of several at once, the one with the largest
    request_id. Without a launch, its columns are null.
    """
    launch = F.struct("time", "request_id", "mid", "ch", "ts")
    bought = orders.select(F.col("user_id").cast("string").alias("uid"), F.unix_micros("create_time").alias("time"),
                           F.struct("order_id", "create_date", "total_amount").alias("order"), F.lit(None).alias("launch"))
    opened = startups.where("uid is not null").withColumn("time", F.unix_micros("received_at")).select(
        "uid", "time", F.lit(None).alias("order"), launch.alias("launch"))
    rows = bought.unionByName(opened).withColumn("day", F.floor(F.col("time") / (24 * HOUR_MS * 1000)))

    so_far = Window.partitionBy("uid", "day").orderBy("time", F.col("order").isNotNull(), "launch.request_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    same_day = rows.withColumn("same_day", F.last("launch", ignorenulls=True).over(so_far)).where("order is not null")
    earlier = Window.partitionBy("uid").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = rows.groupBy("uid", "day").agg(F.max("launch").alias("launch")).select(
        "uid", "day", F.last("launch", ignorenulls=True).over(earlier).alias("earlier"))
    found = same_day.join(days, ["uid", "day"], "left").withColumn("last", F.coalesce("same_day", "earlier"))
    return found.select("order.*", "last.mid", "last.ch", F.col("last.ts").alias("launch_ts"))


def app_visits(posts: DataFrame, tz: str, pause: dt.timedelta = PAUSE) -> DataFrame:
    """request_id, mid, logdate, events, duration_ms, exit_page: one visit per startup.

    A visit takes the device's events up to its next startup or its first
    pause longer than ``pause``. Later events belong to no visit. Within each
    hour of a device the rows find their visit by order; events before the
    first startup or pause of an hour go on with what the hours before left open.
    These parts of visits are stored, as they are read once in order and once to be put together.
    """
    longest = int(pause.total_seconds() * 1000)
    logs = logs_of_devices(posts, tz).dropDuplicates(["request_id"]).withColumn("hour", F.floor(F.col("ts") / HOUR_MS))

    in_order = Window.partitionBy("mid", "hour").orderBy("ts", "request_id")
    # What begins at a row: a visit (its startup), or none after a pause; null where the visit before goes on.
    begins = F.when(F.col("startup"), F.struct(F.col("request_id").alias("visit"))).when(
        F.col("ts") - F.lag("ts").over(in_order) > longest, F.struct(F.lit(None).cast("long").alias("visit")))
    marked = logs.withColumn("begins", begins).withColumn(
        "open", F.last("begins", ignorenulls=True).over(in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    event = F.when(~F.col("startup"), F.struct("ts", "request_id", "npgid"))
    parts = marked.groupBy("mid", "hour", "open").agg(
        F.count_if(~F.col("startup")).alias("events"), F.max(event).alias("last"), F.min("ts").alias("first_ts"),
        F.max(F.struct("ts", "request_id")).alias("end"), F.max(F.when(F.col("startup"), F.struct("ts", "logdate"))).alias("start"))
    parts = stored(parts, "visit-parts")

    hours = parts.groupBy("mid", "hour").agg(F.min("first_ts").alias("first_ts"), F.max(F.struct("end", "open")).alias("end"))
    by_hour = Window.partitionBy("mid").orderBy("hour")
    hours = hours.withColumn("paused", F.coalesce(F.col("first_ts") - F.lag("end.end.ts").over(by_hour) > longest, F.lit(False)))
    left_open = F.coalesce("end.open", F.when(F.col("paused"), F.struct(F.lit(None).cast("long").alias("visit"))))
    hours = hours.withColumn("left_open", left_open).withColumn(
        "before", F.last("left_open", ignorenulls=True).over(by_hour.rowsBetween(Window.unboundedPreceding, -1)))
    going_on = hours.select("mid", "hour", F.when(~F.col("paused"), F.col("before.visit")).alias("before"))

    whole = parts.join(going_on, ["mid", "hour"]).withColumn(
        "visit", F.when(F.col("open").isNull(), F.col("before")).otherwise(F.col("open.visit")))
    visits = whole.where("visit is not null").groupBy(F.col("visit").alias("request_id"), "mid").agg(
        F.max("start").alias("start"), F.sum("events").alias("events"), F.max("last").alias("last"))
    return visits.select("request_id", "mid", "start.logdate", "events",
                         F.coalesce(F.col("last.ts") - F.col("start.ts"), F.lit(0)).alias("duration_ms"),
                         F.col("last.npgid").alias("exit_page"))


def conversion_funnel_daily(posts: DataFrame, order_changes: DataFrame, tz: str) -> DataFrame:
    """logdate, launched, carted, bought: members who launch the app, of those who add to the cart, of those who order.

    Each source gives a member's day one bit, so that one aggregation finds
    all steps, whatever their order and number. All versions of an order carry
    its creation time, so any of them will do.
    """
    logs = logs_of_devices(posts, tz, need_device=False).select(
        "logdate", "uid", F.when(F.col("startup"), 1).when(F.col("evid") == CART, 2).otherwise(0).alias("step"))
    orders = order_changes.select(local_date("create_time", tz).alias("logdate"), F.col("user_id").cast("string").alias("uid"),
                                  F.lit(4).alias("step"))
    members = logs.unionByName(orders).where("uid <> '' and step > 0").groupBy("logdate", "uid").agg(F.bit_or("step").alias("steps"))
    steps = F.col("steps")
    return members.where(steps.bitwiseAND(1) > 0).groupBy("logdate").agg(
        F.count(F.lit(1)).alias("launched"), F.count_if(steps.bitwiseAND(2) > 0).alias("carted"), F.count_if(steps == 7).alias("bought"))
