"""The daily-active table and the device and member counts built on it.

A device is daily-active on a local day when it has a startup that day; its
row is its earliest startup of the day (smallest ts, then request_id). The
hot-device case (one device sending a large share of all rows) is handled by
aggregations with map-side partial aggregation, never by collecting a group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.timecols import hour_of_millis
from shoppulse.schemas import DAU_COLUMNS
from shoppulse.settings import LOCAL_TZ

_CARRIED = ["uid", "appid", "area", "os", "ch", "type", "vs", "loghour"]
HOURS = [f"{h:02d}" for h in range(24)]


def first_launch(startups: DataFrame, keep_request_id: bool = True) -> DataFrame:
    """One row per (logdate, mid): the startup with the smallest ts, then request_id.

    ``min`` over a struct orders by its fields in turn and is computed in two
    phases (partial per task, final after the shuffle), so replays and a
    device with millions of launches cost one row per task.
    """
    winner = F.min(F.struct("ts", "request_id", *_CARRIED)).alias("w")
    out = startups.groupBy("logdate", "mid").agg(winner)
    cols = [F.col(f"w.{c}").alias(c) if c not in ("mid", "logdate") else F.col(c) for c in DAU_COLUMNS]
    if keep_request_id:
        cols.append(F.col("w.request_id").alias("request_id"))
    return out.select(*cols)


def daily_first_ts(startups: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """logdate, mid, ts, loghour of each daily-active key: a cheap form of the table for counts."""
    return (
        startups.groupBy("logdate", "mid").agg(F.min("ts").alias("ts"))
        .withColumn("loghour", hour_of_millis("ts", tz))
    )


def dau_total(dau: DataFrame, day: str) -> DataFrame:
    """ct: daily-active rows of ``day`` (0 when none)."""
    return dau.where(F.col("logdate") == day).agg(F.count(F.lit(1)).alias("ct"))


def dau_hourly(dau: DataFrame, day: str) -> DataFrame:
    """loghour, ct: daily-active rows of ``day`` by the hour of first launch."""
    return dau.where(F.col("logdate") == day).groupBy("loghour").agg(F.count(F.lit(1)).alias("ct"))


def hours_frame(spark) -> DataFrame:
    """The 24 local hours '00'..'23' as a one-column DataFrame."""
    return spark.range(24).select(F.lpad(F.col("id").cast("string"), 2, "0").alias("hour"))


def cumulative_dau(dau: DataFrame, day: str) -> DataFrame:
    """loghour, ct for all 24 hours: daily-active rows of ``day`` first seen at or before that hour."""
    spark = dau.sparkSession
    hourly = dau_hourly(dau, day)
    filled = hours_frame(spark).join(hourly, F.col("hour") == F.col("loghour"), "left").select(
        F.col("hour").alias("loghour"), F.coalesce("ct", F.lit(0)).alias("ct")
    )
    # Exactly 24 rows, so one ordered frame is cheap.
    running = Window.orderBy("loghour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select("loghour", F.sum("ct").over(running).cast("long").alias("ct"))


def active_by_hour(startups: DataFrame, day: str) -> DataFrame:
    """loghour, ct: distinct devices launching in each hour of ``day``, repeat launches included."""
    keys = startups.where(F.col("logdate") == day).select("loghour", "mid").distinct()
    return keys.groupBy("loghour").agg(F.count(F.lit(1)).alias("ct"))


def approx_active_by_hour(startups: DataFrame, rsd: float = 0.01) -> DataFrame:
    """logdate, loghour, devices_est: HyperLogLog++ estimate of distinct launching devices per hour.

    Mergeable sketches keep the shuffle to one small state per group and
    task, whatever the number of devices.
    """
    return startups.groupBy("logdate", "loghour").agg(
        F.approx_count_distinct("mid", rsd).cast("double").alias("devices_est")
    )


def approx_daily_devices(startups: DataFrame, rsd: float = 0.01) -> DataFrame:
    """logdate, devices_est: estimated distinct launching devices per local day."""
    return startups.groupBy("logdate").agg(F.approx_count_distinct("mid", rsd).cast("double").alias("devices_est"))


def launch_count(startups: DataFrame, day: str) -> DataFrame:
    """ct: startup requests of ``day``; a replayed request counts once."""
    return startups.where(F.col("logdate") == day).agg(F.count_distinct("request_id").alias("ct"))


def first_days(startups: DataFrame, key: str = "mid") -> DataFrame:
    """key, first_day: the earliest logdate of each key over all its startups.

    Reduces to distinct (logdate, key) first; a plan that also counts daily
    actives from the same keys then shares that shuffle.
    """
    keys = startups.select("logdate", key).distinct()
    return keys.groupBy(key).agg(F.min(F.to_date("logdate")).alias("first_day"))


def new_devices(startups: DataFrame, day: str) -> DataFrame:
    """ct: devices whose earliest startup logdate is ``day``."""
    firsts = first_days(startups.where(F.col("logdate") <= day))
    return firsts.where(F.col("first_day") == F.to_date(F.lit(day))).agg(F.count(F.lit(1)).alias("ct"))


def new_devices_daily(startups: DataFrame) -> DataFrame:
    """logdate, ct: devices appearing for the first time on each local day."""
    return first_days(startups).groupBy(F.col("first_day").cast("string").alias("logdate")).agg(
        F.count(F.lit(1)).alias("ct")
    )


def new_users(startups: DataFrame, day: str) -> DataFrame:
    """ct: members (uid as text, non-empty) whose earliest startup logdate is ``day``."""
    members = startups.where(F.col("uid").isNotNull() & (F.col("uid") != "") & (F.col("logdate") <= day))
    firsts = first_days(members, "uid")
    return firsts.where(F.col("first_day") == F.to_date(F.lit(day))).agg(F.count(F.lit(1)).alias("ct"))


def new_members_daily(startups: DataFrame) -> DataFrame:
    """logdate, ct: members (uid as text, non-empty) launching for the first time on each local day."""
    firsts = first_days(startups.where(F.col("uid").isNotNull() & (F.col("uid") != "")), "uid")
    return firsts.groupBy(F.col("first_day").cast("string").alias("logdate")).agg(F.count(F.lit(1)).alias("ct"))


def device_retention(startups: DataFrame) -> DataFrame:
    """first_date, day_no, devices, share: devices first seen on a day that launch again so many days later.

    A device carries its set of active days, bounded by the calendar; the
    shares are taken on the small result.
    """
    per_device = startups.groupBy("mid").agg(F.collect_set(F.to_date("logdate")).alias("days"))
    rows = per_device.select(F.array_min("days").alias("first"), F.explode("days").alias("day"))
    counts = rows.groupBy("first", F.date_diff("day", "first").alias("day_no")).agg(F.count(F.lit(1)).alias("devices"))
    # On day 0 every device of the group is there.
    group = F.max("devices").over(Window.partitionBy("first"))
    return counts.select(F.col("first").cast("string").alias("first_date"), "day_no", "devices",
                         (F.col("devices") / group).alias("share"))


def daily_active_counts(startups: DataFrame) -> DataFrame:
    """logdate, dau: daily-active devices per day."""
    return startups.select("logdate", "mid").distinct().groupBy("logdate").agg(F.count(F.lit(1)).alias("dau"))


def day_over_day(daily: DataFrame) -> DataFrame:
    """logdate, dau, previous, change_pct: each day against the calendar day before.

    The daily table has one row per day, so the self-join is small.
    """
    prev = daily.select(
        F.date_add(F.to_date("logdate"), 1).cast("string").alias("logdate"), F.col("dau").alias("previous")
    )
    joined = daily.join(prev, "logdate", "left")
    pct = F.try_divide((F.col("dau") - F.col("previous")) * F.lit(100.0), F.col("previous").cast("double"))
    return joined.select("logdate", "dau", "previous", F.when(F.col("previous").isNotNull(), pct).alias("change_pct"))


def daily_and_new(startups: DataFrame) -> DataFrame:
    """logdate, dau, new_mid in one shuffle on mid.

    Each device carries the set of days it was active (bounded by the
    calendar, and merged map-side), from which both the daily-active count
    and the device's first day follow.
    """
    per_device = startups.groupBy("mid").agg(F.collect_set(F.to_date("logdate")).alias("days"))
    rows = per_device.select(F.explode("days").alias("day"), F.array_min("days").alias("first"))
    return rows.groupBy(F.col("day").cast("string").alias("logdate")).agg(
        F.count(F.lit(1)).alias("dau"), F.count_if(F.col("day") == F.col("first")).alias("new_mid")
    )
