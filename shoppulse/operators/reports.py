"""Dashboard reports: headline tiles, today-versus-yesterday hourly series and
their JSON shapes, per day or precomputed for every day.

Inputs are the small per-day or per-hour aggregates, so everything here runs
over tens of rows per day whatever the size of the logs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.operators.activity import hours_frame

TILES = [
    ("dau", "新增日活"),        # daily-active devices
    ("new_mid", "新增设备"),    # new devices
    ("order_amount", "新增交易额"),  # order amount
]
DAU_ID = "dau"
ORDER_IDS = ("order", "order_amount")


def metric_kind(metric_id: str) -> str | None:
    """'dau', 'order', or None for an id the dashboard does not know."""
    if metric_id == DAU_ID:
        return "dau"
    if metric_id in ORDER_IDS:
        return "order"
    return None


def realtime_total(dau_ct: DataFrame, new_ct: DataFrame, amount: DataFrame) -> DataFrame:
    """id, name, value: the three tiles from three one-row aggregates."""
    (dau_id, dau_name), (new_id, new_name), (amt_id, amt_name) = TILES
    parts = [
        dau_ct.select(F.lit(dau_id).alias("id"), F.lit(dau_name).alias("name"), F.col("ct").cast("double").alias("value")),
        new_ct.select(F.lit(new_id).alias("id"), F.lit(new_name).alias("name"), F.col("ct").cast("double").alias("value")),
        amount.select(F.lit(amt_id).alias("id"), F.lit(amt_name).alias("name"),
                      F.col("order_amount").cast("double").alias("value")),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def totals_json(totals: DataFrame) -> DataFrame:
    """json: the tiles as a JSON array in tile order; a null value is left out."""
    order = F.array(*[F.lit(i) for i, _ in TILES])
    ranked = totals.select(F.array_position(order, F.col("id")).alias("r"), "id", "name", "value")
    return ranked.agg(
        F.to_json(F.transform(F.array_sort(F.collect_list(F.struct("r", "id", "name", "value"))),
                              lambda t: F.struct(t["id"].alias("id"), t["name"].alias("name"),
                                                 t["value"].alias("value")))).alias("json")
    )


def two_days(day: str) -> tuple[str, str] | None:
    """(day, the calendar day before) for a valid 'yyyy-MM-dd', else None."""
    from shoppulse.functions.timecols import parse_day

    d = parse_day(day)
    if d is None:
        return None
    return d.isoformat(), (d - dt.timedelta(days=1)).isoformat()


def label_days(hourly: DataFrame, date_col: str, hour_col: str, value_col: str, day: str) -> DataFrame:
    """day ('today'/'yesterday'), hour, value from a (date, hour, value) table, one scan for both days."""
    days = two_days(day)
    if days is None:
        return hourly.where(F.lit(False)).select(
            F.lit("today").alias("day"), F.col(hour_col).alias("hour"), F.col(value_col).alias("value"))
    today, yesterday = days
    return hourly.where(F.col(date_col).isin(today, yesterday)).select(
        F.when(F.col(date_col) == today, F.lit("today")).otherwise(F.lit("yesterday")).alias("day"),
        F.col(hour_col).alias("hour"), F.col(value_col).alias("value"),
    )


def fill_hours(comparison: DataFrame) -> DataFrame:
    """hour, today, yesterday for all 24 hours; gaps and null sums are 0."""
    spark = comparison.sparkSession
    pivot = comparison.groupBy("hour").agg(
        F.sum(F.when(F.col("day") == "today", F.col("value"))).cast("double").alias("t"),
        F.sum(F.when(F.col("day") == "yesterday", F.col("value"))).cast("double").alias("y"),
    )
    return hours_frame(spark).join(pivot, "hour", "left").select(
        "hour", F.coalesce("t", F.lit(0.0)).alias("today"), F.coalesce("y", F.lit(0.0)).alias("yesterday")
    )


def hour_map(hourly: DataFrame, hour_col: str, value_col: str) -> DataFrame:
    """hours: one sparse map from 'HH' to the value as a double; {} when there are no rows.

    At most 24 entries are collected.
    """
    entries = F.collect_list(F.struct(F.col(hour_col), F.col(value_col).cast("double")))
    return hourly.agg(F.map_from_entries(F.array_sort(entries)).alias("hours"))


def hourly_json(comparison: DataFrame) -> DataFrame:
    """json: {"yesterday": {HH: value}, "today": {HH: value}}; hours without data are left out."""
    def side(name):
        entries = F.filter(
            F.collect_list(F.struct(F.col("day"), F.col("hour"), F.col("value").cast("double").alias("v"))),
            lambda e: (e["day"] == name) & e["v"].isNotNull(),
        )
        return F.map_from_entries(F.transform(F.array_sort(entries), lambda e: F.struct(e["hour"], e["v"])))

    return comparison.agg(
        F.to_json(F.struct(side("yesterday").alias("yesterday"), side("today").alias("today"))).alias("json")
    )


def daily_dashboard(devices_daily: DataFrame, amount_daily: DataFrame) -> DataFrame:
    """date, dau, new_mid, order_amount for every date with a startup or an order.

    ``devices_daily`` has logdate, dau, new_mid; ``amount_daily`` has
    create_date, order_amount. Both have one row per day.
    """
    a = devices_daily.select(F.col("logdate").alias("date"), "dau", "new_mid")
    o = amount_daily.select(F.col("create_date").alias("date"), "order_amount")
    out = a.join(o, "date", "full")
    return out.select(
        "date", F.coalesce("dau", F.lit(0)).cast("long").alias("dau"),
        F.coalesce("new_mid", F.lit(0)).cast("long").alias("new_mid"), "order_amount",
    )


def hourly_report_all_days(dates: DataFrame, dau_hourly: DataFrame, order_hourly: DataFrame) -> DataFrame:
    """date, metric, hour, today, yesterday for every report date, both metrics and all 24 hours.

    ``dates`` has one column ``date``; the hourly inputs have date, hour and
    value. Each value is joined to its own date as 'today' and to the next
    day as 'yesterday' — two equi-joins on (date, metric, hour).
    """
    hours = F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.lpad(h.cast("string"), 2, "0"))
    grid = dates.select(
        "date", F.explode(F.array(F.lit("dau"), F.lit("order"))).alias("metric")
    ).select("date", "metric", F.explode(hours).alias("hour"))
    values = (
        dau_hourly.select("date", F.lit("dau").alias("metric"), "hour", F.col("value").cast("double").alias("v"))
        .unionByName(order_hourly.select("date", F.lit("order").alias("metric"), "hour",
                                         F.col("value").cast("double").alias("v")))
    )
    shifted = values.select(F.date_add(F.to_date("date"), 1).cast("string").alias("date"), "metric", "hour",
                            F.col("v").alias("yv"))
    out = grid.join(values, ["date", "metric", "hour"], "left").join(shifted, ["date", "metric", "hour"], "left")
    return out.select(
        "date", "metric", "hour", F.coalesce("v", F.lit(0.0)).alias("today"),
        F.coalesce("yv", F.lit(0.0)).alias("yesterday"),
    )


def hourly_report_one_pass(values: DataFrame) -> DataFrame:
    """date, metric, hour, today, yesterday from ``values`` (date, metric, hour, v) in one pass.

    Every value row emits itself as 'today', itself one day later as
    'yesterday', and the 48 cells (two metrics by 24 hours) of its own date;
    one aggregation by (date, metric, hour) then keeps the dates that hold
    data. At most 50 rows per value row, merged map-side, and the input is
    read once.
    """
    cells = F.flatten(F.transform(
        F.array(F.lit("dau"), F.lit("order")),
        lambda m: F.transform(F.sequence(F.lit(0), F.lit(23)), lambda h: F.struct(
            F.col("date").alias("date"), m.alias("metric"), F.lpad(h.cast("string"), 2, "0").alias("hour"),
            F.lit(None).cast("double").alias("t"), F.lit(None).cast("double").alias("y"), F.lit(True).alias("own"))),
    ))
    own = F.struct(F.col("date").alias("date"), F.col("metric").alias("metric"), F.col("hour").alias("hour"),
                   F.col("v").cast("double").alias("t"), F.lit(None).cast("double").alias("y"), F.lit(True).alias("own"))
    shifted = F.struct(F.date_add(F.to_date("date"), 1).cast("string").alias("date"), F.col("metric").alias("metric"),
                       F.col("hour").alias("hour"), F.lit(None).cast("double").alias("t"),
                       F.col("v").cast("double").alias("y"), F.lit(False).alias("own"))
    rows = values.select(F.inline(F.concat(F.array(own, shifted), cells)))
    out = rows.groupBy("date", "metric", "hour").agg(
        F.sum("t").alias("t"), F.sum("y").alias("y"), F.max("own").alias("own"))
    return out.where("own").select(
        "date", "metric", "hour", F.coalesce("t", F.lit(0.0)).alias("today"), F.coalesce("y", F.lit(0.0)).alias("yesterday"))
