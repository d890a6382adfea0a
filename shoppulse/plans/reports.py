"""Dashboard report jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import activity as act
from shoppulse.operators import orders as od
from shoppulse.operators import reports as rp
from shoppulse.plans.inputs import EXAMPLE_DAY, STARTUPS_SQL, startups, table
from shoppulse.plans.orders import ORDERS_SQL, orders_created
from shoppulse.settings import LOCAL_TZ


def _orders(spark, base, tz):
    return od.latest_orders(table(spark, base, "order_changes"), tz)


def _previous(day: str) -> str | None:
    days = rp.two_days(day)
    return days[1] if days else None


def realtime_total(spark: SparkSession, base: str, day: str = EXAMPLE_DAY, tz: str = LOCAL_TZ) -> DataFrame:
    """id, name, value: daily-active devices, new devices and order amount of ``day``."""
    dau = act.dau_total(act.daily_first_ts(startups(spark, base, day=day, tz=tz), tz), day)
    new = act.new_devices(startups(spark, base, until=day, tz=tz), day)
    amount = od.order_amount_total(orders_created(spark, base, day, tz=tz), day)
    return rp.realtime_total(dau, new, amount)


def totals_json(spark: SparkSession, base: str, day: str = EXAMPLE_DAY, tz: str = LOCAL_TZ) -> DataFrame:
    """json: the three tiles as the dashboard's JSON array."""
    return rp.totals_json(realtime_total(spark, base, day, tz))


def dau_vs_yesterday(spark: SparkSession, base: str, day: str = EXAMPLE_DAY, tz: str = LOCAL_TZ) -> DataFrame:
    """day, hour, value: daily-active devices by hour of first launch, for ``day`` and the day before."""
    prev = _previous(day)
    s = startups(spark, base, day=prev, days=2, tz=tz) if prev else startups(spark, base, day="x", tz=tz)
    keys = act.daily_first_ts(s, tz)
    hourly = keys.groupBy("logdate", "loghour").agg(F.count(F.lit(1)).alias("ct"))
    return rp.label_days(hourly, "logdate", "loghour", "ct", day)


def order_vs_yesterday(spark: SparkSession, base: str, day: str = EXAMPLE_DAY, tz: str = LOCAL_TZ) -> DataFrame:
    """day, hour, value: order amount by hour for ``day`` and the day before."""
    hourly = od.order_amount_by_hour(orders_created(spark, base, _previous(day) or day, 2, tz))
    return rp.label_days(hourly, "create_date", "create_hour", "order_amount", day)


def realtime_hour(spark: SparkSession, base: str, metric_id: str = "dau", day: str = EXAMPLE_DAY,
                  tz: str = LOCAL_TZ) -> DataFrame:
    """day, hour, value (double) for the metric the dashboard asks for; an unknown id gives no rows."""
    kind = rp.metric_kind(metric_id)
    if kind == "dau":
        out = dau_vs_yesterday(spark, base, day, tz)
    else:
        out = order_vs_yesterday(spark, base, day, tz)
        if kind is None:
            out = out.where(F.lit(False))
    return out.select("day", "hour", F.col("value").cast("double").alias("value"))


def hourly_comparison_filled(spark: SparkSession, base: str, metric_id: str = "dau", day: str = EXAMPLE_DAY,
                             tz: str = LOCAL_TZ) -> DataFrame:
    """hour, today, yesterday for all 24 hours; unknown ids give no rows."""
    filled = rp.fill_hours(realtime_hour(spark, base, metric_id, day, tz))
    return filled if rp.metric_kind(metric_id) else filled.where(F.lit(False))


def hourly_json(spark: SparkSession, base: str, metric_id: str = "dau", day: str = EXAMPLE_DAY,
                tz: str = LOCAL_TZ) -> DataFrame:
    """json: {"yesterday": {...}, "today": {...}}; unknown ids give no row."""
    out = rp.hourly_json(realtime_hour(spark, base, metric_id, day, tz))
    return out if rp.metric_kind(metric_id) else out.where(F.lit(False))


def hour_map(spark: SparkSession, base: str, metric_id: str = "dau", day: str = EXAMPLE_DAY,
             tz: str = LOCAL_TZ) -> DataFrame:
    """hours: sparse map of hour to value for ``day``."""
    kind = rp.metric_kind(metric_id)
    if kind == "dau":
        keys = act.daily_first_ts(startups(spark, base, day=day, tz=tz), tz)
        hourly = act.dau_hourly(keys, day)
        return rp.hour_map(hourly, "loghour", "ct")
    hourly = od.order_amount_hourly(_orders(spark, base, tz), day)
    if kind is None:
        hourly = hourly.where(F.lit(False))
    return rp.hour_map(hourly.where(F.col("order_amount").isNotNull()), "create_hour", "order_amount")


def daily_dashboard(spark: SparkSession, base: str, tz: str = LOCAL_TZ) -> DataFrame:
    """date, dau, new_mid, order_amount for every date with a startup or an order."""
    return rp.daily_dashboard(
        act.daily_and_new(startups(spark, base, tz=tz)),
        od.order_amount_by_hour(_orders(spark, base, tz)).groupBy("create_date").agg(
            F.sum("order_amount").alias("order_amount")),
    )


def hourly_report_all_days(spark: SparkSession, base: str, tz: str = LOCAL_TZ) -> DataFrame:
    """date, metric, hour, today, yesterday for every report date, reading each input once."""
    keys = act.daily_first_ts(startups(spark, base, tz=tz), tz)
    dau_hourly = keys.groupBy(F.col("logdate").alias("date"), F.lit("dau").alias("metric"),
                              F.col("loghour").alias("hour")).agg(F.count(F.lit(1)).cast("double").alias("v"))
    order_hourly = od.order_amount_by_hour(_orders(spark, base, tz)).select(
        F.col("create_date").alias("date"), F.lit("order").alias("metric"), F.col("create_hour").alias("hour"),
        F.col("order_amount").cast("double").alias("v"))
    return rp.hourly_report_one_pass(dau_hourly.unionByName(order_hourly))


# Reference SQL (DuckDB, raw tables as views) for the example day 2026-03-10 and metric 'dau'.
REALTIME_TOTAL_SQL = STARTUPS_SQL.replace("WITH req AS", "WITH " + ORDERS_SQL.strip()[5:] + ", req AS", 1) + """
SELECT 'dau' AS id, '新增日活' AS name, CAST((SELECT count(*) FROM dau WHERE logdate = '2026-03-10') AS DOUBLE) AS value
UNION ALL
SELECT 'new_mid', '新增设备', CAST((SELECT count(*) FROM (SELECT mid, min(logdate) AS f FROM startups GROUP BY mid)
                                   WHERE f = '2026-03-10') AS DOUBLE)
UNION ALL
SELECT 'order_amount', '新增交易额', CAST((SELECT sum(total_amount) FROM orders WHERE create_date = '2026-03-10') AS DOUBLE)"""
DAU_VS_YESTERDAY_SQL = STARTUPS_SQL + """
SELECT CASE WHEN logdate = '2026-03-10' THEN 'today' ELSE 'yesterday' END AS day, loghour AS hour, count(*) AS value
FROM dau WHERE logdate IN ('2026-03-10', '2026-03-09') GROUP BY ALL"""
REALTIME_HOUR_SQL = STARTUPS_SQL + """
SELECT CASE WHEN logdate = '2026-03-10' THEN 'today' ELSE 'yesterday' END AS day, loghour AS hour,
       CAST(count(*) AS DOUBLE) AS value
FROM dau WHERE logdate IN ('2026-03-10', '2026-03-09') GROUP BY ALL"""
HOURLY_COMPARISON_FILLED_SQL = STARTUPS_SQL + """
SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS hour,
       CAST((SELECT count(*) FROM dau WHERE logdate = '2026-03-10' AND CAST(loghour AS INT) = h) AS DOUBLE) AS today,
       CAST((SELECT count(*) FROM dau WHERE logdate = '2026-03-09' AND CAST(loghour AS INT) = h) AS DOUBLE) AS yesterday
FROM range(24) t(h)"""
ORDER_VS_YESTERDAY_SQL = ORDERS_SQL + """
SELECT CASE WHEN create_date = '2026-03-10' THEN 'today' ELSE 'yesterday' END AS day, create_hour AS hour,
       sum(total_amount) AS value
FROM orders WHERE create_date IN ('2026-03-10', '2026-03-09') GROUP BY ALL"""
DAILY_DASHBOARD_SQL = STARTUPS_SQL.replace("WITH req AS", "WITH " + ORDERS_SQL.strip()[5:] + ", req AS", 1) + """
, a AS (SELECT logdate AS date, count(*) AS dau FROM dau GROUP BY 1),
n AS (SELECT f AS date, count(*) AS new_mid FROM (SELECT mid, min(logdate) AS f FROM startups GROUP BY mid) GROUP BY 1),
t AS (SELECT create_date AS date, sum(total_amount) AS order_amount FROM orders GROUP BY 1)
SELECT date, coalesce(dau, 0) AS dau, coalesce(new_mid, 0) AS new_mid, order_amount
FROM a FULL JOIN n USING (date) FULL JOIN t USING (date)"""
