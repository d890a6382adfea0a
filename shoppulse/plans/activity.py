"""Daily-active jobs and device counts read from the raw log."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.operators import activity as act
from shoppulse.operators import dedup
from shoppulse.plans.inputs import (
    EXAMPLE_CUTS, EXAMPLE_DAY, EXAMPLE_SEEN_CUT, EXAMPLE_UPSERT_CUT, STARTUPS_SQL, cut, posts, startups,
)
from shoppulse.schemas import DAU_COLUMNS, DAU_STORED
from shoppulse.settings import LOCAL_TZ
from shoppulse.sources import sinks




def _day_keys(spark, base, day, tz):
    return act.daily_first_ts(startups(spark, base, day=day, tz=tz), tz)


def dau_total(spark: SparkSession, base: str, day: str = EXAMPLE_DAY, tz: str = LOCAL_TZ) -> DataFrame:
    """ct: daily-active devices on ``day``."""
    return act.dau_total(_day_keys(spark, base, day, tz), day)


def dau_hourly(spark: SparkSession, base: str, day: str = EXAMPLE_DAY, tz: str = LOCAL_TZ) -> DataFrame:
    """loghour, ct: daily-active devices of ``day`` by hour of first launch."""
    return act.dau_hourly(_day_keys(spark, base, day, tz), day)


def cumulative_dau(spark: SparkSession, base: str, day: str = EXAMPLE_DAY, tz: str = LOCAL_TZ) -> DataFrame:
    """loghour, ct for 24 hours: running total of daily-active devices."""
    return act.cumulative_dau(_day_keys(spark, base, day, tz), day)


def active_by_hour(spark: SparkSession, base: str, day: str = EXAMPLE_DAY, tz: str = LOCAL_TZ) -> DataFrame:
    """loghour, ct: distinct launching devices per hour of ``day``."""
    return act.active_by_hour(startups(spark, base, day=day, tz=tz), day)


def approx_active_by_hour(spark: SparkSession, base: str, tz: str = LOCAL_TZ) -> DataFrame:
    """logdate, loghour, devices_est over the whole log."""
    return act.approx_active_by_hour(startups(spark, base, tz=tz))


def approx_daily_devices(spark: SparkSession, base: str, tz: str = LOCAL_TZ) -> DataFrame:
    """logdate, devices_est over the whole log."""
    return act.approx_daily_devices(startups(spark, base, tz=tz))


def launch_count(spark: SparkSession, base: str, day: str = EXAMPLE_DAY, tz: str = LOCAL_TZ) -> DataFrame:
    """ct: startup requests on ``day``."""
    return act.launch_count(startups(spark, base, day=day, tz=tz), day)


def new_devices(spark: SparkSession, base: str, day: str = EXAMPLE_DAY, tz: str = LOCAL_TZ) -> DataFrame:
    """ct: devices first seen on ``day``; reads history up to the end of ``day`` only."""
    return act.new_devices(startups(spark, base, until=day, tz=tz), day)


def new_devices_daily(spark: SparkSession, base: str, tz: str = LOCAL_TZ) -> DataFrame:
    """logdate, ct: first-time devices per day."""
    return act.new_devices_daily(startups(spark, base, tz=tz))


def new_users(spark: SparkSession, base: str, day: str = EXAMPLE_DAY, tz: str = LOCAL_TZ) -> DataFrame:
    """ct: members first launching on ``day``."""
    return act.new_users(startups(spark, base, until=day, tz=tz), day)


def new_members_daily(spark: SparkSession, base: str, tz: str = LOCAL_TZ) -> DataFrame:
    """logdate, ct: first-time members per day."""
    return act.new_members_daily(startups(spark, base, tz=tz))


def device_retention(spark: SparkSession, base: str, tz: str = LOCAL_TZ) -> DataFrame:
    """first_date, day_no, devices, share: how many of each day's new devices come back, by days since."""
    return act.device_retention(startups(spark, base, tz=tz))


def day_over_day(spark: SparkSession, base: str, tz: str = LOCAL_TZ) -> DataFrame:
    """logdate, dau, previous, change_pct."""
    return act.day_over_day(act.daily_active_counts(startups(spark, base, tz=tz)))


def dau_rebuild(spark: SparkSession, base: str, out: str | None = None, days: list[str] | None = None,
                tz: str = LOCAL_TZ) -> DataFrame:
    """Rebuild the daily-active table from the whole log (or only ``days``).

    Writes the table partitioned by logdate, overwriting only the rebuilt
    days, and returns the rows read back.
    """
    out = out or sinks.table_dir(spark, f"dau-rebuild-{dt.datetime.now():%Y%m%d%H%M%S%f}")
    s = startups(spark, base, tz=tz)
    if days is not None:
        s = s.where(F.col("logdate").isin(days))
    rows = act.first_launch(s)
    sinks.overwrite_partitions(rows.select(*DAU_STORED.fieldNames()), out, ["logdate"])
    return sinks.read_partitioned(spark, out, DAU_STORED).select(*DAU_COLUMNS)


def upsert_dau(spark: SparkSession, base: str, out: str | None = None, cut_at: str = EXAMPLE_UPSERT_CUT,
               tz: str = LOCAL_TZ) -> DataFrame:
    """Two merges into the daily-active table: startups delivered before the cut, then the rest.

    A merge adds rows and rewrites none; merging twice changes nothing.
    Returns the final table.
    """
    out = out or sinks.table_dir(spark, f"dau-upsert-{dt.datetime.now():%Y%m%d%H%M%S%f}")
    c = cut(cut_at, tz)
    s = startups(spark, base, tz=tz)
    first = act.first_launch(s.where(F.col("delivered_at") < F.lit(c)))
    second = act.first_launch(s.where(F.col("delivered_at") >= F.lit(c)))
    for rows in (first, second):
        sinks.add_rows(rows.select(*DAU_STORED.fieldNames()), out, "logdate")
    return dedup.merge_first_launch(sinks.read_partitioned(spark, out, DAU_STORED)).select(*DAU_COLUMNS)


def seen_devices(spark: SparkSession, base: str, day: str = EXAMPLE_DAY, cut_at: str = EXAMPLE_SEEN_CUT,
                 tz: str = LOCAL_TZ) -> DataFrame:
    """logdate, mid: devices counted for ``day`` as of the delivery cut."""
    return dedup.seen_devices(startups(spark, base, day=day, tz=tz), day, cut(cut_at, tz))


def drop_seen(spark: SparkSession, base: str, cuts: tuple[str, str] = EXAMPLE_CUTS, tz: str = LOCAL_TZ) -> DataFrame:
    """Startups delivered in [c1, c2) of devices not yet seen that day."""
    c1, c2 = cut(cuts[0], tz), cut(cuts[1], tz)
    s = startups(spark, base, tz=tz)
    fresh = dedup.delivered_between(s, c1, c2)
    kept = dedup.drop_seen(fresh, dedup.seen_keys(s, c1))
    return kept.select("request_id", "delivered_at", "mid", "logdate", "loghour", "ts")


def dau_increment(spark: SparkSession, base: str, out: str | None = None, cuts: tuple[str, str] = EXAMPLE_CUTS,
                  tz: str = LOCAL_TZ) -> DataFrame:
    """One incremental dedup run over deliveries in [c1, c2).

    Seen sets are the (logdate, mid) keys stored in the daily-active table;
    the new keys are appended to it. An absent table is first filled with the
    deliveries before c1. Returns the new rows.
    """
    out = out or sinks.table_dir(spark, f"dau-increment-{dt.datetime.now():%Y%m%d%H%M%S%f}")
    c1, c2 = cut(cuts[0], tz), cut(cuts[1], tz)
    s = startups(spark, base, tz=tz)
    if not sinks.exists(spark, out):
        stored = act.first_launch(s.where(F.col("delivered_at") < F.lit(c1)))
        sinks.add_rows(stored.select(*DAU_STORED.fieldNames()), out, "logdate")
    table = sinks.read_partitioned(spark, out, DAU_STORED)
    fresh = act.first_launch(dedup.delivered_between(s, c1, c2))
    new_rows = sinks.cut_lineage(fresh.join(table.select("logdate", "mid"), ["logdate", "mid"], "left_anti"))
    sinks.add_rows(new_rows.select(*DAU_STORED.fieldNames()), out, "logdate")
    return new_rows.select(*DAU_COLUMNS)


def dedup_audit(spark: SparkSession, base: str, tz: str = LOCAL_TZ) -> DataFrame:
    """batch_start, rows_before, rows_after per 5-second micro-batch."""
    return dedup.dedup_audit(startups(spark, base, tz=tz))


def late_launches_dropped(spark: SparkSession, base: str, tz: str = LOCAL_TZ) -> DataFrame:
    """logdate, dropped_rows, lost_devices under 2-hour lateness."""
    return dedup.late_launches_dropped(startups(spark, base, tz=tz), posts(spark, base), tz=tz)


def dau_reconcile(spark: SparkSession, base: str, tz: str = LOCAL_TZ) -> DataFrame:
    """logdate, devices, stream_devices, moved_hour."""
    return dedup.dau_reconcile(startups(spark, base, tz=tz), posts(spark, base), tz=tz)


# Reference SQL (DuckDB, raw tables as views) for the example parameters: day 2026-03-10,
# seen cut 2026-03-10 12:00 and delivery cuts 2026-03-10 / 2026-03-11 00:00 at UTC+8.
_DAY = "'2026-03-10'"
DAU_TOTAL_SQL = STARTUPS_SQL + f"SELECT count(*) AS ct FROM dau WHERE logdate = {_DAY}"
DAU_HOURLY_SQL = STARTUPS_SQL + f"SELECT loghour, count(*) AS ct FROM dau WHERE logdate = {_DAY} GROUP BY loghour"
CUMULATIVE_DAU_SQL = STARTUPS_SQL + f"""
SELECT lpad(CAST(h AS VARCHAR), 2, '0') AS loghour,
       (SELECT count(*) FROM dau WHERE logdate = {_DAY} AND CAST(loghour AS INT) <= h) AS ct
FROM range(24) t(h)"""
ACTIVE_BY_HOUR_SQL = STARTUPS_SQL + f"""
SELECT loghour, count(DISTINCT mid) AS ct FROM startups WHERE logdate = {_DAY} GROUP BY loghour"""
LAUNCH_COUNT_SQL = STARTUPS_SQL + f"SELECT count(DISTINCT request_id) AS ct FROM startups WHERE logdate = {_DAY}"
NEW_DEVICES_SQL = STARTUPS_SQL + f"""
SELECT count(*) AS ct FROM (SELECT mid, min(logdate) AS first_day FROM startups GROUP BY mid)
WHERE first_day = {_DAY}"""
NEW_DEVICES_DAILY_SQL = STARTUPS_SQL + """
SELECT first_day AS logdate, count(*) AS ct FROM (SELECT mid, min(logdate) AS first_day FROM startups GROUP BY mid)
GROUP BY first_day"""
NEW_USERS_SQL = STARTUPS_SQL + f"""
SELECT count(*) AS ct FROM (SELECT uid, min(logdate) AS first_day FROM startups
                            WHERE uid IS NOT NULL AND uid <> '' GROUP BY uid)
WHERE first_day = {_DAY}"""
NEW_MEMBERS_DAILY_SQL = STARTUPS_SQL + """
SELECT first_day AS logdate, count(*) AS ct
FROM (SELECT uid, min(logdate) AS first_day FROM startups WHERE uid <> '' GROUP BY uid) GROUP BY first_day"""
DEVICE_RETENTION_SQL = STARTUPS_SQL + """
, firsts AS (SELECT mid, min(logdate) AS first_date FROM startups GROUP BY mid),
sizes AS (SELECT first_date, count(*) AS n FROM firsts GROUP BY first_date)
SELECT first_date, date_diff('day', CAST(first_date AS DATE), CAST(logdate AS DATE)) AS day_no,
       count(DISTINCT mid) AS devices, count(DISTINCT mid) / any_value(n) AS share
FROM startups JOIN firsts USING (mid) JOIN sizes USING (first_date) GROUP BY first_date, logdate"""
DAY_OVER_DAY_SQL = STARTUPS_SQL + """
, daily AS (SELECT logdate, count(*) AS dau FROM dau GROUP BY logdate)
SELECT d.logdate, d.dau, p.dau AS previous,
       CASE WHEN p.dau IS NOT NULL AND p.dau <> 0 THEN 100.0 * (d.dau - p.dau) / p.dau END AS change_pct
FROM daily d LEFT JOIN daily p ON CAST(p.logdate AS DATE) = CAST(d.logdate AS DATE) - 1"""
DAU_REBUILD_SQL = STARTUPS_SQL + "SELECT mid, uid, appid, area, os, ch, type, vs, logdate, loghour, ts FROM dau"
UPSERT_DAU_SQL = DAU_REBUILD_SQL
SEEN_DEVICES_SQL = STARTUPS_SQL + f"""
SELECT DISTINCT logdate, mid FROM startups
WHERE logdate = {_DAY} AND delivered_at < TIMESTAMPTZ '2026-03-10 04:00:00+00'"""
_WINDOW = """
, seen AS (SELECT DISTINCT logdate, mid FROM startups WHERE delivered_at < TIMESTAMPTZ '2026-03-09 16:00:00+00'),
fresh AS (SELECT s.* FROM startups s ANTI JOIN seen USING (logdate, mid)
          WHERE delivered_at >= TIMESTAMPTZ '2026-03-09 16:00:00+00'
            AND delivered_at < TIMESTAMPTZ '2026-03-10 16:00:00+00')"""
DROP_SEEN_SQL = STARTUPS_SQL + _WINDOW + "SELECT request_id, delivered_at, mid, logdate, loghour, ts FROM fresh"
DAU_INCREMENT_SQL = STARTUPS_SQL + _WINDOW + """
SELECT mid, uid, appid, area, os, ch, type, vs, logdate, loghour, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY logdate, mid ORDER BY ts, request_id) AS r FROM fresh) WHERE r = 1"""
DAU_STREAM_FIRST_ARRIVAL_SQL = STARTUPS_SQL + """
SELECT mid, uid, appid, area, os, ch, type, vs, logdate, loghour, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY logdate, mid
                               ORDER BY epoch_ms(delivered_at) // 5000, ts, request_id) AS r FROM startups)
WHERE r = 1"""
_LATE = """
, batches AS (SELECT epoch_ms(delivered_at) // 5000 AS batch, max(epoch_ms(received_at)) AS m
              FROM app_posts GROUP BY 1),
marks AS (SELECT batch, max(m) OVER (ORDER BY batch ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS w
          FROM batches),
marked AS (SELECT s.*, coalesce(epoch_ms(CAST(CAST(logdate AS DATE) + 1 AS TIMESTAMP)) - 28800000
                                <= w - 7200000, false) AS late
           FROM startups s JOIN marks ON marks.batch = epoch_ms(s.delivered_at) // 5000)"""
DAU_STREAM_SQL = STARTUPS_SQL + _LATE + """
SELECT mid, uid, appid, area, os, ch, type, vs, logdate, loghour, ts FROM (
  SELECT *, row_number() OVER (PARTITION BY logdate, mid ORDER BY ts, request_id) AS r
  FROM marked WHERE NOT late) WHERE r = 1"""
LATE_LAUNCHES_DROPPED_SQL = STARTUPS_SQL + _LATE + """
, per_key AS (SELECT logdate, mid, count(*) FILTER (WHERE late) AS dropped, bool_or(NOT late) AS any_kept
              FROM marked GROUP BY logdate, mid)
SELECT logdate, sum(dropped)::BIGINT AS dropped_rows, count(*) FILTER (WHERE NOT any_kept) AS lost_devices
FROM per_key WHERE dropped > 0 GROUP BY logdate"""
