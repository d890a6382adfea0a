"""Shared inputs of the jobs: raw tables read with pruning-friendly filters."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.functions.timecols import day_bounds_utc, local_instant, parse_day
from shoppulse.operators import startups as st
from shoppulse.settings import LOCAL_TZ
from shoppulse.sources.tables import read_table

# Example parameters of the documented runs over the sample shop data.
EXAMPLE_DAY = "2026-03-10"
EXAMPLE_KEYWORD = "red"
EXAMPLE_PAGE_SIZE = 10
EXAMPLE_SEEN_CUT = "2026-03-10 12:00"
EXAMPLE_CUTS = ("2026-03-10 00:00", "2026-03-11 00:00")
EXAMPLE_UPSERT_CUT = "2026-03-15 00:00"
EXAMPLE_CAPTURE_CUT = "2026-03-20 00:00"


def posts(spark: SparkSession, base: str, day: str | None = None, days: int = 1, until: str | None = None,
          tz: str = LOCAL_TZ) -> DataFrame:
    """app_posts, optionally limited to the local days [day, day+days) or to before the end of ``until``.

    The limits are plain range predicates on ``received_at``: they reach the
    Parquet reader as pushed filters and prune partitions of a table laid out
    by time.
    """
    df = within_days(read_table(spark, base, "app_posts"), "received_at", day, days, tz)
    if until is not None:
        d = parse_day(until)
        if d is None:
            return df.where(F.lit(False))
        _, end = day_bounds_utc(d, tz)
        df = df.where(F.col("received_at") < F.lit(end))
    return df


def within_days(df: DataFrame, column: str, day: str | None, days: int = 1, tz: str = LOCAL_TZ) -> DataFrame:
    """Rows whose instant ``column`` lies in the local days [day, day+days); all without a day, none for an invalid one."""
    if day is None:
        return df
    d = parse_day(day)
    if d is None:
        return df.where(F.lit(False))
    start, end = day_bounds_utc(d, tz, days)
    return df.where((F.col(column) >= F.lit(start)) & (F.col(column) < F.lit(end)))


def startups(spark: SparkSession, base: str, day: str | None = None, days: int = 1, until: str | None = None,
             tz: str = LOCAL_TZ) -> DataFrame:
    return st.startups(posts(spark, base, day, days, until, tz), tz)


def cut(text: str, tz: str = LOCAL_TZ) -> dt.datetime:
    """A local wall-clock cut such as '2026-03-10 12:00' as a UTC instant."""
    return local_instant(text, tz)


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return read_table(spark, base, name)


# DuckDB statement prefix that binds startups from app_posts, used by the reference SQL of the
# daily-active jobs: first logString field, strict form decoding, a JSON object whose type is
# exactly 'startup' and whose mid is a non-empty string; local date and hour at UTC+8.
STARTUPS_SQL = """
WITH req AS (
  SELECT request_id, delivered_at, received_at, epoch_ms(received_at) AS ts,
         make_timestamp((epoch_ms(received_at) + 28800000) * 1000) AS lt,
         regexp_matches(body, '(^|&)logString(=|&|$)') AS has_field,
         substr(regexp_extract(body, '(^|&)logString(=[^&]*)?(&|$)', 2), 2) AS raw
  FROM app_posts),
dec AS (
  SELECT *, CASE WHEN has_field AND NOT regexp_matches(raw, '%([^0-9A-Fa-f]|[0-9A-Fa-f][^0-9A-Fa-f]|[0-9A-Fa-f]?$)')
                 THEN try(url_decode(replace(raw, '+', '%20'))) END AS log
  FROM req),
js AS (SELECT *, CASE WHEN json_valid(log) THEN log::JSON END AS j FROM dec),
startups AS (
  SELECT request_id, delivered_at, ts, strftime(lt, '%Y-%m-%d') AS logdate, strftime(lt, '%H') AS loghour,
         j->>'$.mid' AS mid, j->>'$.uid' AS uid, j->>'$.appid' AS appid, j->>'$.area' AS area,
         j->>'$.os' AS os, j->>'$.ch' AS ch, 'startup' AS type, j->>'$.vs' AS vs
  FROM js
  WHERE json_type(j) = 'OBJECT' AND json_type(j, '$.type') = 'VARCHAR' AND j->>'$.type' = 'startup'
    AND json_type(j, '$.mid') = 'VARCHAR' AND j->>'$.mid' <> ''),
dau AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY logdate, mid ORDER BY ts, request_id) AS rn
                 FROM startups) WHERE rn = 1)
"""
