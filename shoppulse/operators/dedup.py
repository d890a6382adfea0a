"""Incremental daily dedup: seen sets, the seen filter, merges, and what the
stream does batch by batch, restated over the whole log.

The streaming jobs process the log in micro-batches of delivery time. The
functions here give the same answers from the stored log in one batch job,
which is how the streaming tables are audited, reconciled and repaired.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.functions.timecols import hour_of_millis, local_millis
from shoppulse.operators.activity import first_launch
from shoppulse.schemas import DAU_COLUMNS
from shoppulse.settings import LOCAL_TZ

BATCH_MS = 5_000
DAY_MS = 86_400_000
LATE_AFTER = dt.timedelta(hours=2)


def seen_devices(startups: DataFrame, day: str, cut: dt.datetime) -> DataFrame:
    """logdate, mid: devices with a startup on ``day`` delivered before ``cut``."""
    return (
        startups.where((F.col("logdate") == day) & (F.col("delivered_at") < F.lit(cut)))
        .select("logdate", "mid").distinct()
    )


def seen_keys(startups: DataFrame, cut: dt.datetime) -> DataFrame:
    """logdate, mid of every startup delivered before ``cut``: the seen sets of all days."""
    return startups.where(F.col("delivered_at") < F.lit(cut)).select("logdate", "mid").distinct()


def delivered_between(startups: DataFrame, start: dt.datetime, end: dt.datetime) -> DataFrame:
    return startups.where((F.col("delivered_at") >= F.lit(start)) & (F.col("delivered_at") < F.lit(end)))


def drop_seen(startups: DataFrame, seen: DataFrame) -> DataFrame:
    """Launches whose (logdate, mid) is not in ``seen``; every launch of an unseen device is kept.

    A left anti join; adaptive execution splits a hot device's partition.
    """
    return startups.join(seen, ["logdate", "mid"], "left_anti")


def merge_first_launch(both: DataFrame) -> DataFrame:
    """Merge daily-active rows by (logdate, mid): smaller ts, then request_id, wins.

    Associative, commutative and idempotent, so merges may repeat or arrive
    in any order.
    """
    carried = [c for c in DAU_COLUMNS if c not in ("logdate", "mid", "ts")]
    w = F.min(F.struct("ts", "request_id", *carried)).alias("w")
    out = both.groupBy("logdate", "mid").agg(w)
    return out.select(
        *[F.col(c) if c in ("logdate", "mid") else F.col(f"w.{c}").alias(c) for c in DAU_COLUMNS],
        F.col("w.request_id").alias("request_id"),
    )


def with_batch(df: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """Add ``batch``: the epoch-aligned delivery window (micro-batch) of each row."""
    return df.withColumn("batch", F.floor(F.unix_millis("delivered_at") / batch_ms))


def batch_start(batch_ms: int = BATCH_MS):
    return F.timestamp_millis(F.col("batch") * batch_ms)


def dedup_audit(startups: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """batch_start, rows_before, rows_after per micro-batch holding a startup.

    rows_after counts the batch's startups whose (logdate, mid) appears in no
    earlier batch. Built from per-(key, batch) counts, so a hot device adds
    one row per batch rather than one per launch.
    """
    per_key_batch = with_batch(startups, batch_ms).groupBy("logdate", "mid", "batch").agg(
        F.count(F.lit(1)).alias("n")
    )
    before = per_key_batch.groupBy("batch").agg(F.sum("n").alias("rows_before"))
    first = per_key_batch.groupBy("logdate", "mid").agg(F.min(F.struct("batch", "n")).alias("f"))
    after = first.groupBy(F.col("f.batch").alias("batch")).agg(F.sum("f.n").alias("rows_after"))
    return before.join(after, "batch", "left").select(
        batch_start(batch_ms).alias("batch_start"),
        F.col("rows_before").cast("long").alias("rows_before"),
        F.coalesce("rows_after", F.lit(0)).cast("long").alias("rows_after"),
    )


def first_arrival(startups: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """Daily-active rows as a first-arrival stream stores them, with the ``batch`` that decided.

    Per (logdate, mid) the first micro-batch holding the key decides, and
    within it the smallest ts, then request_id. Later batches never change
    the row and nothing is late.
    """
    return merge_first_arrival(with_batch(startups, batch_ms))


def merge_first_arrival(rows: DataFrame) -> DataFrame:
    """Merge rows that carry their ``batch`` by (logdate, mid): smaller batch, then ts, then request_id, wins."""
    carried = [c for c in DAU_COLUMNS if c not in ("logdate", "mid", "ts")]
    w = F.min(F.struct("batch", "ts", "request_id", *carried)).alias("w")
    out = rows.groupBy("logdate", "mid").agg(w)
    return out.select(
        *[F.col(c) if c in ("logdate", "mid") else F.col(f"w.{c}").alias(c) for c in DAU_COLUMNS],
        F.col("w.request_id").alias("request_id"), F.col("w.batch").alias("batch"),
    )


def closings(posts: DataFrame, lateness: dt.timedelta = LATE_AFTER, tz: str = LOCAL_TZ, batch_ms: int = BATCH_MS) -> DataFrame:
    """day, closed_by: the local days of ``posts``, and the first micro-batch with a row ``lateness`` past a day's end.

    A row closes its latest such day; ``closed_by`` is null for days that no
    row closes in this way. At most a few rows per calendar day.
    """
    now = local_millis("received_at", tz)
    late_ms = int(lateness.total_seconds() * 1000)
    per_day = with_batch(posts, batch_ms).groupBy(
        F.floor(now / DAY_MS).cast("int").alias("day"), F.floor((now - late_ms) / DAY_MS - 1).cast("int").alias("closes")
    ).agg(F.min("batch").alias("batch"))
    # Both days of a row come from one reading of the posts.
    own, closes = F.struct("day", F.lit(None).cast("long").alias("closed_by")), F.struct(F.col("closes").alias("day"), F.col("batch").alias("closed_by"))
    return per_day.select(F.inline(F.array(own, closes))).groupBy("day").agg(F.min("closed_by").alias("closed_by"))


def add_late(startups: DataFrame, closed: DataFrame, batch_ms: int = BATCH_MS) -> DataFrame:
    """Add ``batch`` and ``late``: the startup's micro-batch comes after the one that closed its day.

    ``closed`` holds rows of ``closings`` for all days of ``startups``. A day
    is also closed by what closes a later one. That running minimum has one
    row per calendar day, so it is cheap to order and to broadcast.
    """
    onward = Window.orderBy(F.desc("day")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    by_day = closed.groupBy("day").agg(F.min("closed_by").alias("closed_by")).select(
        F.date_from_unix_date("day").cast("string").alias("logdate"), F.min("closed_by").over(onward).alias("closed_by"))
    rows = with_batch(startups, batch_ms).join(by_day, "logdate", "left")
    return rows.withColumn("late", F.coalesce(F.col("batch") > F.col("closed_by"), F.lit(False))).drop("closed_by")


def mark_late(startups: DataFrame, posts: DataFrame, lateness: dt.timedelta = LATE_AFTER,
              tz: str = LOCAL_TZ, batch_ms: int = BATCH_MS) -> DataFrame:
    """Add ``batch`` and ``late``: the startup's day ended at or before the watermark of its micro-batch.

    The watermark is the largest event time of earlier micro-batches minus
    ``lateness``, the rule a streaming aggregation over one-day windows uses
    to drop rows for closed days.
    """
    return add_late(startups, closings(posts, lateness, tz, batch_ms), batch_ms)


def stream_dau(startups: DataFrame, posts: DataFrame, lateness: dt.timedelta = LATE_AFTER,
               tz: str = LOCAL_TZ, batch_ms: int = BATCH_MS) -> DataFrame:
    """Daily-active rows as the earliest-launch stream keeps them: first launch over kept startups."""
    kept = mark_late(startups, posts, lateness, tz, batch_ms).where(~F.col("late"))
    return first_launch(kept.drop("batch", "late"))


def late_launches_dropped(startups: DataFrame, posts: DataFrame,
                          lateness: dt.timedelta = LATE_AFTER, tz: str = LOCAL_TZ,
                          batch_ms: int = BATCH_MS) -> DataFrame:
    """logdate, dropped_rows, lost_devices for days where the stream drops late startups."""
    marked = mark_late(startups, posts, lateness, tz, batch_ms)
    per_key = marked.groupBy("logdate", "mid").agg(
        F.count_if(F.col("late")).alias("dropped"), F.max(~F.col("late")).alias("any_kept")
    )
    return (
        per_key.where(F.col("dropped") > 0)
        .groupBy("logdate")
        .agg(F.sum("dropped").cast("long").alias("dropped_rows"),
             F.count_if(~F.col("any_kept")).alias("lost_devices"))
    )


def dau_reconcile(startups: DataFrame, posts: DataFrame, lateness: dt.timedelta = LATE_AFTER,
                  tz: str = LOCAL_TZ, batch_ms: int = BATCH_MS) -> DataFrame:
    """logdate, devices, stream_devices, moved_hour: the batch table against both stream forms.

    One pass: per (logdate, mid) the overall earliest ts, whether any startup
    is kept under the lateness rule, and the first-arrival ts.
    """
    marked = mark_late(startups, posts, lateness, tz, batch_ms)
    per_key_batch = marked.groupBy("logdate", "mid", "batch").agg(
        F.min("ts").alias("ts"), F.max(~F.col("late")).alias("kept")
    )
    per_key = per_key_batch.groupBy("logdate", "mid").agg(
        F.min("ts").alias("ts"),
        F.max("kept").alias("kept"),
        F.min(F.struct("batch", "ts")).alias("fa"),
    )
    moved = hour_of_millis("fa.ts", tz) != hour_of_millis("ts", tz)
    return per_key.groupBy("logdate").agg(
        F.count(F.lit(1)).alias("devices"),
        F.count_if("kept").alias("stream_devices"),
        F.count_if(moved).alias("moved_hour"),
    )
