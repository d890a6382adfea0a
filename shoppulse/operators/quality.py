"""Delivery quality of the log pipeline per local day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.timecols import day_end_local_millis, local_millis
from shoppulse.operators.collector import classify_logs
from shoppulse.settings import LOCAL_TZ


def delivery_quality_daily(posts: DataFrame, lateness: dt.timedelta = dt.timedelta(hours=2),
                           tz: str = LOCAL_TZ) -> DataFrame:
    """logdate, rows, requests, replays, rejected, late.

    Each delivered row is parsed where it lies; one small row per request
    (copies, rejection, first delivery) then feeds the daily counts.
    """
    rows = classify_logs(posts, tz).select(
        "request_id", "logdate", "delivered_at", F.col("reject_reason").isNotNull().alias("rejected")
    )
    per_request = rows.groupBy("logdate", "request_id").agg(
        F.count(F.lit(1)).alias("copies"),
        F.max("rejected").alias("rejected"),
        F.min("delivered_at").alias("first_delivery"),
    )
    lateness_ms = int(lateness.total_seconds() * 1000)
    late = local_millis("first_delivery", tz) > day_end_local_millis("logdate") + F.lit(lateness_ms)
    return per_request.groupBy("logdate").agg(
        F.sum("copies").cast("long").alias("rows"),
        F.count(F.lit(1)).alias("requests"),
        (F.sum("copies") - F.count(F.lit(1))).cast("long").alias("replays"),
        F.count_if("rejected").alias("rejected"),
        F.count_if(late).alias("late"),
    )
