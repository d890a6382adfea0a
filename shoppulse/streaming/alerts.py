"""Alerts on devices that claim coupons for several accounts within an hour."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.functions.forms import may_contain
from shoppulse.operators.startups import events
from shoppulse.settings import LOCAL_TZ
from shoppulse.sources import sinks
from shoppulse.streaming.runner import start

ACCOUNTS = 3
CLAIM = "coupon"
KEY = ["logdate", "loghour", "mid"]
ALERTS = ("logdate STRING, loghour STRING, mid STRING, accounts BIGINT, claims BIGINT, first_ts BIGINT, last_ts BIGINT, "
          "batch BIGINT")


def claims(posts: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Coupon claims of a known device and account, replays included."""
    return events(posts.where(may_contain("body", CLAIM)), tz).where((F.col("evid") == CLAIM) & (F.col("mid") != "") & (F.col("uid") != ""))


def run_coupon_alerts(stream: DataFrame, table: str, checkpoint: str, accounts: int = ACCOUNTS, once: bool = False,
                      tz: str = LOCAL_TZ) -> StreamingQuery:
    """Write an alert as soon as a device's claims of an hour name ``accounts`` accounts, and again whenever it grows.

    The state keeps the accounts and requests of each device and hour with a
    claim, so a replay adds nothing, and a claim delivered late still counts
    in the hour it was received. A batch repeated after a restart replaces its
    own rows.
    """
    per_hour = claims(stream, tz).groupBy(*KEY).agg(
        F.collect_set("uid").alias("uids"), F.collect_set("request_id").alias("requests"),
        F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))

    def each(df: DataFrame, batch_id: int) -> None:
        grown = df.where(F.size("uids") >= accounts).select(
            *KEY, F.size("uids").cast("long").alias("accounts"), F.size("requests").cast("long").alias("claims"),
            "first_ts", "last_ts", F.lit(batch_id).cast("long").alias("batch"))
        sinks.overwrite_partitions(grown, table, ["batch"])

    return start(per_hour.writeStream.outputMode("update").foreachBatch(each), checkpoint, once)


def read_alerts(spark: SparkSession, table: str) -> DataFrame:
    """Each alert as it stands now."""
    rows = sinks.read_partitioned(spark, table, ALERTS)
    return rows.groupBy(*KEY).agg(F.max(F.struct("batch", "accounts", "claims", "first_ts", "last_ts")).alias("now")).select(
        *KEY, "now.accounts", "now.claims", "now.first_ts", "now.last_ts")
