"""Typed startup and event records bound from routed logs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.columns import computed_once
from shoppulse.functions.forms import may_contain
from shoppulse.functions.logjson import json_int, json_text, json_type
from shoppulse.operators.collector import STARTUP, parse_requests
from shoppulse.settings import LOCAL_TZ

STARTUP_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "type", "vs", "logdate", "loghour", "ts"]
EVENT_FIELDS = ["type", "mid", "uid", "os", "appid", "area", "evid", "pgid", "npgid", "itemid",
                "logdate", "loghour", "ts"]


# Log fields that records carry as text.
TEXT_FIELDS = ["mid", "uid", "appid", "area", "os", "ch", "vs", "evid"]


def _typed(posts: DataFrame, tz: str) -> DataFrame:
    """Parsed logs with ``log_type`` and ``texts``: all text fields, read at once; of a repeated field the last value counts."""
    typed = computed_once(parse_requests(posts, tz), log_type=F.when(json_type("v", "type") == "STRING", json_text("v", "type")))
    return computed_once(typed.where("log_type is not null"), texts=F.from_json("log", ", ".join(f"{c} STRING" for c in TEXT_FIELDS)))


def startup_logs(posts: DataFrame, tz: str = LOCAL_TZ, keep=("request_id", "delivered_at")) -> DataFrame:
    """One row per delivered log of type exactly 'startup', in one parse for startups and rejects.

    ``has_device`` tells whether ``mid`` is a non-empty JSON string. Only rows
    without one keep ``received_at`` and ``body``, for the quarantine.
    """
    typed = _typed(posts.where(may_contain("body", STARTUP)), tz).where(F.col("log_type") == STARTUP)
    good = F.coalesce((json_type("v", "mid") == "STRING") & (F.col("texts.mid") != ""), F.lit(False))
    rejected = [F.when(~F.col("has_device"), F.col(c)).alias(f"rejected_{c}") for c in ("received_at", "body")]
    return computed_once(typed, has_device=good).select(
        *keep, *[F.col(f"texts.{c}").alias(c) for c in ("mid", "uid", "appid", "area", "os", "ch")],
        F.lit(STARTUP).alias("type"), F.col("texts.vs").alias("vs"), "logdate", "loghour", "ts", "has_device", *rejected)


def with_device(logs: DataFrame) -> DataFrame:
    """The startups among ``startup_logs``."""
    return logs.where("has_device").drop("has_device", "rejected_received_at", "rejected_body")


def without_device(logs: DataFrame) -> DataFrame:
    """The quarantine rows among ``startup_logs``."""
    return logs.where("not has_device").select(
        "request_id", F.col("rejected_received_at").alias("received_at"), F.col("rejected_body").alias("body"),
        F.lit("no_mid").alias("reject_reason"))


def startups(posts: DataFrame, tz: str = LOCAL_TZ, keep=("request_id", "delivered_at")) -> DataFrame:
    """One row per delivered startup (replays included).

    A startup is a JSON-object log whose type is exactly 'startup' and whose
    ``mid`` is a non-empty JSON string. Text fields keep their JSON text;
    any client ``ts`` is ignored in favour of the receive time.
    """
    return with_device(startup_logs(posts, tz, keep))


def startups_without_device(posts: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Startup-topic logs that lack a usable ``mid``: the parse job's quarantine."""
    return without_device(startup_logs(posts, tz))


def events(posts: DataFrame, tz: str = LOCAL_TZ, keep=("request_id",)) -> DataFrame:
    """One row per delivered event-topic log: a JSON object with a string type other than 'startup'."""
    return _typed(posts, tz).where(F.col("log_type") != STARTUP).select(
        *keep,
        F.col("log_type").alias("type"),
        *[F.col(f"texts.{c}").alias(c) for c in ("mid", "uid", "os", "appid", "area", "evid")],
        *[json_int("v", c).alias(c) for c in ("pgid", "npgid", "itemid")],
        "logdate", "loghour", "ts",
    )


def logs_of_devices(posts: DataFrame, tz: str = LOCAL_TZ, need_device: bool = True) -> DataFrame:
    """Startups and events in one parse: request_id, startup (boolean), mid, uid, evid, npgid, logdate, ts, replays included.

    Startups without a device are left out, and with ``need_device`` events without one too.
    """
    typed = _typed(posts, tz).withColumn("startup", F.col("log_type") == STARTUP)
    good_mid = F.coalesce((json_type("v", "mid") == "STRING") & (F.col("texts.mid") != ""), F.lit(False))
    rows = typed.where(~F.col("startup") | good_mid).select(
        "request_id", "startup", "texts.mid", "texts.uid", "texts.evid", json_int("v", "npgid").alias("npgid"), "logdate", "ts")
    return rows.where("mid <> ''") if need_device else rows
