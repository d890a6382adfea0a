"""Collector work on captured log requests.

A request body is form-encoded; its ``logString`` field holds one JSON app
log. The collector stamps each log with the receive time, archives it, sends
startups and events to their topics and quarantines what it cannot route.
Replays (the same request delivered again) are one request.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.functions.columns import computed_once
from shoppulse.functions.forms import decode_problem, form_field
from shoppulse.functions.logjson import json_text, log_problem, parse_ended, stamped_json, whole_log
from shoppulse.functions.timecols import epoch_millis, local_date, local_hour
from shoppulse.settings import LOCAL_TZ

STARTUP = "startup"
EVENT = "event"
REJECT_REASONS = ("no_log_field", "bad_encoding", "bad_json", "not_object", "no_type")


def decode_requests(posts: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Add the request's time columns and its decoded log.

    Adds ``ts`` (receive time, epoch ms), ``logdate``, ``loghour``, ``raw``
    (the field as sent), ``decode_reason`` and ``log`` (decoded text or null).
    Narrow: no shuffle.
    """
    timed = (
        posts.withColumn("ts", epoch_millis("received_at"))
        .withColumn("logdate", local_date("received_at", tz))
        .withColumn("loghour", local_hour("received_at", tz))
    )
    with_raw = computed_once(timed, raw=form_field("body"))
    decoded = computed_once(with_raw, decoded=F.try_url_decode("raw"))
    checked = computed_once(decoded, decode_reason=decode_problem("raw", "decoded"))
    return checked.withColumn("log", F.when(F.col("decode_reason").isNull(), F.col("decoded"))).drop("decoded")


def parse_requests(posts: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """The decoded requests with ``v``, the log as VARIANT. Of a repeated field the last value counts."""
    posts.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    parsed = computed_once(decode_requests(posts, tz), ended=parse_ended("log"))
    return computed_once(parsed, v=whole_log("log", "ended")).drop("ended")


def classify_logs(posts: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Decode, parse and route every delivered row (replays included).

    Adds ``v`` (the log as VARIANT), ``reject_reason`` (first failing check),
    ``topic`` ('startup' for type exactly 'startup', else 'event'; null for
    rejects) and ``archived`` (the log is a JSON object, typed or not).
    """
    decoded = parse_requests(posts, tz)
    reason = F.coalesce(F.col("decode_reason"), log_problem("log", "v"))
    classified = computed_once(decoded, reject_reason=reason)
    return classified.withColumn(
        "topic",
        F.when(F.col("reject_reason").isNull(),
               F.when(json_text("v", "type") == STARTUP, F.lit(STARTUP)).otherwise(F.lit(EVENT))),
    ).withColumn("archived", F.col("reject_reason").isNull() | (F.col("reject_reason") == "no_type"))


def one_per_request(df: DataFrame) -> DataFrame:
    """Keep one row per request_id. Copies carry the same log, so any one will do.

    Callers project and filter first so that the shuffle moves only what is
    kept. Copies are few, so rows are not sorted for them before they move:
    a task's whole input of texts would not fit its memory.
    """
    return df.repartition("request_id").dropDuplicates(["request_id"])


def decode_request_bodies(posts: DataFrame) -> DataFrame:
    """request_id, value: the decoded ``logString`` field, null when missing or badly encoded."""
    decoded = decode_requests(posts.select("request_id", "received_at", "body"))
    return one_per_request(decoded.select("request_id", F.col("log").alias("value")))


def stamp_logs(classified: DataFrame) -> DataFrame:
    """request_id, value: each JSON-object log with ``ts`` set to the receive time."""
    return one_per_request(
        classified.where("archived").select("request_id", stamped_json("v", "ts").alias("value"))
    )


def route_logs(classified: DataFrame) -> DataFrame:
    """request_id, topic, value for every routable log."""
    return one_per_request(
        classified.where(F.col("reject_reason").isNull()).select(
            "request_id", "topic", stamped_json("v", "ts").alias("value")
        )
    )


def quarantine_bad_logs(classified: DataFrame) -> DataFrame:
    """request_id, received_at, body, reject_reason for requests that cannot be routed."""
    return one_per_request(
        classified.where(F.col("reject_reason").isNotNull()).select(
            "request_id", "received_at", "body", "reject_reason"
        )
    )


def archive_rows(classified: DataFrame) -> DataFrame:
    """logdate, request_id, line: the stamped JSON of every object log, before routing."""
    return one_per_request(
        classified.where("archived").select("logdate", "request_id", stamped_json("v", "ts").alias("line"))
    )


def collect_rows(classified: DataFrame) -> DataFrame:
    """The collector's record of each request: where it went and why not.

    request_id, logdate, topic, value, reject_reason, archived, plus
    received_at and, of rejects only, body for the quarantine output.
    """
    return one_per_request(
        classified.select(
            "request_id", "logdate", "topic",
            F.when(F.col("archived"), stamped_json("v", "ts")).alias("value"),
            "reject_reason", "archived", "received_at",
            F.when(F.col("reject_reason").isNotNull(), F.col("body")).alias("body"),
        )
    )
