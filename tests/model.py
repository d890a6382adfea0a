"""A plain-Python model of the log semantics, row by row, for checking the Spark jobs.

It reads the Parquet tables with pyarrow and applies the rules directly:
form fields, strict percent-decoding, JSON parsing, routing and the
daily-active first launch. Slow, obvious, and independent of Spark.
"""

from __future__ import annotations

import datetime as dt
import json
import re
from urllib.parse import unquote_to_bytes

import pyarrow.parquet as pq

OFFSET = dt.timedelta(hours=8)
_BAD_ESCAPE = re.compile(r"%(?![0-9A-Fa-f]{2})")


def load(base: str, name: str) -> list[dict]:
    return pq.read_table(f"{base}/{name}.parquet").to_pylist()


def log_field(body: str):
    for part in body.split("&"):
        name, eq, value = part.partition("=")
        if name == "logString":
            return value if eq else ""
    return None


def decode(raw):
    """(text, reason) for a raw field value."""
    if raw is None:
        return None, "no_log_field"
    if _BAD_ESCAPE.search(raw):
        return None, "bad_encoding"
    try:
        return unquote_to_bytes(raw.replace("+", " ")).decode("utf-8"), None
    except UnicodeDecodeError:
        return None, "bad_encoding"


def ms(ts: dt.datetime) -> int:
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return (ts - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)) // dt.timedelta(milliseconds=1)


def local(ts_ms: int) -> dt.datetime:
    return dt.datetime(1970, 1, 1) + dt.timedelta(milliseconds=ts_ms) + OFFSET


def classify(row: dict) -> dict:
    """Decode, parse and route one delivered row."""
    ts = ms(row["received_at"])
    out = {"request_id": row["request_id"], "ts": ts, "logdate": local(ts).strftime("%Y-%m-%d"),
           "loghour": local(ts).strftime("%H"), "obj": None, "topic": None, "reason": None}
    text, reason = decode(log_field(row["body"]))
    out["text"] = text
    if reason:
        out["reason"] = reason
        return out
    try:
        obj = json.loads(text)
    except ValueError:
        out["reason"] = "bad_json"
        return out
    if not isinstance(obj, dict):
        out["reason"] = "not_object"
        return out
    out["obj"] = obj
    if not isinstance(obj.get("type"), str):
        out["reason"] = "no_type"
        return out
    out["topic"] = "startup" if obj["type"] == "startup" else "event"
    return out


def stamped(c: dict) -> dict:
    obj = dict(c["obj"])
    obj["ts"] = c["ts"]
    return obj


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, float)):
        return json.dumps(v)
    return json.dumps(v, separators=(",", ":"))


def startups(rows: list[dict]) -> list[dict]:
    """One record per delivered startup row (replays included)."""
    out = []
    for r in rows:
        c = classify(r)
        o = c["obj"]
        if c["topic"] != "startup" or not isinstance(o.get("mid"), str) or o["mid"] == "":
            continue
        rec = {k: as_text(o.get(k)) for k in ("mid", "uid", "appid", "area", "os", "ch", "vs")}
        rec.update(type="startup", logdate=c["logdate"], loghour=c["loghour"], ts=c["ts"],
                   request_id=r["request_id"], delivered_at=r["delivered_at"])
        out.append(rec)
    return out


def first_launch(recs: list[dict]) -> dict:
    best = {}
    for r in recs:
        k = (r["logdate"], r["mid"])
        if k not in best or (r["ts"], r["request_id"]) < (best[k]["ts"], best[k]["request_id"]):
            best[k] = r
    return best
