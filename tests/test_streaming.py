"""Structured Streaming jobs over hand-built requests fed one file per micro-batch.

The requests below are made up for the tests: four batches of launches by
devices a-e around local midnight (UTC+8), including an earlier launch that
arrives late, a device launching on both sides of midnight, and a replay.
"""

from __future__ import annotations

import datetime as dt
import json
import os
from urllib.parse import quote

import pytest

from shoppulse.operators import dedup
from shoppulse.operators.startups import startups
from shoppulse.schemas import APP_POSTS
from shoppulse.streaming import dau, orders

LOCAL = dt.timezone(dt.timedelta(hours=8))
BATCHES = [
    [("a", "28 09:30:00"), ("a", "28 08:15:00"), ("b", "28 10:00:00")],
    [("a", "28 20:00:00"), ("b", "28 09:59:59"), ("c", "28 20:30:00")],
    [("c", "28 23:59:58"), ("d", "28 23:59:59"), ("d", "29 00:00:01")],
    [("a", "29 07:00:00"), ("e", "29 07:10:00")],
]


def _at(day_time: str) -> dt.datetime:
    day, clock = day_time.split()
    return dt.datetime.fromisoformat(f"2020-03-{day}T{clock}").replace(tzinfo=LOCAL)


def _body(mid: str) -> str:
    log = {"type": "startup", "mid": mid, "uid": "u" + mid, "os": "ios", "appid": "shop", "area": "x",
           "ch": "appstore", "vs": "1.0"}
    return "logString=" + quote(json.dumps(log), safe="")


def write_batches(spark, folder, batches=BATCHES, replay_last=False):
    """One Parquet file per micro-batch; delivery times fall in consecutive 5-second windows."""
    start = dt.datetime(2020, 3, 29, 12, 0, tzinfo=dt.timezone.utc)
    rid = 0
    paths = []
    for i, launches in enumerate(batches):
        rows = []
        for mid, when in launches:
            rid += 1
            rows.append((rid, "col-a", _at(when), start + dt.timedelta(seconds=5 * i + 1), _body(mid)))
        if replay_last and i == len(batches) - 1:
            rows.append(rows[0][:3] + (start + dt.timedelta(seconds=5 * i + 2),) + rows[0][4:])
        path = os.path.join(folder, f"part-{i:03d}")
        spark.createDataFrame(rows, APP_POSTS).coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _stage(spark, src, dst, upto):
    """Move batch folders [0, upto) into the streamed folder as single files."""
    os.makedirs(dst, exist_ok=True)
    for i in range(upto):
        target = os.path.join(dst, f"batch-{i:03d}.parquet")
        if not os.path.exists(target):
            part = [f for f in os.listdir(os.path.join(src, f"part-{i:03d}")) if f.endswith(".parquet")][0]
            os.link(os.path.join(src, f"part-{i:03d}", part), target)


def _stream(spark, folder):
    return spark.readStream.schema(APP_POSTS).option("maxFilesPerTrigger", 1).parquet(folder)


def _hours(rows):
    return {(r.logdate, r.mid): r.loghour for r in rows}


EARLIEST = {("2020-03-28", "a"): "08", ("2020-03-28", "b"): "09", ("2020-03-28", "c"): "20",
            ("2020-03-28", "d"): "23", ("2020-03-29", "a"): "07", ("2020-03-29", "d"): "00",
            ("2020-03-29", "e"): "07"}


def test_batch_restatements_of_the_example(spark, tmp_path):
    write_batches(spark, str(tmp_path / "src"))
    posts = spark.read.schema(APP_POSTS).parquet(str(tmp_path / "src" / "part-*"))
    s = startups(posts)
    assert _hours(dedup.stream_dau(s, posts).collect()) == EARLIEST
    first = _hours(dedup.first_arrival(s).collect())
    assert first == {**EARLIEST, ("2020-03-28", "b"): "10"}


def test_closings_read_the_requests_once(spark, tmp_path):
    """29 March is closed by the first delivery window with a request received two hours after it; nothing closes the 31st."""
    at = lambda when: dt.datetime.fromisoformat(f"2020-{when}").replace(tzinfo=LOCAL)
    times = [("03-29 10:00", "03-29 10:01"), ("03-30 01:59", "03-30 02:10"), ("03-30 02:00", "03-30 02:20"), ("03-30 05:00", "03-30 02:15"),
             ("03-31 09:00", "03-31 09:01"), ("03-31 09:00", "03-31 09:01")]
    rows = [(i, "col-a", at(received), at(delivered), "") for i, (received, delivered) in enumerate(times)]
    spark.createDataFrame([*rows, (9, "col-a", None, at("04-01 09:00"), "")], APP_POSTS).write.parquet(str(tmp_path / "posts"))
    found = dedup.closings(spark.read.schema(APP_POSTS).parquet(str(tmp_path / "posts")))
    window = lambda when: int(at(when).timestamp()) // 5
    days = {None if r.day is None else str(dt.date(1970, 1, 1) + dt.timedelta(r.day)): r.closed_by for r in found.collect()}
    assert days == {None: window("04-01 09:00"), "2020-03-28": window("03-29 10:01"), "2020-03-29": window("03-30 02:15"),
                    "2020-03-30": window("03-31 09:01"), "2020-03-31": None}
    assert found._jdf.queryExecution().sparkPlan().toString().count("FileScan") == 1
