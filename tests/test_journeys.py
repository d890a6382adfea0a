"""Visits, credited orders and the purchase funnel against the plain-Python model on the odd tables."""

from __future__ import annotations

import collections
import datetime as dt
import json
from urllib.parse import quote

import pytest

import model
from shoppulse.operators import journeys as operators
from shoppulse.plans import journeys
from shoppulse.schemas import APP_POSTS
from shoppulse.settings import LOCAL_TZ

PAUSE_MS = 30 * 60 * 1000


@pytest.fixture(scope="module")
def posts(odd_dir):
    return model.load(odd_dir, "app_posts")


@pytest.fixture(scope="module")
def orders(odd_dir):
    latest = {}
    for r in model.load(odd_dir, "order_changes"):
        seen = latest.get(r["order_id"])
        if seen is None or (r["operate_time"], r["captured_at"]) > (seen["operate_time"], seen["captured_at"]):
            latest[r["order_id"]] = r
    return latest


def logs(posts) -> list[dict]:
    """One row per startup or event request."""
    found = {}
    for r in posts:
        c = model.classify(r)
        o = c["obj"]
        start = c["topic"] == "startup"
        if c["topic"] and not (start and (not isinstance(o.get("mid"), str) or o["mid"] == "")):
            page = o.get("npgid")
            found[r["request_id"]] = {
                "request_id": r["request_id"], "startup": start, "ts": c["ts"], "logdate": c["logdate"],
                **{k: model.as_text(o.get(k)) for k in ("mid", "uid", "ch", "evid")},
                "npgid": page if isinstance(page, int) and not isinstance(page, bool) else None}
    return list(found.values())


def visits(rows) -> list[tuple]:
    out, devices = {}, collections.defaultdict(list)
    for r in rows:
        if r["mid"]:
            devices[r["mid"]].append(r)
    for own in devices.values():
        now = last = None
        for r in sorted(own, key=lambda r: (r["ts"], r["request_id"])):
            if r["startup"]:
                now = r
                out[r["request_id"]] = [r["mid"], r["logdate"], 0, 0, None]
            elif now and r["ts"] - last > PAUSE_MS:
                now = None
            elif now:
                visit = out[now["request_id"]]
                visit[2:] = visit[2] + 1, r["ts"] - now["ts"], r["npgid"]
            last = r["ts"]
    return sorted((i, *v) for i, v in out.items())


def test_visits(spark, odd_dir, posts):
    want = visits(logs(posts))
    assert sum(v[3] for v in want) > 100
    assert sorted(map(tuple, journeys.app_visits(spark, odd_dir).collect())) == want


def test_visits_across_hours_and_pauses(spark):
    """Made-up logs of two devices, minute by minute: visits over several hours, over midnight, and after pauses."""
    start = dt.datetime(2026, 3, 1, 14, 50, tzinfo=dt.timezone.utc)
    minutes = {"a": [0, -5, -30, -59, -80, -109, -140, 150, -151, -175, -204, -233, -262, -291],
               "b": [-0, -1, 5, -35, -66, -90, 100, 100, -130, -161, 200]}
    rows = []
    for mid, times in minutes.items():
        for m in times:
            log = {"type": "startup" if m >= 0 else "event", "mid": mid, "npgid": abs(m)}
            rows.append((len(rows), "c", start + dt.timedelta(minutes=abs(m)), start + dt.timedelta(days=1),
                         "logString=" + quote(json.dumps(log))))
    got = operators.app_visits(spark.createDataFrame(rows, APP_POSTS), LOCAL_TZ).collect()
    want = visits(logs([dict(zip(APP_POSTS.fieldNames(), r, strict=True)) for r in rows]))
    assert sorted(map(tuple, got)) == want
    assert max(v[4] for v in want) > 100 * 60_000


def test_orders_are_credited_to_the_last_launch_before(spark, odd_dir, posts, orders):
    launches = collections.defaultdict(list)
    for r in logs(posts):
        if r["startup"]:
            launches[r["uid"]].append((r["ts"], r["request_id"], r["mid"], r["ch"]))
    want = []
    for r in orders.values():
        at = r["create_time"].timestamp() * 1000
        last = max((x for x in launches[str(r["user_id"])] if x[0] <= at), default=(None,) * 4)
        want.append((r["order_id"], model.local(model.ms(r["create_time"])).strftime("%Y-%m-%d"), r["total_amount"],
                     last[2], last[3], last[0]))
    got = [tuple(r) for r in journeys.attribute_orders(spark, odd_dir).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert len({r[5] for r in want}) > 10


def test_funnel(spark, odd_dir, posts, orders):
    launched, carted, bought = (collections.defaultdict(set) for _ in range(3))
    for r in logs(posts):
        if r["uid"]:
            if r["startup"]:
                launched[r["logdate"]].add(r["uid"])
            elif r["evid"] == "addCart":
                carted[r["logdate"]].add(r["uid"])
    for r in orders.values():
        bought[model.local(model.ms(r["create_time"])).strftime("%Y-%m-%d")].add(str(r["user_id"]))
    want = sorted((d, len(m), len(m & carted[d]), len(m & carted[d] & bought[d])) for d, m in launched.items())
    assert sorted(map(tuple, journeys.conversion_funnel_daily(spark, odd_dir).collect())) == want


def test_visits_do_not_read_the_requests_again(spark, odd_dir):
    assert not [f for f in journeys.app_visits(spark, odd_dir).inputFiles() if "app_posts" in f]
