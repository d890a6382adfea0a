"""Daily-active jobs against the plain-Python model on the odd tables."""

from __future__ import annotations

import collections
import datetime as dt

import pytest

import model
from shoppulse.plans import activity
from shoppulse.plans.inputs import EXAMPLE_DAY, cut

DAY = EXAMPLE_DAY


@pytest.fixture(scope="module")
def rows(odd_dir):
    return model.load(odd_dir, "app_posts")


@pytest.fixture(scope="module")
def starts(rows):
    return model.startups(rows)


@pytest.fixture(scope="module")
def dau(starts):
    return model.first_launch(starts)


def _dau_cols(r):
    return tuple(r[k] for k in ("mid", "uid", "appid", "area", "os", "ch", "type", "vs", "logdate", "loghour", "ts"))


def test_dau_rebuild(spark, odd_dir, dau):
    got = collections.Counter(_dau_cols(r.asDict()) for r in activity.dau_rebuild(spark, odd_dir).collect())
    assert got == collections.Counter(_dau_cols(r) for r in dau.values())


def test_day_reports(spark, odd_dir, dau, starts):
    day_rows = [r for (d, _), r in dau.items() if d == DAY]
    assert activity.dau_total(spark, odd_dir).collect()[0].ct == len(day_rows)
    hourly = collections.Counter(r["loghour"] for r in day_rows)
    got = {r.loghour: r.ct for r in activity.dau_hourly(spark, odd_dir).collect()}
    assert got == dict(hourly)
    cum = {r.loghour: r.ct for r in activity.cumulative_dau(spark, odd_dir).collect()}
    running = 0
    for h in range(24):
        running += hourly.get(f"{h:02d}", 0)
        assert cum[f"{h:02d}"] == running
    active = collections.defaultdict(set)
    for r in starts:
        if r["logdate"] == DAY:
            active[r["loghour"]].add(r["mid"])
    got = {r.loghour: r.ct for r in activity.active_by_hour(spark, odd_dir).collect()}
    assert got == {h: len(m) for h, m in active.items()}
    launches = {r["request_id"] for r in starts if r["logdate"] == DAY}
    assert activity.launch_count(spark, odd_dir).collect()[0].ct == len(launches)


def test_new_devices_and_users(spark, odd_dir, starts):
    first_dev, first_uid = {}, {}
    for r in starts:
        first_dev[r["mid"]] = min(first_dev.get(r["mid"], r["logdate"]), r["logdate"])
        if r["uid"]:
            first_uid[r["uid"]] = min(first_uid.get(r["uid"], r["logdate"]), r["logdate"])
    assert activity.new_devices(spark, odd_dir).collect()[0].ct == sum(1 for d in first_dev.values() if d == DAY)
    assert activity.new_users(spark, odd_dir).collect()[0].ct == sum(1 for d in first_uid.values() if d == DAY)
    daily = {r.logdate: r.ct for r in activity.new_devices_daily(spark, odd_dir).collect()}
    assert daily == dict(collections.Counter(first_dev.values()))


def test_day_over_day(spark, odd_dir, dau):
    counts = collections.Counter(d for d, _ in dau)
    for r in activity.day_over_day(spark, odd_dir).collect():
        prev = (dt.date.fromisoformat(r.logdate) - dt.timedelta(days=1)).isoformat()
        assert r.dau == counts[r.logdate]
        assert r.previous == counts.get(prev)
        if r.previous:
            assert r.change_pct == pytest.approx(100 * (r.dau - r.previous) / r.previous)
        else:
            assert r.change_pct is None


def test_approx_counts_within_bound(spark, odd_dir, starts):
    exact = collections.defaultdict(set)
    for r in starts:
        exact[(r["logdate"], r["loghour"])].add(r["mid"])
    got = {(r.logdate, r.loghour): r.devices_est for r in activity.approx_active_by_hour(spark, odd_dir).collect()}
    assert set(got) == set(exact)
    for k, v in got.items():
        assert abs(v - len(exact[k])) <= 0.05 * len(exact[k])


def _batches(starts):
    def batch(r):
        return model.ms(r["delivered_at"]) // 5000
    return batch


def _kept(rows, starts):
    per_batch = collections.defaultdict(int)
    for r in rows:
        b = model.ms(r["delivered_at"]) // 5000
        per_batch[b] = max(per_batch[b], model.ms(r["received_at"]))
    prior, running = {}, None
    for b in sorted(per_batch):
        prior[b] = running
        running = per_batch[b] if running is None else max(running, per_batch[b])
    kept, late = [], []
    for r in starts:
        w = prior[model.ms(r["delivered_at"]) // 5000]
        end = dt.datetime.fromisoformat(r["logdate"]).replace(tzinfo=dt.timezone.utc) + dt.timedelta(days=1) - model.OFFSET
        end_ms = model.ms(end)
        (late if w is not None and end_ms <= w - 2 * 3600 * 1000 else kept).append(r)
    return kept, late


def test_incremental_dedup(spark, odd_dir, starts):
    c1, c2 = cut("2026-03-10 00:00"), cut("2026-03-11 00:00")
    seen = {(r["logdate"], r["mid"]) for r in starts if r["delivered_at"] < c1}
    window = [r for r in starts if c1 <= r["delivered_at"] < c2]
    kept = [r for r in window if (r["logdate"], r["mid"]) not in seen]
    got = collections.Counter((r.request_id, round(r.delivered_at.timestamp() * 1000), r.mid, r.logdate, r.ts)
                              for r in activity.drop_seen(spark, odd_dir).collect())
    assert got == collections.Counter((r["request_id"], model.ms(r["delivered_at"]), r["mid"], r["logdate"], r["ts"])
                                      for r in kept)
    inc = collections.Counter(_dau_cols(r.asDict()) for r in activity.dau_increment(spark, odd_dir).collect())
    assert inc == collections.Counter(_dau_cols(r) for r in model.first_launch(kept).values())
    c = cut("2026-03-10 12:00")
    seen_day = {r["mid"] for r in starts if r["logdate"] == DAY and r["delivered_at"] < c}
    assert {r.mid for r in activity.seen_devices(spark, odd_dir).collect()} == seen_day


def test_upsert_equals_rebuild_and_repeats(spark, odd_dir, dau, tmp_path):
    out = str(tmp_path / "dau")
    first = collections.Counter(_dau_cols(r.asDict()) for r in activity.upsert_dau(spark, odd_dir, out=out).collect())
    assert first == collections.Counter(_dau_cols(r) for r in dau.values())
    again = collections.Counter(_dau_cols(r.asDict()) for r in activity.upsert_dau(spark, odd_dir, out=out).collect())
    assert again == first
