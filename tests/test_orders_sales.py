"""Order, member and sale-detail jobs against a plain-Python model on the odd tables."""

from __future__ import annotations

import collections
import datetime as dt
import json
from decimal import Decimal

import pytest

import model
from shoppulse.plans import orders, reports
from shoppulse.plans.inputs import EXAMPLE_DAY

DAY = EXAMPLE_DAY


def _local(ts):
    return ts.astimezone(dt.timezone.utc).replace(tzinfo=None) + model.OFFSET


def _latest(rows, key):
    best = {}
    for r in rows:
        k = r[key]
        if k not in best or (r["operate_time"], r["captured_at"]) > (best[k]["operate_time"], best[k]["captured_at"]):
            best[k] = r
    return best


@pytest.fixture(scope="module")
def tables(odd_dir):
    t = {n: model.load(odd_dir, n) for n in ("order_changes", "order_line_changes", "member_changes",
                                              "sku_catalog", "category_tree", "provinces")}
    t["orders"] = _latest(t["order_changes"], "order_id")
    t["members"] = _latest(t["member_changes"], "user_id")
    t["lines"] = {r["detail_id"]: r for r in t["order_line_changes"]}
    return t


def _age(b, d):
    if b is None:
        return None
    bmd = (b.month, b.day)
    leap = d.year % 4 == 0 and (d.year % 100 != 0 or d.year % 400 == 0)
    if bmd == (2, 29) and not leap:
        bmd = (2, 28)
    return d.year - b.year - (1 if (d.month, d.day) < bmd else 0)


@pytest.fixture(scope="module")
def detail(tables):
    skus = {r["sku_id"]: r for r in tables["sku_catalog"]}
    cats = {r["category3_id"]: r for r in tables["category_tree"]}
    acc = {}
    for line in tables["lines"].values():
        o = tables["orders"].get(line["order_id"])
        if o is None or o["user_id"] not in tables["members"] or line["sku_id"] not in skus:
            continue
        sku = skus[line["sku_id"]]
        if sku["category3_id"] not in cats:
            continue
        day = _local(o["create_time"]).date()
        k = (day.isoformat(), str(o["user_id"]), str(line["sku_id"]))
        a = acc.setdefault(k, {"n": 0, "orders": set(), "amt": Decimal(0), "o": o, "sku": sku, "day": day})
        a["n"] += line["sku_num"]
        a["orders"].add(line["order_id"])
        a["amt"] += line["order_price"] * line["sku_num"]
    out = {}
    for (d, u, s), a in acc.items():
        m = tables["members"][a["o"]["user_id"]]
        c = cats[a["sku"]["category3_id"]]
        out[(d, u, s)] = dict(
            user_id=u, sku_id=s, user_gender=m["gender"], user_age=_age(m["birthday"], a["day"]),
            user_level=m["user_level"], order_price=a["sku"]["price"], sku_name=a["sku"]["sku_name"],
            sku_tm_id=str(a["sku"]["tm_id"]), sku_category1_id=str(c["category1_id"]),
            sku_category2_id=str(c["category2_id"]), sku_category3_id=str(c["category3_id"]),
            sku_category1_name=c["category1_name"], sku_category2_name=c["category2_name"],
            sku_category3_name=c["category3_name"], spu_id=str(a["sku"]["spu_id"]), sku_num=a["n"],
            order_count=len(a["orders"]), order_amount=a["amt"], dt=d)
    return out


def test_order_table_and_amounts(spark, odd_dir, tables):
    got = {r.order_id: r for r in orders.ingest_orders(spark, odd_dir).collect()}
    assert set(got) == set(tables["orders"])
    for k, o in tables["orders"].items():
        g = got[k]
        assert (g.user_id, g.order_status, g.total_amount, g.province_id) == (
            o["user_id"], o["order_status"], o["total_amount"], o["province_id"])
        assert g.create_date == _local(o["create_time"]).strftime("%Y-%m-%d")
        assert g.create_hour == _local(o["create_time"]).strftime("%H")
    day = [o for o in tables["orders"].values() if _local(o["create_time"]).strftime("%Y-%m-%d") == DAY]
    amounts = [o["total_amount"] for o in day if o["total_amount"] is not None]
    assert orders.order_amount_total(spark, odd_dir).collect()[0].order_amount == (sum(amounts) if amounts else None)
    hourly = collections.defaultdict(list)
    for o in day:
        hourly[_local(o["create_time"]).strftime("%H")].append(o["total_amount"])
    got = {r.create_hour: r.order_amount for r in orders.order_amount_hourly(spark, odd_dir).collect()}
    want = {h: (sum(v for v in vs if v is not None) if any(v is not None for v in vs) else None)
            for h, vs in hourly.items()}
    assert got == want


def test_members_and_lines(spark, odd_dir, tables):
    got = {r.user_id: r for r in orders.sync_members(spark, odd_dir).collect()}
    assert set(got) == set(tables["members"])
    for k, m in tables["members"].items():
        assert (got[k].gender, got[k].birthday, got[k].user_level, got[k].nick_name) == (
            m["gender"], m["birthday"], m["user_level"], m["nick_name"])
    known = {r["order_id"] for r in tables["order_changes"]}
    kept = {r.detail_id for r in orders.ingest_order_lines(spark, odd_dir).collect()}
    orphans = {r.detail_id for r in orders.orphan_order_lines(spark, odd_dir).collect()}
    assert kept == {d for d, r in tables["lines"].items() if r["order_id"] in known}
    assert orphans == set(tables["lines"]) - kept


def _matches(detail, day, keyword):
    terms = [t.lower() for t in (keyword or "").split()]
    return [r for (d, _, _), r in detail.items() if d == day and all(t in r["sku_name"].lower() for t in terms)]


def test_dashboard_day_matches_parts(spark, odd_dir):
    tiles = {r.id: r.value for r in reports.realtime_total(spark, odd_dir).collect()}
    board = {r.date: r for r in reports.daily_dashboard(spark, odd_dir).collect()}[DAY]
    assert tiles["dau"] == board.dau and tiles["new_mid"] == board.new_mid
    assert tiles["order_amount"] == float(board.order_amount)
