"""Member profiles, products bought together, rolling active devices, hot items and the whole rebuild, against plain Python."""

from __future__ import annotations

import collections
import datetime as dt
import itertools

import pytest
from pyspark.sql import functions as F

import model
from shoppulse.plans import insights, warehouse
from test_journeys import logs


@pytest.fixture(scope="module")
def posts(odd_dir):
    return model.load(odd_dir, "app_posts")


@pytest.fixture(scope="module")
def orders(odd_dir):
    latest = {}
    for r in sorted(model.load(odd_dir, "order_changes"), key=lambda r: (r["operate_time"], r["captured_at"])):
        latest[r["order_id"]] = r
    return latest


@pytest.fixture(scope="module")
def lines(odd_dir, orders):
    return {r["detail_id"]: r for r in model.load(odd_dir, "order_line_changes") if r["order_id"] in orders}.values()


def day(at) -> str:
    return model.local(model.ms(at)).strftime("%Y-%m-%d")


def test_member_profile(spark, odd_dir, posts, orders, lines):
    own, bought, units = (collections.defaultdict(list) for _ in range(3))
    for r in logs(posts):
        own[r["uid"]].append(r)
    for r in orders.values():
        bought[r["user_id"]].append(r)
    leaf = {r["category3_id"]: r["category1_id"] for r in model.load(odd_dir, "category_tree")}
    top = {r["sku_id"]: leaf.get(r["category3_id"]) for r in model.load(odd_dir, "sku_catalog")}
    for r in lines:
        if top.get(r["sku_id"]) is not None:
            units[orders[r["order_id"]]["user_id"]].append((top[r["sku_id"]], r["sku_num"]))
    want = []
    for user in {r["user_id"] for r in model.load(odd_dir, "member_changes")}:
        starts = [r for r in own[str(user)] if r["startup"]]
        amounts = [r["total_amount"] for r in bought[user] if r["total_amount"] is not None]
        sums = collections.Counter()
        for category, n in units[user]:
            sums[category] += n
        want.append((user, len(starts), len({r["mid"] for r in starts}), len({r["logdate"] for r in starts}),
                     max((r["logdate"] for r in starts), default=None),
                     sum(not r["startup"] and r["evid"] == "addCart" for r in own[str(user)]),
                     len(bought[user]), sum(amounts) if amounts else None, max((day(r["create_time"]) for r in bought[user]), default=None),
                     min((-n, c) for c, n in sums.items())[1] if sums else None))
    assert sorted(map(tuple, insights.member_profile(spark, odd_dir).collect())) == sorted(want)


def test_bought_together(spark, odd_dir, lines):
    held = collections.defaultdict(set)
    for r in lines:
        held[r["order_id"]].add(r["sku_id"])
    single = collections.Counter(s for skus in held.values() for s in skus)
    pairs = collections.Counter(p for skus in held.values() for p in itertools.permutations(skus, 2))
    got = {(r.sku_id, r.other_sku_id): (r.orders, r.share, r.lift) for r in insights.bought_together(spark, odd_dir).collect()}
    assert got.keys() == pairs.keys()
    for (a, b), n in pairs.items():
        assert got[a, b] == pytest.approx((n, n / single[a], n / single[a] * len(held) / single[b]))


def plain_rankings(posts, best) -> list[tuple]:
    slots = collections.defaultdict(collections.Counter)
    seen = set()
    for r in posts:
        c = model.classify(r)
        item = c["obj"].get("itemid") if c["topic"] == "event" else None
        if isinstance(item, int) and not isinstance(item, bool) and r["request_id"] not in seen:
            seen.add(r["request_id"])
            for back in range(12):
                slots[c["ts"] // 300_000 - back][item] += 1
    return sorted((slot * 300, rank, item, n) for slot, items in slots.items()
                  for rank, (item, n) in enumerate(sorted(items.items(), key=lambda x: (-x[1], x[0]))[:best], 1))


def test_requests_are_laid_out_by_day_once(spark, odd_dir):
    """The archive and both topics are written as their rows lie, so each day's rows must lie together."""
    built = warehouse.tables(spark, odd_dir)
    for name in warehouse.BY_DAY:
        places = built[name][0].select("logdate", F.spark_partition_id()).distinct().collect()
        assert len(places) == len({r.logdate for r in places}) > 20
