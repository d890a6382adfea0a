"""People behind devices against a plain search, and the sale-detail changes against whole builds of single days."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

import model
from shoppulse.operators.components import components
from shoppulse.plans import insights
from shoppulse.plans.inputs import table
from test_journeys import logs


@pytest.mark.parametrize("most", [2, 10])
def test_link_people(spark, odd_dir, most):
    near = collections.defaultdict(set)
    mids = set()
    for r in logs(model.load(odd_dir, "app_posts")):
        if r["startup"]:
            mids.add(r["mid"])
            if r["uid"]:
                near["device", r["mid"]].add(r["uid"])
    for r in model.load(odd_dir, "order_changes"):
        if r["consignee_tel"]:
            near["phone", r["consignee_tel"]].add(str(r["user_id"]))
    near = {k: v for k, v in near.items() if len(v) <= most}
    back = collections.defaultdict(set)
    for place, accounts in near.items():
        for account in accounts:
            back[account].add(place)
    want = {}
    for mid in sorted(mids):
        places, waiting, accounts = {("device", mid)}, [("device", mid)], set()
        while waiting:
            for account in near.get(waiting.pop(), set()) - accounts:
                accounts.add(account)
                waiting += back[account] - places
                places |= back[account]
        own = [name for kind, name in places if kind == "device"]
        want[mid] = (min(own), len(own), len(accounts))
    got = [tuple(r) for r in insights.link_people(spark, odd_dir, most).collect()]
    assert len(got) == len(want)
    assert {r[0]: r[1:] for r in got} == want


def test_components_of_a_long_chain(spark):
    links = spark.range(200).select((F.col("id") * 37 % 201).alias("a"), ((F.col("id") + 1) * 37 % 201).alias("b"))
    assert {r.group for r in components(links).collect()} == {0}
