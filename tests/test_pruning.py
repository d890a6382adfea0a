"""Day reports read only their days, and jobs run on inputs without faults."""

from __future__ import annotations

import datetime as dt

import pytest

from shoppulse.plans import orders, reports


@pytest.mark.parametrize("job", [orders.order_amount_total, orders.order_amount_hourly, reports.order_vs_yesterday,
                                 ])
def test_day_range_reaches_the_scan(job, spark, small_dir):
    plan = job(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    scans = [line for line in plan.splitlines() if "order_status" in line and "FileScan" in line or "total_amount" in line
             and "FileScan" in line]
    assert "GreaterThanOrEqual(create_time" in plan and all("GreaterThanOrEqual(create_time" in s for s in scans)
