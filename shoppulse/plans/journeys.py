"""Jobs over what devices and members do one after the other."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import journeys
from shoppulse.operators.orders import latest_orders
from shoppulse.operators.startups import startups
from shoppulse.plans.inputs import posts, table
from shoppulse.settings import LOCAL_TZ


def attribute_orders(spark: SparkSession, base: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Each order with its buyer's last app launch before it, to report revenue by install channel."""
    opened = startups(posts(spark, base), tz, keep=("request_id", "received_at"))
    return journeys.attribute_orders(latest_orders(table(spark, base, "order_changes"), tz), opened)


def app_visits(spark: SparkSession, base: str, tz: str = LOCAL_TZ) -> DataFrame:
    """One row per launch: how many events followed, for how long, and the page on which the visit ended."""
    return journeys.app_visits(posts(spark, base), tz)


def conversion_funnel_daily(spark: SparkSession, base: str, tz: str = LOCAL_TZ) -> DataFrame:
    """Per day: members who launch the app, who add to the cart, and who order."""
    return journeys.conversion_funnel_daily(posts(spark, base), table(spark, base, "order_changes"), tz)
