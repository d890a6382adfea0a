"""Jobs that look at members and products over all their activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shoppulse.operators import insights, people
from shoppulse.plans.inputs import posts, table
from shoppulse.settings import LOCAL_TZ

# A device or phone with more accounts than this is shared, as in a shop or a family of resellers.
SHARED_ABOVE = 10


def member_profile(spark: SparkSession, base: str, tz: str = LOCAL_TZ) -> DataFrame:
    """One wide row per member with app activity, purchases and favourite category."""
    return insights.member_profile(posts(spark, base), *(table(spark, base, n) for n in (
        "order_changes", "order_line_changes", "member_changes", "sku_catalog", "category_tree")), tz)


def bought_together(spark: SparkSession, base: str, tz: str = LOCAL_TZ) -> DataFrame:
    """For every product the products bought in the same orders, and how much more often than by chance."""
    return insights.bought_together(table(spark, base, "order_line_changes"), table(spark, base, "order_changes"), tz)


def link_people(spark: SparkSession, base: str, most: int = SHARED_ABOVE, tz: str = LOCAL_TZ) -> DataFrame:
    """The person behind each device, so that activity and coupons count per person."""
    return people.link_people(posts(spark, base), table(spark, base, "order_changes"), most, tz)
