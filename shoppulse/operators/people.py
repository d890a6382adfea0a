"""Devices that belong to the same person, by the accounts and delivery phones they share."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.operators.components import components
from shoppulse.operators.startups import startups
from shoppulse.sources.sinks import cut_lineage


def link_people(posts: DataFrame, order_changes: DataFrame, most: int, tz: str) -> DataFrame:
    """mid, person_id (the person's smallest mid), and how many devices and accounts the person has.

    A device or phone with more than ``most`` accounts is shared by several
    people and links nothing. What is left joins at most ``most`` accounts
    each, so only accounts are linked with one another, never all devices of
    a busy account.
    """
    seen = cut_lineage(startups(posts, tz, keep=()).select("mid", "uid").distinct())
    links = seen.select(F.lit("device").alias("kind"), F.col("mid").alias("place"), F.col("uid").alias("account")).union(
        order_changes.select(F.lit("phone"), "consignee_tel", F.col("user_id").cast("string"))).where(
        "place <> '' and account <> ''").distinct()
    own = links.groupBy("kind", "place").agg(F.count(F.lit(1)).alias("n"), F.min("account").alias("first")).where(F.col("n") <= most)
    kept = cut_lineage(links.join(own, ["kind", "place"]).select("kind", "place", "account", "first"))

    groups = components(kept.where("account != first").select(F.col("account").alias("a"), F.col("first").alias("b")))
    accounts = kept.select("account").distinct().join(groups.withColumnRenamed("node", "account"), "account", "left").select(
        "account", F.coalesce("group", "account").alias("person"))
    devices = kept.where("kind = 'device' and account = first").select(F.col("place").alias("mid"), "account").join(
        accounts, "account").select("mid", "person")
    people = devices.groupBy("person").agg(F.min("mid").alias("person_id"), F.count(F.lit(1)).alias("devices")).join(
        accounts.groupBy("person").agg(F.count(F.lit(1)).alias("accounts")), "person")
    return seen.select("mid").distinct().join(devices.join(people, "person"), "mid", "left").select(
        "mid", F.coalesce("person_id", "mid").alias("person_id"), F.coalesce("devices", F.lit(1)).alias("devices"),
        F.coalesce("accounts", F.lit(0)).alias("accounts"))
