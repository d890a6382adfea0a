"""What hangs together by links."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.settings import job_dir


def components(links: DataFrame) -> DataFrame:
    """node and group, the smallest node reachable, for every value in the columns a and b of ``links``.

    Each round a node takes the smallest group that it or a neighbour knows,
    and then that group's own, until nothing changes. Rounds are written
    tables: Spark knows their true size, where checkpoints would keep an
    estimate that multiplies with every join.
    """
    spark = links.sparkSession
    folder = job_dir(spark, "components")

    def stored(rows: DataFrame, name: str) -> DataFrame:
        rows.write.parquet(f"{folder}/{name}")
        return spark.read.schema(rows.schema).parquet(f"{folder}/{name}")

    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    groups = stored(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("group")), "0")
    for turn in itertools.count(1):
        near = edges.join(groups, edges["b"] == groups["node"]).groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
        lead = groups.select(F.col("node").alias("next"), F.col("group").alias("its"))
        better = groups.join(near, "node").select("node", F.col("group").alias("was"), F.least("group", "near").alias("next"))
        new = stored(better.join(lead, "next").select("node", "was", F.least("next", "its").alias("group")), str(turn))
        if new.where("was != group").isEmpty():
            return groups
        groups = new.select("node", "group")
