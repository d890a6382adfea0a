"""The items with most user actions in the last hour, kept current from the stream of requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from shoppulse.operators.startups import events
from shoppulse.settings import LOCAL_TZ
from shoppulse.sources import sinks
from shoppulse.streaming.runner import start

BEST = 10
SLOT_S, SLOTS = 300, 12
DAY_SLOTS = 86_400 // SLOT_S
ITEMS = "request_id BIGINT, itemid INT, slot BIGINT, day BIGINT, batch BIGINT"
RANKINGS = "slot BIGINT, rank INT, itemid INT, events BIGINT, batch BIGINT"


def rank_items(items: DataFrame, best: int) -> DataFrame:
    """slot, rank, itemid, events: the ``best`` items of each hour that begins with a slot.

    Events are counted by slot first; an hour adds up twelve small counts.
    """
    counts = items.dropDuplicates(["request_id"]).groupBy("slot", "itemid").agg(F.count(F.lit(1)).alias("n"))
    hours = counts.withColumn("slot", F.explode(F.sequence(F.col("slot") - (SLOTS - 1), F.col("slot")))).groupBy("slot", "itemid").agg(
        F.sum("n").alias("events"))
    order = Window.partitionBy("slot").orderBy(F.desc("events"), "itemid")
    return hours.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def run_hot_items(stream: DataFrame, out: str, checkpoint: str, best: int = BEST, once: bool = False, tz: str = LOCAL_TZ) -> StreamingQuery:
    """Store the items of each batch and write anew the rankings of all hours they lie in.

    Late events correct the hours in which they were received. A replay is
    known by its request. Both tables are parted by batch, so a batch repeated
    after a restart replaces its own rows.
    """
    spark = stream.sparkSession
    slot = F.floor(F.unix_seconds("received_at") / SLOT_S)
    items = events(stream, tz, keep=("request_id", "received_at")).where("itemid is not null").select(
        "request_id", "itemid", slot.alias("slot"), F.floor(slot / DAY_SLOTS).alias("day"))

    def each(df: DataFrame, batch_id: int) -> None:
        batch = F.lit(batch_id).cast("long").alias("batch")
        sinks.overwrite_partitions(df.select("*", batch), f"{out}/items", ["batch", "day"])
        stored = sinks.read_partitioned(spark, f"{out}/items", ITEMS)
        new = stored.where(F.col("batch") == batch_id)
        days = sinks.touched_values(new, "day")
        near = stored.where(F.col("day").isin([d + i for d in days for i in (-1, 0, 1)]))
        touched = new.select(F.explode(F.sequence(F.col("slot") - (SLOTS - 1), F.col("slot"))).alias("slot")).distinct()
        ranked = rank_items(near, best).join(touched, "slot", "left_semi").select("slot", "rank", "itemid", "events", batch)
        sinks.overwrite_partitions(ranked, f"{out}/rankings", ["batch"])

    return start(items.writeStream.foreachBatch(each), checkpoint, once)


def read_rankings(spark: SparkSession, out: str) -> DataFrame:
    """window_start, rank, itemid, events as they stand now: each hour's rows of the last batch that touched it."""
    rows = sinks.read_partitioned(spark, f"{out}/rankings", RANKINGS)
    last = F.max("batch").over(Window.partitionBy("slot"))
    return rows.withColumn("last", last).where("batch = last").select(
        F.timestamp_seconds(F.col("slot") * SLOT_S).alias("window_start"), "rank", "itemid", "events")
