"""Streaming startups and the daily-active table, in both dedup styles."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StructField, StructType

from shoppulse.operators import activity as act
from shoppulse.operators import dedup
from shoppulse.operators.startups import startup_logs, startups, with_device, without_device
from shoppulse.schemas import DAU_COLUMNS, DAU_STORED
from shoppulse.settings import LOCAL_TZ
from shoppulse.sources import sinks
from shoppulse.streaming.runner import start


# Which delivery window closed a day (days since 1970), by the micro-batch that found it.
CLOSED = "day INT, closed_by BIGINT, batch BIGINT"
ARRIVALS = StructType([*DAU_STORED.fields, StructField("batch", LongType())])


def startup_stream(stream: DataFrame, tz: str = LOCAL_TZ) -> DataFrame:
    """Typed startup rows of a request stream, one per delivered startup."""
    return startups(stream, tz)


def run_startups(stream: DataFrame, out: str, checkpoint: str, once: bool = False,
                 tz: str = LOCAL_TZ) -> StreamingQuery:
    """Append typed startups to a Parquet table by logdate (exactly-once file sink)."""
    writer = startup_stream(stream, tz).writeStream.format("parquet").option("path", out).partitionBy("logdate")
    return start(writer, checkpoint, once)


def apply_dau_batch(df: DataFrame, batch_id: int, table: str, closed_path: str, late_path: str, quarantine: str | None = None,
                    run: int | None = None, tz: str = LOCAL_TZ, lateness: dt.timedelta = dedup.LATE_AFTER) -> None:
    """One micro-batch of the earliest-launch daily-active job.

    Lateness is judged by the 5-second delivery windows inside the batch, so
    the table does not depend on how the stream was cut. A startup is late
    when its window comes after the one that closed its local day; which
    window that was is kept per day under ``closed_path``. Late startups are
    counted per day and never touch the table. The rest are reduced to one row
    per (logdate, mid) and added to it; its readers take the earliest. No
    per-device state outlives the batch.
    """
    stored = sinks.read_partitioned(df.sparkSession, closed_path, CLOSED).select("day", "closed_by")
    closed = sinks.cut_lineage(dedup.closings(df, lateness, tz))
    known = stored.select("day", F.col("closed_by").alias("earlier"))
    news = closed.where("closed_by is not null").join(known, "day", "left").groupBy("day", "closed_by").agg(
        F.min("earlier").alias("earlier")).where("earlier is null or closed_by < earlier")
    parsed = dedup.add_late(startup_logs(df, tz), stored.unionByName(closed)).persist()
    try:
        if quarantine:
            bad = without_device(parsed).withColumn("batch", F.lit(batch_id).cast("long"))
            sinks.overwrite_partitions(bad, quarantine, ["batch"])
        marked = with_device(parsed)
        counts = marked.where("late").groupBy("logdate").agg(F.count(F.lit(1)).alias("dropped_rows"))
        sinks.overwrite_partitions(counts.withColumn("batch", F.lit(batch_id).cast("long")), late_path, ["batch"])
        kept = act.first_launch(marked.where(~F.col("late")))
        sinks.add_rows(kept.select(*DAU_STORED.fieldNames(), F.lit(run).cast("int").alias("run")), table, "logdate")
    finally:
        parsed.unpersist()
    news = news.select("day", "closed_by").collect()
    if news:
        rows = df.sparkSession.createDataFrame([(*r, batch_id) for r in news], CLOSED)
        sinks.overwrite_partitions(rows.coalesce(1), closed_path, ["batch"])


def run_dau(stream: DataFrame, table: str, checkpoint: str, quarantine: str | None = None, once: bool = False,
            run: int | None = None, tz: str = LOCAL_TZ, lateness: dt.timedelta = dedup.LATE_AFTER) -> StreamingQuery:
    """Keep the daily-active table current with each device's earliest launch per local day.

    Late startups are counted under ``<checkpoint>/late``, and startups
    without a device go to ``quarantine``. ``run`` numbers this start of the
    job; rows keep the number of the run that stored them.
    """
    def each(df: DataFrame, batch_id: int) -> None:
        apply_dau_batch(df, batch_id, table, f"{checkpoint}/closed", f"{checkpoint}/late", quarantine, run, tz, lateness)

    return start(stream.writeStream.foreachBatch(each), f"{checkpoint}/dau", once)


def run_dau_first_arrival(stream: DataFrame, table: str, checkpoint: str, once: bool = False,
                          tz: str = LOCAL_TZ) -> StreamingQuery:
    """Daily-active rows as first arrivals: a device once stored for a day never changes.

    The first 5-second delivery window with a device decides its row. Each
    batch drops what the stored rows of its days (the seen sets) already
    decide and appends the rest with its window, so a window cut in two by the
    stream still has one winner, and a retried batch adds nothing.
    """
    spark = stream.sparkSession

    def append_new(df: DataFrame, batch_id: int) -> None:
        firsts = sinks.cut_lineage(dedup.first_arrival(df))
        days = sinks.touched_values(firsts, "logdate")
        if not days:
            return
        place = F.struct("batch", "ts", "request_id")
        seen = sinks.read_partitioned(spark, table, ARRIVALS).where(F.col("logdate").isin(days)).groupBy(
            "logdate", "mid").agg(F.min(place).alias("seen"))
        new = firsts.join(seen, ["logdate", "mid"], "left").where(F.col("seen").isNull() | (place < F.col("seen")))
        sinks.add_rows(new.select(*ARRIVALS.fieldNames()), table, "logdate")

    return start(startup_stream(stream, tz).writeStream.foreachBatch(append_new), checkpoint, once)


def read_dau(spark: SparkSession, table: str) -> DataFrame:
    """The table that ``run_dau`` keeps."""
    return dedup.merge_first_launch(sinks.read_partitioned(spark, table, DAU_STORED)).select(*DAU_COLUMNS)


def read_first_arrivals(spark: SparkSession, table: str) -> DataFrame:
    """The table that ``run_dau_first_arrival`` keeps."""
    return dedup.merge_first_arrival(sinks.read_partitioned(spark, table, ARRIVALS)).select(*DAU_COLUMNS)


def read_runs(spark: SparkSession, table: str) -> DataFrame:
    """The table that ``run_dau`` keeps, and the run in which each row's startup first came."""
    rows = sinks.read_partitioned(spark, table, StructType([*DAU_STORED.fields, StructField("run", IntegerType())]))
    carried = [c for c in DAU_COLUMNS if c not in ("logdate", "mid", "ts")]
    return rows.groupBy("logdate", "mid").agg(F.min(F.struct("ts", "request_id", "run", *carried)).alias("row")).select(
        "logdate", "mid", "row.*").select(*DAU_COLUMNS, "run")
