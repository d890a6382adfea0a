"""Exact deduplication by sorting documents on their content.

Documents are dealt out by range on the start of their normalised text, sorted
there in external memory, and equal neighbours form a group. Only short keys
are sampled for the range limits, so no text reaches the driver. A text that
fills many rows is spread over many ranges and its parts are added up after
the texts have been left behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that does not count when texts are compared.
BLANKS = r"[\x20\x09-\x0D]+"
HEAD_CHARS = 16


def normalised(text: Column) -> Column:
    """The text without white space; null reads as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), BLANKS, "")


def duplicate_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: doc_id, keep_id, group_size, kept and text_sha256.

    Equal texts form one group. The longest original text stays, of equally
    long ones that with the smallest id (a null id counts as smallest). Null
    texts equal empty ones. A repeated row counts each time and is marked as
    its twin is. An empty table gives an empty result; other columns are not
    looked at.
    """
    spark = docs.sparkSession
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.char_length(F.coalesce(F.col(text), F.lit(""))).alias("size"),
        normalised(F.col(text)).alias("content"),
    ).withColumn("text_sha256", F.sha2("content", 256))
    pieces = (
        rows.withColumn("head", F.substring("content", 1, HEAD_CHARS))
        .withColumn("slot", F.pmod(F.xxhash64("doc_id"), F.lit(ranges)))
        .repartitionByRange("head", "text_sha256", "slot")
        # The aggregate sorts by these keys and compares neighbours, whole texts included.
        .groupBy("head", "text_sha256", "slot", "content")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct(-F.col("size"), F.col("doc_id"))).alias("best"))
        .select("text_sha256", "n", "best")
    )
    groups = pieces.groupBy("text_sha256").agg(
        F.sum("n").alias("group_size"), F.min("best").alias("best"))
    return (
        rows.select("doc_id", "text_sha256")
        .join(groups, "text_sha256")
        .select(
            "doc_id",
            F.col("best.doc_id").alias("keep_id"),
            "group_size",
            F.col("doc_id").eqNullSafe(F.col("best.doc_id")).alias("kept"),
            "text_sha256",
        )
    )
