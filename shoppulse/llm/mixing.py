"""Mix sources to target weights with exact word budgets.

Every document gets a hash-random key. Within its source the keys are cut into
equal ranges; word counts are summed by range, ranges are added up in order,
and a running sum inside each range gives every document its place in the
source's random order. The budget is cut at that place to the word.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.settings import state_root

WORD = r"[^\x20\x09-\x0D]+"
# Ranges of each source's keys: a task never orders more than a few of them.
RANGE_BITS = 12


def source_targets(sizes: DataFrame, weights: Sequence[int], share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (label, known, source_size).

    Sources take the weights in turn, by label in code-point order, the one
    without a label last. They share ``share`` of all words by weight, but
    none gets more than ``most`` times its own; what is over goes to the rest
    by weight. The windows see one row per source, not documents.
    """
    turn = F.row_number().over(Window.orderBy(F.desc("known"), "label")) - 1
    everything = Window.partitionBy()
    fill = Window.orderBy("ratio", F.desc("known"), "label").rowsBetween(Window.unboundedPreceding, -1)
    return (
        sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("ratio", F.col("cap") / F.col("weight"))
        # With sources in order of cap over weight, full ones come first; ``level`` is what a
        # unit of weight gets when all before are full.
        .withColumn("level", (F.sum("source_size").over(everything) * F.lit(float(share))
                              - F.coalesce(F.sum("cap").over(fill), F.lit(0.0)))
                    / (F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(fill), F.lit(0))))
        .withColumn("full", F.col("level") >= F.col("ratio"))
        .withColumn("water", F.max(F.when(~F.col("full"), F.col("level"))).over(everything))
        .withColumn("target", F.when(F.col("full"), F.col("cap")).otherwise(F.col("water") * F.col("weight")))
        .select("label", "known", "source_size", "target")
    )


def mix_sources(docs: DataFrame, weights: Sequence[int] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
                seed: int = 1, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """For each row of ``docs``: doc_id, size, source_size, target and taken, in words.

    A source whose target exceeds its words is taken in whole epochs and the
    rest from the start of its random order; the document at the cut gives
    only the words that are missing. Null and empty texts have size 0 and give
    nothing. Rows without a source form a source of their own. Repeated rows
    count each time. The same rows and seed give the same mix again.
    """
    state_root(docs.sparkSession)
    sized = docs.select(
        F.col(doc_id).alias("doc_id"),
        F.coalesce(F.col(source), F.lit("")).alias("label"),
        F.col(source).isNotNull().alias("known"),
        F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), F.col(doc_id)).alias("key"),
    ).withColumn("range", F.shiftright("key", 64 - RANGE_BITS)).checkpoint()

    group = ["label", "known", "range"]
    ranges = sized.groupBy(*group).agg(F.sum("size").alias("words"))
    sizes = ranges.groupBy("label", "known").agg(F.sum("words").alias("source_size"))
    targets = source_targets(sizes, weights, share, most)
    before = Window.partitionBy("label", "known").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    starts = ranges.select(*group, F.coalesce(F.sum("words").over(before), F.lit(0)).alias("before"))
    starts = starts.join(targets, ["label", "known"])
    within = Window.partitionBy(*group).orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    budget = F.floor("target")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(F.lit(0))
    return (
        sized.join(starts, group)
        .withColumn("place", F.col("before") + F.sum("size").over(within) - F.col("size"))
        .withColumn("epochs", epochs)
        .withColumn("rest", budget - F.col("epochs") * F.col("source_size"))
        .withColumn("part", F.greatest(F.lit(0), F.least(F.col("rest") - F.col("place"), F.col("size"))))
        .select("doc_id", "size", "source_size", "target",
                (F.col("epochs") * F.col("size") + F.col("part")).cast("long").alias("taken"))
    )
