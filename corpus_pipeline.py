"""Turn raw documents into a training mix: quality, copies, near copies, benchmark passages, source weights.

Each stage takes (spark, docs, base), where ``base`` is the folder with the
tables ``labels`` and ``benchmark``, and works on all documents that the stage
before it kept. All but the last return the columns of ``docs``. Documents
may share an id or have none; a repeated row counts as one document. A null
text is an empty one, and an empty table gives an empty mix.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm import decontaminate, exact_dedup, mixing, quality, similar_documents
from shoppulse.llm.queries import table
from shoppulse.settings import job_dir

ROW = "name of the document"


def keep_good_text(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = quality.fit(docs, table(spark, base, "labels"))
    scored = quality.add_scores(docs, model, docs.columns, name="quality of text")
    return scored.where(F.col("quality of text") >= quality.REJECT_BELOW).select(*docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    docs = named(docs)
    return without(docs, exact_dedup.duplicate_groups(docs, doc_id=ROW).where("not kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """One document, that with the smallest id, of each group of similar ones."""
    docs = named(docs)
    return without(docs, similar_documents.similar_groups(docs, doc_id=ROW).where("doc_id != component_id"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that do not repeat enough of a benchmark item to give it away."""
    found = decontaminate.find_passages(docs, table(spark, base, "benchmark"), docs.columns, name="benchmark passages")
    return found.where(~decontaminate.contaminated(F.col("`benchmark passages`"))).select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """How many words of each document go into the mix; those of which it takes none are left out."""
    return mixing.mix_sources(docs).where(F.col("taken") > 0)


def named(docs: DataFrame) -> DataFrame:
    """``docs`` with a name for each document: its id and a hash of its text, as ids may be null or stand for several texts."""
    return docs.withColumn(ROW, F.struct("doc_id", F.xxhash64("text").alias("text")))


def without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """The named ``docs`` without those in ``dropped``, and of repeated rows one.

    Only rows that may be dropped or repeated are looked up by name. All others stay where they are, so their texts do not move.
    """
    names = similar_documents.stored(dropped.select(F.col("doc_id").alias(ROW)).distinct(), "dropped-names")
    repeated = docs.groupBy(ROW).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(ROW)
    known = names.union(repeated).select(F.xxhash64(ROW).alias("key"))
    in_doubt, others = similar_documents.parted(docs, F.xxhash64(ROW), known)
    return others.unionByName(in_doubt.dropDuplicates([ROW]).join(names, ROW, "left_anti")).drop(ROW)


STAGES = [
    ("quality classifier", keep_good_text),
    ("exact dedup", drop_copies),
    ("n-gram Jaccard join", drop_near_copies),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources to target weights", mix_to_weights),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each one's result is stored and read again by the next."""
    docs = table(spark, base, "documents")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{job_dir(spark, 'corpus')}/{number}"
        stage(spark, docs, base).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
