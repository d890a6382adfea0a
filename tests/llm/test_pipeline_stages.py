"""The stages of the corpus pipeline on small made-up rows with null, shared and repeated ids."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline as pipeline

SCHEMA = "doc_id long, text string, source string, size int, kept string"
STAGES = dict(pipeline.STAGES)


def prose(seed: int, n: int = 60) -> str:
    return " ".join(random.Random(seed).choices(["ka", "lo", "mire", "nes", "suta", "tavi", "or", "plen"], k=n))


@pytest.fixture(scope="module")
def base(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([("b1", prose(9, 30))], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    return folder


def texts(rows):
    return sorted(((r.doc_id, r.text) for r in rows.collect()), key=str)


def test_different_texts_stay_whatever_their_ids(spark, base):
    near = prose(1).replace("plen", "plenty", 1)
    rows = [(None, prose(1)), (None, prose(2)), (7, prose(3)), (7, prose(4)), (8, prose(3) + " "), (9, near), (5, None), (6, ""), (7, prose(4))]
    # The columns size and kept clash with names that the operators use themselves.
    docs = spark.createDataFrame([(i, t, "a", 1, "x") for i, t in rows], SCHEMA)
    once = STAGES["exact dedup"](spark, docs, base)
    assert once.columns == docs.columns
    # Of the texts that are equal but for white space the longer one stays.
    left = [(None, prose(1)), (None, prose(2)), (7, prose(4)), (8, prose(3) + " "), (9, near), (5, None)]
    assert texts(once) == sorted(left, key=str)
    apart = STAGES["n-gram Jaccard join"](spark, once, base)
    assert apart.columns == docs.columns
    assert texts(apart) == sorted((r for r in left if r[0] != 9), key=str)


def test_texts_move_only_where_a_row_may_go(spark):
    docs = pipeline.named(spark.createDataFrame([(i % 38, prose(i % 39), "a", 1, "x") for i in range(40)], SCHEMA))
    gone = docs.where("doc_id in (3, 5)").select(docs[pipeline.ROW].alias("doc_id"))
    twice = pipeline.without(docs.union(docs.where("doc_id = 7")), gone)
    assert texts(twice) == sorted(((i % 38, prose(i % 39)) for i in range(40) if i % 38 not in (3, 5)), key=str)
    where = F.spark_partition_id()
    before = {(r.doc_id, r.text): r.p for r in docs.withColumn("p", where).collect()}
    after = {(r.doc_id, r.text): r.p for r in pipeline.without(docs, gone).withColumn("p", where).collect()}
    assert len(after) == 38 and all(before[row] == p for row, p in after.items())


def test_copied_benchmark_items_go(spark, base):
    docs = spark.createDataFrame([(1, prose(9, 30), "a", 1, "x"), (None, prose(5), "a", 1, "x"), (3, None, None, 1, "x")], SCHEMA)
    clean = STAGES["benchmark decontamination"](spark, docs, base)
    assert clean.columns == docs.columns
    assert texts(clean) == sorted([(None, prose(5)), (3, None)], key=str)
    mixed = STAGES["mixing sources to target weights"](spark, clean, base).collect()
    assert [r.doc_id for r in mixed] == [None]


@pytest.mark.parametrize("stage", list(STAGES)[1:])
def test_an_empty_table_stays_empty(spark, base, stage):
    assert STAGES[stage](spark, spark.createDataFrame([], SCHEMA), base).count() == 0
