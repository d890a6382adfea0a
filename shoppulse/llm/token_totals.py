"""Token totals by source, language and tokenizer version, kept up to date by signed changes.

A batch of changes is counted once and stored as sums: inserted documents count
up, deleted ones down, and a revised one takes its old count back and adds the
new. Totals are the sum of all stored batches, so no document is counted again.
A batch is written under its own id; committing it again replaces it.
"""

from __future__ import annotations

import base64
from collections.abc import Callable

import pyarrow as pa
import tiktoken
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm.batches import annotate

# How byte-level vocabularies of this kind cut text before pairs are merged.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
KEYS = ["source", "lang", "tokenizer"]
DELTAS = "source string, lang string, tokenizer string, documents long, tokens long"
# Longer runs without a break are cut there before counting: merging takes time with the square of a piece.
LONGEST_PIECE = 100_000


def counter(ranks: bytes) -> Callable[[pa.Array], list[int]]:
    """A function that counts the tokens of texts under a rank file's vocabulary."""
    table = {base64.b64decode(a): int(b) for a, b in map(bytes.split, ranks.splitlines())}
    encoding = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
    return lambda texts: [len(encoding.encode_ordinary(t)) for t in texts.to_pylist()]


def signed_totals(changes: DataFrame, ranks: bytes, tokenizer: str) -> DataFrame:
    """Sums of documents and tokens that ``changes`` add or take away, by source and language.

    ``changes`` has source, lang, text (the new text, null when deleted) and,
    if it deletes or revises, old_source, old_lang and old_text as they were,
    with kind insert, delete or revise. Rows of another or no kind change
    nothing. An empty or null text has no tokens but is a document; null
    sources and languages are groups of their own. Repeated rows count each.
    """
    sent = changes.sparkSession.sparkContext.broadcast(ranks)
    new = changes.where(F.col("kind").isin("insert", "revise")).select("source", "lang", "text", F.lit(1).alias("sign"))
    sides = new
    if "old_text" in changes.columns:
        old = changes.where(F.col("kind").isin("delete", "revise")).select(
            F.col("old_source").alias("source"), F.col("old_lang").alias("lang"), F.col("old_text").alias("text"),
            F.lit(-1).alias("sign"))
        sides = new.union(old)
    counted = annotate(sides, F.col("text"), "n", "long", lambda: counter(sent.value), ["source", "lang", "sign"])
    return counted.groupBy("source", "lang", F.lit(tokenizer).alias("tokenizer")).agg(
        F.sum("sign").cast("long").alias("documents"), F.sum(F.col("sign") * F.col("n")).alias("tokens"))


def commit(deltas: DataFrame, store: str, batch: str) -> None:
    """Store a batch of sums under its id; a repeated commit replaces the first."""
    deltas.coalesce(1).write.mode("overwrite").parquet(f"{store}/batch={batch}")


def totals(spark: SparkSession, store: str) -> DataFrame:
    """Documents and tokens by source, language and tokenizer over all committed batches; groups at zero are left out."""
    try:
        rows = spark.read.schema(f"{DELTAS}, batch string").parquet(store)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        rows = spark.createDataFrame([], DELTAS)
    sums = rows.groupBy(*KEYS).agg(F.sum("documents").alias("documents"), F.sum("tokens").alias("tokens"))
    return sums.where((F.col("documents") != 0) | (F.col("tokens") != 0))
