"""The corpus operators applied to the standard tables under one base folder.

Each job takes a Spark session and the folder that holds ``documents.parquet``,
``pages.parquet`` and so on, and returns one row per document or page (or per
total) over the whole table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoppulse.llm import (
    collocations,
    decontaminate,
    exact_dedup,
    language_model,
    mixing,
    page_text,
    quality,
    repeated_passages,
    secret_scan,
    similar_documents,
    simhash,
    token_totals,
    whitening,
)
from shoppulse.settings import job_dir


def table(spark: SparkSession, base: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def exact_copies(spark: SparkSession, base: str) -> DataFrame:
    """Which documents are the same but for white space, and which of them stay."""
    return exact_dedup.duplicate_groups(table(spark, base, "documents"))


def benchmark_passages(spark: SparkSession, base: str) -> DataFrame:
    """How much of each document was copied from benchmark items, and from which."""
    found = decontaminate.find_passages(table(spark, base, "documents"), table(spark, base, "benchmark"), ["doc_id"])
    report = F.col("passages")
    return found.select(
        "doc_id", report["n_words"].alias("n_words"), report["n_hit"].alias("n_hit"),
        F.size(report["items"]).cast("long").alias("n_items"),
        F.sha2(F.array_join(report["items"], ","), 256).alias("items_sha256"),
        decontaminate.contaminated(report).alias("contaminated"), report["spans"].alias("spans"))


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mix of sources weighted 5, 2 and 1 in turn takes."""
    return mixing.mix_sources(table(spark, base, "documents"))


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """How likely each document is good text, learned from the labels of four fifths of the ids."""
    docs, held_out = table(spark, base, "documents"), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = quality.fit(docs, table(spark, base, "labels").where(~held_out))
    return quality.add_scores(docs, model, ["doc_id"]).select(
        "doc_id", held_out.alias("held_out"), "score",
        (F.col("score") >= quality.REJECT_BELOW).cast("int").alias("predicted"))


def secrets(spark: SparkSession, base: str) -> DataFrame:
    """Credentials in each document: how many of each kind, and where."""
    docs = table(spark, base, "documents")
    found = F.col("secrets")
    rules = F.filter(found, lambda s: s["kind"] != "model")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind):
        return F.size(F.filter(found, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return secret_scan.find_secrets(docs, secret_scan.fit(docs), ["doc_id"]).select(
        "doc_id", count("assign"), count("access"), count("hex"), F.sha2(listed(rules), 256).alias("base_sha256"), listed(found).alias("spans"))


def token_counts(spark: SparkSession, base: str, vocabulary: str | None = None) -> DataFrame:
    """Documents and tokens by source and language: every document inserted as one batch, then the totals read.

    ``vocabulary`` is a rank file; by default the one for English text in the folder TOKENIZER_DIR.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as file:
        ranks = file.read()
    store = job_dir(spark, "token-totals")
    inserts = table(spark, base, "documents").select("source", "lang", "text", F.lit("insert").alias("kind"))
    name = os.path.splitext(os.path.basename(path))[0]
    token_totals.commit(token_totals.signed_totals(inserts, ranks, name), store, "documents")
    return token_totals.totals(spark, store)


def text_likelihood(spark: SparkSession, base: str) -> DataFrame:
    """How likely a byte-level language model finds each document, with a word-frequency score beside it."""
    docs, held_out = table(spark, base, "documents"), F.crc32(F.col("doc_id").cast("string")) % 7 == 2
    counts = language_model.count(docs.where(~held_out))
    return language_model.score_texts(docs, counts).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(counts.tokens).cast("long").alias("train_tokens"),
        "base_score", "score", "bits_per_byte")


def without_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Each document's text without passages that came earlier, in it or in a document before it."""
    left = repeated_passages.remove_repeats(table(spark, base, "documents"), ["doc_id"])
    return left.select("doc_id", "cleaned.removed_words", "cleaned.text")


def similar_groups(spark: SparkSession, base: str) -> DataFrame:
    """Which documents hang together by sharing three quarters of their five-word shingles."""
    return similar_documents.similar_groups(table(spark, base, "documents"))


def article_text(spark: SparkSession, base: str) -> DataFrame:
    """The main text of each web page."""
    text = page_text.extract(table(spark, base, "pages"), ["page_id", "url"])
    return text.select("page_id", "url", F.col("main_text").alias("text"), F.char_length("main_text").cast("long").alias("n_chars"))


def phrases(spark: SparkSession, base: str) -> DataFrame:
    """The phrases of each language whose words most belong together."""
    return collocations.collocations(table(spark, base, "documents"))


def whitened_vectors(spark: SparkSession, base: str) -> DataFrame:
    """Each embedding along the directions of most variance, scaled to variance one."""
    return whitening.whiten(table(spark, base, "embeddings"))


def near_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """The SimHash fingerprint of each document, and which documents hang together by near ones."""
    return simhash.near_copies(table(spark, base, "documents"))
