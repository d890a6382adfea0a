"""Remove passages that repeat within and across documents.

Texts are cut into sentences, and longer sentences into pieces at words that
their near neighbours alone decide on. Every run of several consecutive pieces
is hashed. A run that occurs again, in the same or another document, loses all
its pieces except where it comes first. Any 50 consecutive words hold a run
that is cut alike wherever they stand.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.llm.batches import annotate, raw, slices
from shoppulse.llm.similar_documents import marked, marks
from shoppulse.llm.words import mix, powers, split
from shoppulse.settings import job_dir

# A run has at least so many pieces and words.
SENTENCES = 3
WORDS = 20
# Of so many consecutive words at least one ends a piece: the last of a sentence or else that with the smallest hash.
# The words up to the first and from the last cut that a passage shares with its copies are then at most 2 * PIECE - 1 each.
PIECE = 8
STOPS = np.zeros(256, bool)
STOPS[np.frombuffer(b".!?", np.uint8)] = True


def sentence_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Fingerprint, text, and first and last byte of the shortest runs from each piece on and up to each piece."""
    data, offsets = raw(texts)
    words = split(data, offsets)
    n, owner = len(words.hash), words.owner()
    if not n:
        return np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3))
    lines = np.append(0, np.cumsum(data == 10))
    last = np.append(owner[1:] != owner[:-1], True)
    last[:-1] |= lines[words.start[1:]] != lines[words.end[:-1]]
    last |= STOPS[data[words.end - 1]]
    if n >= PIECE:
        order = np.where(last, np.uint64(0), words.hash | np.uint64(1))
        last[np.lib.stride_tricks.sliding_window_view(order, PIECE).argmin(1) + np.arange(n - PIECE + 1)] = True

    end = np.flatnonzero(last) + 1
    start = np.append(0, end[:-1])
    text = owner[start]
    onward = np.maximum(np.arange(len(end)) + SENTENCES - 1, np.searchsorted(end, start + WORDS))
    back = np.minimum(np.arange(len(end)) - SENTENCES + 1, np.searchsorted(start, end - WORDS, side="right") - 1)
    first = np.append(np.arange(len(end)), back)
    final = np.append(onward, np.arange(len(end)))
    inside = (first >= 0) & (final < len(end))
    first, final = first[inside], final[inside]
    whole = text[first] == text[final]
    first, final = np.divmod(np.unique(first[whole] * len(end) + final[whole]), len(end))

    # Sums of word hashes by place, moved to the run's own start.
    power = powers(n + 1)
    total = np.append(np.uint64(0), np.cumsum(words.hash * power[:n], dtype=np.uint64))
    inverse = np.full(n + 1, pow(int(power[1]), -1, 1 << 64), np.uint64)
    inverse[0] = 1
    inverse = np.cumprod(inverse, dtype=np.uint64)
    a, b = start[first], end[final]
    shift = offsets[text[first]]
    return mix((total[b] - total[a]) * inverse[a]), text[first], words.start[a] - shift, words.end[b - 1] - shift


def without(text: str, spans: list[dict]) -> str:
    """The text without the given byte ranges and the white space after each."""
    data, out, at = text.encode(), [], 0
    for span in spans:
        out.append(data[at : max(at, span["start"])])
        at = max(at, span["end"])
        while data[at : at + 1].isspace():
            at += 1
    return b"".join([*out, data[at:]]).decode()


def repeated_spans(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each document that repeats a run of sentences: id and spans, as sorted byte ranges of its text.

    The occurrence with the smallest id, and in it the earliest, keeps the
    run. Rows with the same id are one document. Texts with fewer sentences or
    words than a run, null and empty ones among them, repeat nothing.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = T.StructType([T.StructField("run", T.LongType()), rows.schema["id"],
                           T.StructField("start", T.IntegerType()), T.StructField("end", T.IntegerType())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                run, n = np.unique(sentence_runs(part.column(0))[0], return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(run.view(np.int64)), pa.array(n)], ["run", "n"])

    # Runs take more room than the texts, so only those that occur again, and perhaps a few others, get their place.
    counted = rows.select("text").mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n"))
    sent = docs.sparkSession.sparkContext.broadcast(marks(counted.where("n > 1").select("run")))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                run, of, start, end = sentence_runs(part.column(1))
                again = marked(run, sent.value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(run[again].view(np.int64)), part.column(0).take(pa.array(of[again])),
                     pa.array(start[again], pa.int32()), pa.array(end[again], pa.int32())], ["run", "id", "start", "end"])

    store = job_dir(docs.sparkSession, "repeats")
    rows.mapInArrow(work, schema).write.parquet(store)
    runs = docs.sparkSession.read.schema(schema).parquet(store)
    place = F.struct("id", "start")
    first = runs.groupBy("run").agg(F.min(place).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    again = runs.join(first.select("run", "first"), "run").where(place != F.col("first"))
    # A document has no more spans than twice its own pieces.
    return again.groupBy("id").agg(F.array_sort(F.collect_set(F.struct("start", "end"))).alias("spans"))


def remove_repeats(docs: DataFrame, carry: list[str], doc_id: str = "doc_id", text: str = "text",
                   name: str = "cleaned") -> DataFrame:
    """The columns ``carry`` of ``docs`` and a struct ``name``: the text that is left and how many words went.

    Every row stays, repeated rows too; a null text becomes an empty one.
    """
    spans = repeated_spans(docs, doc_id, text)
    rows = docs.select(*[F.col(c).alias(f"kept_{c}") for c in carry], F.col(doc_id).alias("of"), F.col(text).alias("text"))
    joined = rows.join(spans, F.col("of").eqNullSafe(F.col("id")), "left")
    # Spans travel in front of the text, as numbers between commas.
    told = F.array_join(F.transform("spans", lambda s: F.concat_ws("-", s["start"], s["end"])), ",")
    both = F.concat(F.coalesce(told, F.lit("")), F.lit("\n"), F.coalesce("text", F.lit("")))

    def cleaned(texts: pa.Array) -> list[dict]:
        out = []
        for row in texts.to_pylist():
            head, _, whole = row.partition("\n")
            spans = [dict(zip(("start", "end"), map(int, s.split("-")), strict=True)) for s in head.split(",") if s]
            left = without(whole, spans) if spans else whole
            out.append({"text": left, "removed_words": len(whole.encode().split()) - len(left.encode().split()) if spans else 0})
        return out

    made = annotate(joined, both, name, "struct<text: string, removed_words: long>", lambda: cleaned,
                    [f"kept_{c}" for c in carry])
    return made.select(*[F.col(f"kept_{c}").alias(c) for c in carry], name)
