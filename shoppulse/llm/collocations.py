"""Phrases whose words belong together, counted by prefix-free parsing.

Texts are cut into chunks at words that their own hash picks, so that copied
passages give the same chunks wherever they stand. Each chunk also holds the
few words behind it: all phrases that begin in a chunk lie in it whole and are
counted there alone. Equal chunks are counted once and weighted by their
number. The phrases at each place are prefixes of the longest one there, so
only that one is sorted, and runs of equal beginnings give all counts.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.batches import raw, slices
from shoppulse.llm.long_texts import PART_BYTES, bounded, cut_out
from shoppulse.llm.words import LOWER, split
from shoppulse.settings import job_dir

LONGEST = 4
LEAST = 30
BEST = 2000
# A phrase goes when a longer one makes up so much of it (percent).
COVERED = 80
# One word in so many begins a chunk; without such words a chunk ends after the second number.
TRIGGER, CHUNK_WORDS = 16, 64
# A task sorts about so many phrases. Where to part them is read off the phrases of so many chunks.
TASK_PHRASES, MOST_TASKS, SAMPLE = 1 << 21, 10_000, 20_000

STOPS = np.zeros(256, bool)
STOPS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
INSIDE = ~STOPS
INSIDE[[0x20, 0x09]] = False
FILLED = np.arange(256) > 0


def escaped(texts: pa.Array) -> pa.Array:
    """Texts without zero bytes, which part the words of a phrase."""
    data, _ = raw(texts)
    if len(data) and data.min() <= 1:
        texts = pc.replace_substring(pc.replace_substring(texts, "\x01", "\x01\x02"), "\x00", "\x01\x01")
    return texts


def plain(text: Column) -> Column:
    """Undo ``escaped``."""
    return F.replace(F.replace(text, F.lit("\x01\x01"), F.lit("\x00")), F.lit("\x01\x02"), F.lit("\x01"))


def parse(texts: pa.Array, own: int | None = None) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """The chunks of all texts: the number of each one's text, its words, and how many phrases begin in it.

    Only words that begin before byte ``own`` begin phrases.
    """
    data, offsets = raw(texts)
    words = split(data, offsets, INSIDE)
    n = len(words.hash)
    if not n:
        return np.zeros(0, np.int64), pa.array([], pa.large_string()), np.zeros(0, np.int64)
    stops = np.cumsum(STOPS[data])
    owner = words.owner()
    opens = np.ones(n, bool)
    opens[1:] = (owner[1:] != owner[:-1]) | (stops[words.start[1:]] != stops[words.start[:-1]])
    pieces = np.append(np.flatnonzero(opens), n)
    starts = opens | (words.hash % np.uint64(TRIGGER) == 0)
    begin = np.flatnonzero(starts)
    starts |= (np.arange(n) - np.repeat(begin, np.diff(np.append(begin, n)))) % CHUNK_WORDS == 0
    begin = np.flatnonzero(starts)
    end = np.append(begin[1:], n)
    reach = np.minimum(end + LONGEST - 1, pieces[np.searchsorted(pieces, begin, side="right")])
    # All words in a row, each with a zero byte behind it.
    size = words.end - words.start
    place = np.concatenate([[0], np.cumsum(size + 1)])
    row = np.zeros(place[-1], np.uint8)
    inside = np.arange(size.sum()) + np.repeat(np.arange(n), size)
    row[inside] = LOWER[data[INSIDE[data]]]
    count = end - begin
    if own is not None:
        count = np.minimum(count, np.searchsorted(words.start, own) - begin)
    kept = count > 0
    return owner[begin][kept], cut_out(row, place[begin][kept], place[reach][kept] - 1), count[kept]


def dictionary(docs: DataFrame, lang: Column, text: Column) -> DataFrame:
    """lang, starts, n, chunk: the distinct chunks of all texts with their number and how many phrases begin in each."""
    rows = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), F.coalesce(text, F.lit("")).alias("text"))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = pa.RecordBatch.from_arrays([escaped(c) for c in batch.columns], ["lang", "text"])
            for part, texts, own in bounded(batch, rb" \t.,;:!?\n\v\f\r", LONGEST - 1):
                owner, chunks, starts = parse(texts, own)
                if len(chunks):
                    yield pa.RecordBatch.from_arrays(
                        [part.column(0).take(pa.array(owner)).cast(pa.string()), pa.array(starts, pa.int64()), chunks.cast(pa.string())],
                        ["lang", "starts", "chunk"])

    parsed = rows.mapInArrow(work, "lang string, starts long, chunk string")
    return parsed.groupBy("lang", "starts", "chunk").agg(F.count(F.lit(1)).alias("n")).select("lang", "starts", "n", "chunk")


def longest_phrases(chunks: DataFrame, borders: list[str]) -> DataFrame:
    """key, n, task: the language and up to LONGEST words from each place where a phrase begins, parted by zero bytes.

    ``task`` is the number of ``borders`` (sorted keys) up to the key.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, PART_BYTES):
                data, offsets = raw(part.column(3))
                words = split(data, offsets, FILLED)
                owner = words.owner()
                begin = np.flatnonzero(np.arange(len(owner)) - words.first[owner] < part.column(1).to_numpy()[owner])
                last = np.minimum(begin + LONGEST, words.first[owner[begin] + 1]) - 1
                phrase = cut_out(data, words.start[begin], words.end[last])
                of = pa.array(owner[begin])
                key = pc.binary_join_element_wise(part.column(0).take(of).cast(pa.large_string()), phrase, pa.scalar("\x00", pa.large_string()))
                # Equal phrases once and in order: the shuffle stores neighbours that are alike in less room.
                found = pa.table([key, part.column(2).take(of)], ["key", "n"]).group_by("key").aggregate([("n", "sum")])
                found = found.select(["key", "n_sum"]).sort_by("key").rename_columns(["key", "n"])
                keys = found.column("key").combine_chunks()
                cuts = [bisect_left(range(len(keys)), border, key=lambda i, k=keys: k[i].as_py()) for border in borders]
                task = np.repeat(np.arange(len(borders) + 1, dtype=np.int32), np.diff([0, *cuts, len(keys)]))
                found = found.append_column("task", pa.array(task))
                schema = pa.schema([("key", pa.string()), ("n", pa.int64()), ("task", pa.int32())])
                yield from found.cast(schema).combine_chunks().to_batches()

    return chunks.mapInArrow(work, "key string, n long, task int")


def borders(chunks: DataFrame) -> list[str]:
    """Keys that part all phrases about evenly into tasks of TASK_PHRASES, from those of about SAMPLE chunks.

    They only spread the work: equal beginnings on both sides of a border are added up later.
    """
    number, phrases = chunks.agg(F.count(F.lit(1)), F.coalesce(F.sum("starts"), F.lit(0))).first()
    tasks = min(phrases // TASK_PHRASES + 1, MOST_TASKS)
    if tasks == 1:
        return []
    some = chunks.sample(min(1.0, SAMPLE / number), seed=3)
    keys = sorted(r.key for r in longest_phrases(some, []).select("key").collect())
    return [keys[len(keys) * i // tasks] for i in range(1, tasks)]


def runs(keys: pa.Array, n: np.ndarray, least: int) -> tuple[pa.Array, np.ndarray]:
    """The beginnings of sorted ``keys`` (the language alone, then with one word more each) and their numbers.

    Those of fewer than ``least`` are left out, except at both ends: they may go on in the next rows.
    """
    data, offsets = raw(keys)
    size, rows = np.diff(offsets), len(keys)
    gaps = np.flatnonzero(data == 0)
    of = np.searchsorted(offsets, gaps, side="right") - 1
    fields = np.bincount(of, minlength=rows)
    # Where the beginning of so many words ends; -1 where a key has fewer.
    ends = np.full((rows, LONGEST + 1), -1, np.int64)
    ends[of, np.arange(len(gaps)) - (np.cumsum(fields) - fields)[of]] = gaps - offsets[of]
    ends[np.arange(rows), fields] = size
    # How many bytes each key shares with the one before it.
    both = np.minimum(size[1:], size[:-1])
    step = np.arange(both.sum()) - np.repeat(np.cumsum(both) - both, both)
    differs = data[step + np.repeat(offsets[1:-1], both)] != data[step + np.repeat(offsets[:-2], both)]
    shared = np.concatenate([[0], both])
    bad = np.flatnonzero(differs)
    row = np.repeat(np.arange(1, rows), both)[bad]
    first = np.ones(len(bad), bool)
    first[1:] = row[1:] != row[:-1]
    shared[row[first]] = step[bad[first]]

    start, end, count = [], [], []
    for level in ends.T:
        again = np.zeros(rows, bool)
        again[1:] = (level[1:] >= 0) & (level[1:] == level[:-1]) & (shared[1:] >= level[1:])
        begin = np.flatnonzero(~again)
        total = np.add.reduceat(n, begin)
        keep = (level[begin] >= 0) & ((total >= least) | (begin == 0) | (np.append(begin[1:], rows) == rows))
        begin = begin[keep]
        start.append(offsets[begin])
        end.append(offsets[begin] + level[begin])
        count.append(total[keep])
    return cut_out(data, np.concatenate(start), np.concatenate(end)), np.concatenate(count)


def frequent(chunks: DataFrame, least: int) -> DataFrame:
    """key, n: every phrase of up to LONGEST words that occurs ``least`` times or more, and each language's words in all."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                keys, n = runs(batch.column(0), batch.column(1).to_numpy(), least)
                yield pa.RecordBatch.from_arrays([keys.cast(pa.string()), pa.array(n, pa.int64())], ["key", "n"])

    cuts = borders(chunks)
    ordered = longest_phrases(chunks, cuts).repartitionById(len(cuts) + 1, F.col("task")).sortWithinPartitions("key")
    counted = ordered.select("key", "n").mapInArrow(work, "key string, n long").groupBy("key").agg(F.sum("n").alias("n"))
    return counted.where((F.col("n") >= least) | ~F.col("key").contains("\x00"))


def collocations(docs: DataFrame, lang: str = "lang", text: str = "text", least: int = LEAST, best: int = BEST) -> DataFrame:
    """lang, rank, phrase, a, l, r, n, score: the ``best`` phrases of two to LONGEST words of each language.

    A phrase occurs a times, its two parts at the weakest cut l and r times,
    among n words of the language; the score is 2,000,000 a / (l + r) without
    its fraction. Phrases of fewer than ``least`` places are left out, and
    those that a longer phrase makes up to COVERED percent. Words are split at
    spaces and tabs, phrases end at punctuation and line breaks, and A to Z
    count as a to z. A null language counts as "und", a null text as empty.
    """
    spark = docs.sparkSession
    folder = job_dir(spark, "collocations")
    dictionary(docs, F.col(lang), F.col(text)).write.parquet(f"{folder}/chunks")
    frequent(spark.read.parquet(f"{folder}/chunks"), least).write.parquet(f"{folder}/phrases")
    counts = spark.read.parquet(f"{folder}/phrases").select(
        F.substring_index("key", "\x00", 1).alias("lang"), F.slice(F.split("key", "\x00"), 2, LONGEST).alias("words"), "n")
    whole = counts.where(F.size("words") == 0).select("lang", F.col("n").alias("all"))
    known = counts.where(F.size("words") > 0)
    phrases = known.where(F.size("words") > 1).withColumnRenamed("n", "a")

    size = F.size("words")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), size - 1), lambda k: F.transform(
        F.sequence(F.lit(1), size - k + 1), lambda i: F.slice("words", i, k))))
    longer = phrases.where(size > 2).select("lang", F.explode(inner).alias("words"), "a").groupBy("lang", "words").agg(
        F.max("a").alias("longer"))
    left = phrases.join(longer, ["lang", "words"], "left").where(
        F.col("longer").isNull() | (100 * F.col("longer") < COVERED * F.col("a"))).drop("longer")

    cuts = left.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("head"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("tail"))
    cuts = cuts.join(known.select("lang", F.col("words").alias("head"), F.col("n").alias("l")), ["lang", "head"]).join(
        known.select("lang", F.col("words").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
    # Decimal, as the product may pass 64 bits; div drops the fraction exactly.
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    weakest = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    scored = weakest.select("lang", plain(F.array_join("words", " ")).alias("phrase"), "a", "cut.l", "cut.r", "cut.score")

    # The best of each part of a language first, so that no task sorts all its phrases.
    order = [F.desc("score"), F.desc("a"), "phrase"]
    scored = scored.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    some = scored.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "part").orderBy(*order))).where(
        F.col("rank") <= best)
    top = some.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(
        F.col("rank") <= best)
    return top.join(whole, "lang").select(
        plain(F.col("lang")).alias("lang"), "rank", "phrase", "a", "l", "r", F.col("all").alias("n"), "score")
