"""Join documents whose sets of word shingles are alike, exactly, by groups of similar documents.

Two sets of a Jaccard similarity of SHARE percent have one of their rarest
shingles in common, so only those are compared across documents. Documents
first gather in groups around a leader that they match. A document from
elsewhere opens a group only if it shares several of the rarest shingles with
it; then the group's documents are compared with it one by one. Documents
with equal sets count as one throughout, so copies never meet in pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.llm.batches import raw, slices
from shoppulse.llm.words import mix, runs, split
from shoppulse.operators.components import components
from shoppulse.settings import job_dir

SHINGLE_WORDS = 5
SHARE = 75
# A shingle in more documents than this is compared last; it is counted where a partition has the second number of it.
COMMON, COMMON_HERE = 8, 3
# Keys are remembered by so many leading bits: 16 MB at most, and a chance match only costs time.
MARK_BITS = 27
# A document opens a group if it shares so many of the first shingles that similar sets have in common.
FIRST_SHARED = 8
# A task compares so many documents of a group with so many others at once.
PART = 256
# Text that is worked on at once.
SLICE = 1 << 20


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The sorted distinct fingerprints of each text's shingles."""
    shingles, owner = runs(split(*raw(texts)), SHINGLE_WORDS)
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))
    return [np.unique(shingles[a:b]) for a, b in zip(cuts, cuts[1:], strict=False)]


def needed(size: int) -> int:
    """How many of a set's shingles any set similar enough must share."""
    return -(-size * SHARE // 100)


def rare_needed(one: Column, other: Column) -> Column:
    """How many of their rarest shingles two sets of these sizes must share to be similar.

    The sets share at least their joint need, and all of it that is not among
    the rarest lies in the rest of the set whose rare part ends first.
    """
    together = F.ceil((one + other) * SHARE / (100 + SHARE))
    return together - F.ceil(F.greatest(one, other) * SHARE / 100) + 1


def marked_parts(keys: DataFrame) -> DataFrame:
    """part and bits: a bitmap of the leading bits of all values of the one column ``keys``, at most 4096 rows of 4 KB."""
    return keys.select(_slot(F.col(keys.columns[0])).alias("slot")).groupBy(F.bitmap_bucket_number("slot").alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits"))


def _slot(key: Column) -> Column:
    # Spark's buckets of 32768 bits count from 1, and so do the values in them.
    return F.shiftrightunsigned(key, 64 - MARK_BITS) + 1


def marks(keys: DataFrame) -> np.ndarray:
    """The bitmap of ``marked_parts`` in one piece."""
    out = np.zeros(((1 << MARK_BITS) // 32768, 4096), np.uint8)
    for r in marked_parts(keys).collect():
        out[r.part - 1] = np.frombuffer(r.bits, np.uint8)
    return out.ravel()


def marked(keys: np.ndarray, bits: np.ndarray) -> np.ndarray:
    slot = (keys.view(np.uint64) >> np.uint64(64 - MARK_BITS)).astype(np.int64)
    return (bits[slot >> 3] >> (slot & 7) & 1).astype(bool)


def parted(rows: DataFrame, key: Column, keys: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The ``rows`` whose ``key`` may be among the values of the one column ``keys``, and those where it is not.

    A chance match counts as the former. No row moves.
    """
    parts = stored(marked_parts(keys), "marks").select(F.col("part").alias("part of marks"), F.col("bits").alias("bits of marks"))
    at = F.bitmap_bit_position(_slot(key))
    byte = F.conv(F.hex(F.substring("bits of marks", (F.floor(at / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    hit = F.coalesce(F.getbit(byte, (at % 8).cast("int")) == 1, F.lit(False))
    looked_up = rows.join(F.broadcast(parts), F.bitmap_bucket_number(_slot(key)) == F.col("part of marks"), "left")
    return looked_up.where(hit).drop(*parts.columns), looked_up.where(~hit).drop(*parts.columns)


def _mapped(rows: DataFrame, schema: str | T.StructType, each: Callable[[pa.RecordBatch], dict]) -> DataFrame:
    """Rows made from slices of ``rows``, whose last column is text."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, SLICE):
                yield pa.RecordBatch.from_pydict(each(part))

    return rows.mapInArrow(work, schema)


def prints(sets: list[np.ndarray]) -> np.ndarray:
    """A name for each set, equal for equal sets."""
    return mix(np.array([s.sum(dtype=np.uint64) + np.uint64(len(s)) for s in sets], np.uint64)).view(np.int64)


def survey(rows: DataFrame) -> DataFrame:
    """id, print and size of each document's set; besides, shingle and n where a partition has COMMON_HERE of a shingle."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, kind = [], 0, pa.null()

        def given() -> pa.RecordBatch:
            keys, n = np.unique(np.concatenate(held), return_counts=True) if held else (np.zeros(0, np.uint64), np.zeros(0, np.int64))
            often = n >= COMMON_HERE
            none = pa.nulls(int(often.sum()), pa.int64())
            return pa.RecordBatch.from_pydict({"id": pa.nulls(len(none), kind), "print": none, "size": none,
                                               "shingle": keys[often].view(np.int64), "n": n[often]})

        for batch in batches:
            kind = batch.column(0).type
            for part in slices(batch, SLICE):
                sets = shingle_sets(part.column(1))
                none = pa.nulls(len(sets), pa.int64())
                sizes = pa.array([len(s) for s in sets], pa.int64())
                yield pa.RecordBatch.from_pydict({"id": part.column(0), "print": prints(sets), "size": sizes, "shingle": none, "n": none})
                held += sets
                size += len(raw(part.column(1))[0])
                if size > 8 << 20:
                    yield given()
                    held, size = [], 0
        if held:
            yield given()

    schema = T.StructType([T.StructField("id", rows.schema[0].dataType), *T.StructType.fromDDL("print long, size long, shingle long, n long")])
    return stored(rows.mapInArrow(work, schema), "shingle-sets")


def common_shingles(surveyed: DataFrame) -> DataFrame:
    """Shingles of more than COMMON documents. It may miss some that are spread thin: they cost time, not links."""
    return surveyed.where("n is not null").groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") > COMMON).select("shingle")


def stored(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, written once. Columns take less room than the rows of a checkpoint, and Spark knows their true size."""
    path = job_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def rare_shingles(rows: DataFrame, ids: DataFrame, common: np.ndarray) -> DataFrame:
    """print, size and the rarest shingles of the documents in ``ids``, and perhaps of a few others.

    Shingles are in order of their fingerprint, common ones last, the same for all documents.
    """
    spark = rows.sparkSession
    sent = spark.sparkContext.broadcast((common, marks(ids.select(F.xxhash64("id").alias("key")))))

    def each(part: pa.RecordBatch) -> dict:
        late_ones, wanted = sent.value
        sets = [s for s in shingle_sets(part.filter(pa.array(marked(part.column(0).to_numpy(), wanted))).column(1)) if len(s)]
        picked = []
        for s in sets:
            late, p = marked(s, late_ones), len(s) - needed(len(s)) + 1
            picked.append(np.concatenate([s[~late][:p], s[late][: max(0, p - int((~late).sum()))]]).view(np.int64))
        return {"print": prints(sets), "size": pa.array([len(s) for s in sets], pa.int64()), "shingles": pa.array(picked, pa.list_(pa.int64()))}

    keyed = rows.select(F.xxhash64("id").alias("key"), "text")
    return stored(_mapped(keyed, "print long, size long, shingles array<long>", each), "shingles")


def shared(told: DataFrame) -> DataFrame:
    """A row for each rare shingle that several sets have, and each of these sets.

    ``ties`` is how many of its rare shingles the set may share with any other
    at all, ``rest`` counts those of the set from this one on, and ``leader``
    is the set with most ties among those of the shingle.
    """
    # Counted by their leading bits, which take less room; a chance match only costs time.
    slot = F.shiftrightunsigned("shingle", 24).alias("slot")
    again = told.select(F.explode("shingles").alias("shingle")).groupBy(slot).agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sent = told.sparkSession.sparkContext.broadcast(marks(again.select(F.shiftleft("slot", 24).alias("shingle"))))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            keys, count = b.column(0).flatten().to_numpy(), b.column(0).value_lengths().to_numpy()
            name, size = b.column(1).to_numpy(), b.column(2).to_numpy()
            owner = np.repeat(np.arange(len(count)), count)
            rest = size[owner] - np.arange(len(keys)) + np.repeat(np.cumsum(count) - count, count)
            kept = marked(keys, sent.value)
            of = owner[kept]
            ties = np.bincount(of, minlength=len(count))
            yield pa.RecordBatch.from_pydict({"shingle": keys[kept], "print": name[of], "size": size[of], "ties": ties[of], "rest": rest[kept]})

    found = told.select("shingles", "print", "size").mapInArrow(
        work, "shingle long, print long, size long, ties long, rest long")
    # Dealt out by shingle once: that serves to drop repeated sets, to count those left and to find their leader.
    alike = Window.partitionBy("shingle")
    return stored(found.repartition("shingle").distinct().select(
        "*", F.count(F.lit(1)).over(alike).alias("n"), F.max(F.struct("ties", "print")).over(alike)["print"].alias("leader")
    ).where("n > 1").drop("n"), "shared-shingles")


def texts_of(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """A text for the print of each document in ``ids``: it takes half the room of its shingle set, or less."""
    sent = rows.sparkSession.sparkContext.broadcast(marks(ids.select(F.xxhash64("id").alias("key"))))

    def each(part: pa.RecordBatch) -> dict:
        part = part.filter(pa.array(marked(part.column(0).to_numpy(), sent.value)))
        sets = shingle_sets(part.column(1))
        return {"print": prints(sets), "text": part.column(1)}

    keyed = rows.select(F.xxhash64("id").alias("key"), "text")
    return stored(_mapped(keyed, "print long, text string", each), "shingled-texts").dropDuplicates(["print"])


def open_groups(asks: DataFrame, members: DataFrame, texts: DataFrame) -> DataFrame:
    """Links (a, b) between documents that ask and members of the group they ask.

    ``asks``: print, group. ``members``: print, group. Large groups and groups
    that many ask are dealt out in parts of PART documents each.
    """
    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / PART).cast("int").alias(name))

    def dealt(rows: DataFrame, own: str, other: str, asks_: bool) -> DataFrame:
        spread = F.explode(F.sequence(F.lit(0), F.col(other) - 1)).alias(f"{other}_part")
        part = F.pmod(F.xxhash64("print"), F.col(own)).cast("int").alias(f"{own}_part")
        return rows.join(both, "group").select("group", "print", part, spread).select(
            "group", "members_part", "asks_part", F.lit(asks_).alias("asks"), "print")

    both = parts(asks, "asks").join(parts(members, "members"), "group")
    key = ["group", "members_part", "asks_part"]
    rows = dealt(asks, "asks", "members", True).unionByName(dealt(members, "members", "asks", False))
    rows = rows.join(texts, "print").select(*key, "asks", "print", "text")

    def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        now, held, group = None, [], None
        for frame in frames:
            found = []
            texts = pa.RecordBatch.from_arrays([pa.array(frame.pop("text"), pa.string())], ["text"])
            sets = (tokens for part in slices(texts, SLICE) for tokens in shingle_sets(part.column(0)))
            for row, tokens in zip(frame.itertuples(index=False), sets, strict=True):
                if row[:3] != now:
                    now, held, group = row[:3], [], None
                if not row.asks:
                    held.append((row.print, tokens))
                    continue
                if held:
                    group = group or Opened(held)
                    alike = group.similar(tokens)
                    alike = alike[alike != row.print]
                    # The group hangs together: one link joins the document to all of it.
                    found += [(row.print, name) for name in alike[:1]]
            yield pd.DataFrame(found, columns=["a", "b"], dtype="int64")

    return rows.repartition(*key).sortWithinPartitions(*key, "asks").mapInPandas(work, "a long, b long")


class Opened:
    """The token matrix of some documents of a group: who holds each token, in order of the tokens."""

    def __init__(self, held: list[tuple[int, np.ndarray]]):
        self.names = np.array([name for name, _ in held], np.int64)
        self.sizes = np.array([len(tokens) for _, tokens in held])
        tokens = np.concatenate([tokens for _, tokens in held])
        order = np.argsort(tokens, kind="stable")
        self.tokens, self.owner = tokens[order], np.repeat(np.arange(len(held)), self.sizes)[order]

    def similar(self, tokens: np.ndarray) -> np.ndarray:
        """Names of the documents that are similar to the one of these distinct tokens."""
        start, end = np.searchsorted(self.tokens, tokens), np.searchsorted(self.tokens, tokens, side="right")
        count = end - start
        if np.count_nonzero(count) < needed(len(tokens)):
            return self.names[:0]
        at = np.repeat(start - np.cumsum(count) + count, count) + np.arange(count.sum())
        shared_ = np.bincount(self.owner[at], minlength=len(self.names))
        return self.names[100 * shared_ >= SHARE * (len(tokens) + self.sizes - shared_)]


def least_needed(size: Column, low: Column, high: Column) -> Column:
    """How many rarest shingles a set of ``size`` must share with any similar one of ``low`` to ``high``; null if none can be.

    Of the sizes that could match, one of the ends needs least before
    rounding, and any need is more than that.
    """
    low = F.greatest(low, F.ceil(size * SHARE / 100))
    high = F.least(high, F.floor(size * 100 / SHARE))

    def unrounded(other: Column) -> Column:
        return (size + other) * SHARE * 100 - F.greatest(size, other) * SHARE * (100 + SHARE)

    least = F.floor(F.least(unrounded(low), unrounded(high)) / (100 * (100 + SHARE))) + 1
    return F.when(low == high, rare_needed(size, low)).when(low < high, least)


def asked(meetings: DataFrame, sizes: DataFrame, groups: DataFrame) -> DataFrame:
    """print and group of the documents that share enough rare shingles with a group to be similar to a member.

    ``meetings``: print, group, a row for each shared shingle; ``groups``:
    group and the low and high size of its members.
    """
    shares = meetings.groupBy("print", "group").agg(F.count(F.lit(1)).alias("shares"))
    need = least_needed(F.col("size"), F.col("low"), F.col("high"))
    return (shares.join(sizes.select("print", "size"), "print").join(groups, "group")
            .where(F.col("shares") >= need).select("print", "group"))


def asked_across(grouped: DataFrame) -> DataFrame:
    """print and group of the documents that may be similar to a member of an earlier group.

    ``grouped``: shingle, print, size, ties and rest as ``shared`` gives them,
    and the document's group with the low and high size of all its members.

    The first shingle that two similar sets share has enough of both sets
    behind it for all they must share, the second for one less, and so on. So
    only shingles with that much behind them count, and of these a document
    must share FIRST_SHARED with a group, or all that it needs if that is less.
    Edited copies put their own edits first and the text they come from later;
    long texts that have a phrase in common by chance share one shingle, not several.
    """
    alike = Window.partitionBy("shingle")
    placed = grouped.select("*", F.min("group").over(alike).alias("first"), F.max("group").over(alike).alias("last")).where("first < last")
    # The sizes are those of the whole group at each shingle, so that a document needs the same number at all of them.
    present = placed.groupBy("shingle", F.col("group").alias("other")).agg(
        F.min("low").alias("least"), F.max("high").alias("largest"), F.max("ties").alias("most"), F.max("rest").alias("their_rest"))
    need = least_needed(F.col("size"), F.col("least"), F.col("largest"))
    first = F.least(need, F.lit(FIRST_SHARED))
    together = F.ceil((F.col("size") + F.greatest("least", F.ceil(F.col("size") * SHARE / 100))) * SHARE / (100 + SHARE))
    meetings = placed.join(present, "shingle").where("other < group").where(F.least("ties", "most") >= need).where(
        F.least("rest", "their_rest") > together - first)
    return meetings.groupBy("print", F.col("other").alias("group")).agg(
        F.count(F.lit(1)).alias("shares"), F.max(first).alias("first")).where("shares >= first").select("print", "group")


def similar_groups(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: doc_id, n_shingles and component_id, the smallest id reachable by links.

    Texts of fewer than five words have their whole sequence as one shingle.
    Null, empty and blank texts have none and link with nothing, so each is
    its own component. Rows that share an id but not a text are told apart by
    their texts. No link between different sets is missed.
    """
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    surveyed = survey(rows)
    known = surveyed.where("n is null").select("id", "print", "size")
    sizes = stored(known.groupBy("print").agg(F.min("id").alias("id"), F.min("size").alias("size")), "distinct-sets")
    met = shared(rare_shingles(rows, sizes.select("id"), marks(common_shingles(surveyed))))

    def opened(asks: DataFrame, members: DataFrame) -> DataFrame:
        compared = asks.select("print").union(members.select("print")).distinct()
        texts = texts_of(rows, sizes.join(compared, "print", "left_semi").select("id"))
        return stored(open_groups(asks, members, texts), "similar-pairs")

    # Of each shingle's documents the one with most ties leads; those that share enough with it are compared with it.
    leaders = sizes.select(F.col("print").alias("group"), F.col("size").alias("low"), F.col("size").alias("high"))
    asks = stored(asked(met.where("print != leader").select("print", F.col("leader").alias("group")), sizes, leaders), "asked-leaders")
    links = opened(asks, asks.select(F.col("group").alias("print"), "group").distinct())
    # All that hangs together by now is one group, however many leaders it has.
    groups = components(links).withColumnRenamed("node", "print")

    # Shingles that still lie in several groups: documents of the later group ask the earlier ones.
    members = sizes.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))
    spans = sizes.join(groups, "print").groupBy("group").agg(F.min("size").alias("low"), F.max("size").alias("high"))
    grouped = met.drop("leader").join(groups.join(spans, "group"), "print", "left").withColumns(
        {"group": F.coalesce("group", "print"), "low": F.coalesce("low", "size"), "high": F.coalesce("high", "size")})
    asks = stored(asked_across(grouped), "asked-groups")
    more = opened(asks, members.select("print", "group").join(asks.select("group").distinct(), "group", "left_semi"))
    groups = components(links.union(more)).withColumnRenamed("node", "print")

    whole = known.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))
    first = whole.where("size > 0").groupBy("group").agg(F.min("id").alias("component_id"))
    return whole.join(first, "group", "left").select(
        F.col("id").alias("doc_id"), F.col("size").alias("n_shingles"),
        F.when(F.col("size") > 0, F.col("component_id")).otherwise(F.col("id")).alias("component_id"))
