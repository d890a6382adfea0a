"""Score texts with a context tree over bytes, mixed by context-tree weighting.

The model codes a text as its words in lower case with single spaces between
them and one end mark. Each next byte is decomposed into binary decisions; each
decision has a Krichevsky-Trofimov estimate in every context from no byte to
the last DEPTH bytes, and the tree weights say how far to trust each depth.
All training bytes are counted and every context is kept, however rare. The
nodes of the tree are weighed in tasks that each hold whole subtrees, by the
two bytes before the coded one; only the contexts of one byte and of none meet
in one place. The most frequent sequences travel to the texts with their cost,
the others are joined.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoppulse.llm.batches import annotate, raw, slices
from shoppulse.llm.words import BLANK, LOWER, Places, Words, mix, places, split
from shoppulse.settings import job_dir, state_root

DEPTH = 5
# So many of the most frequent words and byte sequences are looked up in each task; the rest are joined.
COMMON_WORDS = 1 << 19
COMMON_GRAMS = 1 << 20
# A task weighs whole subtrees of about so many byte sequences at once.
PART = 1 << 17
# A task hands its counts on when it holds so many.
HELD_COUNTS = 2_000_000
END = 10


class Counts(NamedTuple):
    """Words by fingerprint and byte contexts, counted over the training texts."""

    rows: DataFrame  # kind (0 bytes, 1 words), key, n
    tokens: int
    distinct: int


def stream(data: np.ndarray, offsets: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The texts as coded, one after another, and where each begins (one more at the end)."""
    keep = ~BLANK[data]
    later = np.ones(len(words.start), bool)
    later[words.first[:-1][np.diff(words.first) > 0]] = False
    keep[words.start[later] - 1] = True
    out = LOWER[data[keep]]
    out[BLANK[out]] = 0x20
    ends = np.append(0, np.cumsum(keep))[offsets[1:]]
    out = np.insert(out, ends, END)
    return out, np.append(0, ends + np.arange(1, len(ends) + 1))


def before(out: np.ndarray, starts: np.ndarray, distance: int) -> np.ndarray:
    """The byte so many places earlier; before a text's start there are only end marks."""
    earlier = np.empty_like(out)
    earlier[distance:] = out[: len(out) - distance]
    for i in range(distance):
        head = starts[:-1] + i
        earlier[head[head < starts[1:]]] = END
    return earlier


def grams(data: np.ndarray, offsets: np.ndarray, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each byte as coded, in the lowest place, with the DEPTH before it, the nearest first; and where each text begins."""
    out, starts = stream(data, offsets, words)
    gram = out.astype(np.uint64)
    for d in range(1, DEPTH + 1):
        gram |= before(out, starts, d).astype(np.uint64) << np.uint64(8 * d)
    return gram, starts


def _tally(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    keys, n = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.argsort(keys, kind="stable")
    keys, n = keys[order], n[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
    return keys[first], np.add.reduceat(n, first) if len(first) else n


def count(docs: DataFrame, text: str = "text") -> Counts:
    """Count words and byte contexts of all ``docs``; null texts count as empty ones, with an end mark alone."""
    state_root(docs.sparkSession)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list] = {0: [], 1: []}

        def given(kind: int) -> pa.RecordBatch:
            keys, n = _tally(held[kind])
            held[kind] = []
            return pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(n), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(n)], ["kind", "key", "n"])

        for batch in batches:
            for part in slices(batch):
                data, offsets = raw(part.column(0))
                words = split(data, offsets)
                held[0].append(np.unique(grams(data, offsets, words)[0], return_counts=True))
                held[1].append(np.unique(words.hash, return_counts=True))
                for kind in (0, 1):
                    if sum(len(k) for k, _ in held[kind]) > HELD_COUNTS:
                        held[kind] = [_tally(held[kind])]
                        if len(held[kind][0][0]) > HELD_COUNTS // 2:
                            yield given(kind)
        yield from (given(kind) for kind in (0, 1) if held[kind])

    texts = docs.select(F.coalesce(F.col(text), F.lit("")).alias("text"))
    rows = texts.mapInArrow(work, "kind int, key long, n long").groupBy("kind", "key").agg(F.sum("n").alias("n")).checkpoint()
    sums = {r.kind: r for r in rows.groupBy("kind").agg(F.sum("n").alias("n"), F.count("key").alias("keys")).collect()}
    ends = rows.where((F.col("kind") == 0) & (F.col("key").bitwiseAND(255) == END)).agg(F.sum("n")).first()[0] or 0
    words = sums.get(1)
    return Counts(rows, (words.n if words else 0) + ends, (words["keys"] if words else 0) + (ends > 0))


def log_gamma(x: np.ndarray) -> np.ndarray:
    """Stirling's series after eight steps of the recurrence; exact to about 1e-11."""
    shift = sum(np.log(x + i) for i in range(8))
    y = x + 8
    return (y - 0.5) * np.log(y) - y + 0.5 * np.log(2 * np.pi) + 1 / (12 * y) - 1 / (360 * y**3) - shift


# Most counts are small and come up again and again.
_SMALL = np.arange(1 << 12)
_HALF, _WHOLE = log_gamma(_SMALL + 0.5), log_gamma(_SMALL + 1.0)


def looked_up(n: np.ndarray, table: np.ndarray, more: float) -> np.ndarray:
    """log_gamma(n + more) of whole numbers, from the table where it reaches."""
    out = table[np.minimum(n, len(table) - 1)]
    large = n >= len(table)
    out[large] = log_gamma(n[large] + more)
    return out


def weigh(node: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None, depths: range) -> tuple[list, tuple]:
    """Weigh decisions from the deepest contexts up.

    A node is a context and, in its lowest byte, one of the binary decisions
    after it, with how often that went to 0 and to 1 and the log probability
    ``below`` of its longer contexts. Returns for each depth the trust in it,
    its estimate of a 1 and the place of each node one depth above; and the
    nodes above the last depth with the same sums.
    """
    levels = []
    for d in depths:
        own = (looked_up(zeros, _HALF, 0.5) + looked_up(ones, _HALF, 0.5) - looked_up(zeros + ones, _WHOLE, 1.0) - np.log(np.pi))
        both = own if below is None else np.logaddexp(own, below) - np.log(2)
        trust = np.ones(len(own)) if below is None else np.exp(own - np.log(2) - both)
        shorter = (node >> 8 & (1 << 8 * max(d - 1, 0)) - 1) << 8 | node & 255
        node, above = np.unique(shorter, return_inverse=True)
        levels.append((trust, (ones + 0.5) / (zeros + ones + 1), above))
        zeros, ones = (np.bincount(above, n, len(node)).astype(np.int64) for n in (zeros, ones))
        below = np.bincount(above, both, len(node))
    return levels, (node, zeros, ones, below)


def mixed(levels: list, chance: np.ndarray, left: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Go down again: the chance of a 1 at each node, from all depths by their trust, and the trust left for deeper ones."""
    for trust, guess, above in reversed(levels):
        chance, left = chance[above] + left[above] * trust * guess, left[above] * (1 - trust)
    return chance, left


def subtrees(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Rows in order of their column root, joined to frames that hold all rows of each root."""
    held, size = [], 0
    for frame in frames:
        held.append(frame)
        size += len(frame)
        if size >= PART and frame["root"].iloc[-1] != held[0]["root"].iloc[0]:
            rows = pd.concat(held)
            cut = int(np.searchsorted(rows["root"], rows["root"].iloc[-1]))
            yield rows[:cut]
            held, size = [rows[cut:]], len(rows) - cut
    if size:
        yield pd.concat(held)


def costs(counted: DataFrame) -> DataFrame:
    """key, n and bits: what the last byte of each sequence costs after those before it.

    ``counted``: key and n, each key once. Sequences that were never seen have
    n = 0; they change no other's cost.
    """
    seen = [r[0] for r in counted.where("n > 0").select(F.col("key").bitwiseAND(255)).distinct().collect()]
    seen = np.union1d(seen, [END]).astype(int)
    # Bytes that never occurred share the last code evenly.
    code = np.full(256, len(seen))
    code[seen] = np.arange(len(seen))
    step = np.arange(len(seen).bit_length())
    rest = len(step) - step

    def decisions(rows: pd.DataFrame) -> tuple[np.ndarray, np.ndarray, list, tuple]:
        """The weighed nodes of contexts of two bytes and more, and where each sequence's decisions are among the deepest."""
        key, n = rows["key"].to_numpy(), rows["n"].to_numpy()[:, None]
        symbol = code[key & 255][:, None]
        ones = symbol >> rest - 1 & 1
        node, at = np.unique((key >> 8 << 8)[:, None] | (1 << step) - 1 + (symbol >> rest), return_inverse=True)
        at = at.reshape(ones.shape)
        sums = [np.bincount(at.ravel(), (n * x).ravel(), len(node)).astype(np.int64) for x in (1 - ones, ones)]
        return at, ones, *weigh(node, *sums, None, range(DEPTH, 1, -1))

    def climb(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in subtrees(frames):
            yield pd.DataFrame(dict(zip(("node", "zeros", "ones", "below"), decisions(rows)[3], strict=True)))

    root = F.shiftright("key", 8).bitwiseAND(0xFFFF).alias("root")
    dealt = counted.select("key", "n", root).repartition("root").sortWithinPartitions("root")
    # At most 255 decisions after each of 256 bytes.
    top = dealt.mapInPandas(climb, "node long, zeros long, ones long, below double").groupBy("node").agg(
        *[F.sum(c).alias(c) for c in ("zeros", "ones", "below")]).orderBy("node").toArrow()
    nodes, *sums = (c.to_numpy() for c in top.columns)
    levels, (first, *_) = weigh(nodes, *sums, range(1, -1, -1))
    sent = counted.sparkSession.sparkContext.broadcast((nodes, *mixed(levels, np.zeros(len(first)), np.ones(len(first)))))

    def spell(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nodes, chance, left = sent.value
        for rows in subtrees(frames):
            at, ones, levels, (first, *_) = decisions(rows)
            place = np.searchsorted(nodes, first)
            one = np.clip(mixed(levels, chance[place], left[place])[0], 1e-9, 1 - 1e-9)[at]
            bits = -np.log2(np.where(ones, one, 1 - one)).sum(1)
            bits[code[rows["key"] & 255] == len(seen)] += np.log2(max(256 - len(seen), 1))
            yield pd.DataFrame({"key": rows["key"], "n": rows["n"], "bits": bits})

    return dealt.mapInPandas(spell, "key long, n long, bits double")


def least_common(rows: DataFrame, most: int) -> int:
    """The count from which on a key of ``rows`` is one of the ``most`` most frequent."""
    # Few keys are frequent: one row for each different count, added up from the top.
    steps = rows.groupBy("n").count().select(
        "n", F.sum("count").over(Window.orderBy(F.desc("n"))).alias("keys")).where(F.col("keys") <= most)
    return steps.agg(F.min("n")).first()[0] or 1 << 62


def looked_for(rows: DataFrame, value: str) -> tuple[np.ndarray, np.ndarray]:
    """The keys of ``rows`` in order, spread evenly, and the value of each."""
    table = rows.select("key", value).toArrow()
    keys = mix(table["key"].to_numpy().view(np.uint64))
    order = np.argsort(keys)
    return keys[order], table[value].to_numpy()[order]


def measure(texts: pa.Array, common: Places, bits: np.ndarray, words_: Places, times: np.ndarray, end: float) -> list[dict]:
    """What a task can say of each text, and its words and byte sequences that are not common, to be joined."""
    data, offsets = raw(texts)
    words = split(data, offsets)
    gram, starts = grams(data, offsets, words)
    at = common.find(mix(gram))
    cost = np.add.reduceat(np.where(at >= 0, np.append(bits, 0)[at], 0), starts[:-1], dtype=float)
    missing = np.flatnonzero(at < 0)
    others, parts = gram[missing].view(np.int64), np.searchsorted(missing, starts)
    owner, at = words.owner(), words_.find(mix(words.hash))
    known = at >= 0
    logs = np.bincount(owner[known], np.log10(times[at[known]] + 1.0), len(texts))
    hits = np.bincount(owner[known], minlength=len(texts))
    n, rare = np.diff(words.first), words.hash.view(np.int64)[~known]
    cuts = np.searchsorted(owner[~known], np.arange(len(texts) + 1))
    return [{"n_tokens": int(n[i]) + 1, "n_known": int(hits[i]) + (end > 0), "logs": float(logs[i] + end), "bits": float(cost[i]),
             "bytes": int(starts[i + 1] - starts[i]), "words": rare[cuts[i] : cuts[i + 1]],
             "grams": others[parts[i] : parts[i + 1]]} for i in range(len(texts))]


def score_texts(docs: DataFrame, counts: Counts, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: doc_id, n_tokens, n_known, base_score, score and bits_per_byte.

    ``score`` is the tree's log10 probability of the text, ``base_score`` that of
    its words taken alone with one added to each count. Null and empty texts
    are one end mark. Repeated rows are scored each time. If nothing was
    counted, every byte costs about eight bits and no word is known.
    """
    spark = docs.sparkSession
    counted, words = (counts.rows.where(F.col("kind") == k).select("key", "n") for k in (0, 1))
    least, least_gram = least_common(words, COMMON_WORDS), least_common(counted, COMMON_GRAMS)
    ends = counted.where(F.col("key").bitwiseAND(255) == END).agg(F.sum("n")).first()[0] or 0
    sent = spark.sparkContext.broadcast((*looked_for(costs(counted).where(F.col("n") >= least_gram), "bits"),
                                         *looked_for(words.where(F.col("n") >= least), "n"), float(np.log10(ends + 1))))

    def function():
        common, bits, known, times, end = sent.value
        return partial(measure, common=places(common), bits=bits, words_=places(known), times=times, end=end)

    kind = "struct<n_tokens: long, n_known: long, logs: double, bits: double, bytes: long, words: array<long>, grams: array<long>>"
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.xxhash64(text).alias("print"))
    told, store = annotate(rows, F.col("text"), "told", kind, function, ["doc_id", "print"], 1 << 20), job_dir(spark, "likelihood")
    told.write.parquet(store)
    told = spark.read.schema(told.schema).parquet(store)

    # Sequences that were never counted have a cost too.
    asked = told.select(F.explode("told.grams").alias("key"), F.lit(0).cast("long").alias("n")).distinct()
    cost = costs(counted.union(asked).groupBy("key").agg(F.sum("n").alias("n"))).where(F.col("n") < least_gram)
    rare = words.where(F.col("n") < least).select(F.lit(1).alias("kind"), "key", F.log10(F.col("n") + 1).alias("value")).union(
        cost.select(F.lit(0), "key", "bits"))

    # One row for the document itself, and one for each rare word and sequence.
    def keys(kind: int, values: Column) -> Column:
        return F.transform(values, lambda k: F.struct(F.lit(kind).alias("kind"), k.alias("key")))

    each = told.select("doc_id", "print", F.struct("told.n_tokens", "told.n_known", "told.logs", "told.bits", "told.bytes").alias("own"),
                       F.inline(F.concat(keys(2, F.array("print")), keys(1, F.col("told.words")), keys(0, F.col("told.grams")))))
    each = each.withColumn("own", F.when(F.col("kind") == 2, F.col("own")))

    def total(kind: int) -> Column:
        return F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("value"))), F.lit(0.0))

    sums = each.join(rare, ["kind", "key"], "left").groupBy("doc_id", "print").agg(
        F.max("own").alias("own"), F.count("own").alias("rows"), total(1).alias("logs"), total(0).alias("bits"),
        F.count(F.when(F.col("kind") == 1, F.col("value"))).alias("known"))
    size, bits = float(np.log10(counts.tokens + counts.distinct + 1)), F.col("own.bits") + F.col("bits") / F.col("rows")
    return sums.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(
        "doc_id", "own.n_tokens", (F.col("own.n_known") + F.col("known") / F.col("rows")).cast("long").alias("n_known"),
        (F.col("own.logs") + F.col("logs") / F.col("rows") - F.col("own.n_tokens") * size).alias("base_score"),
        (-bits * float(np.log10(2))).alias("score"), (bits / F.col("own.bytes")).alias("bits_per_byte"))
