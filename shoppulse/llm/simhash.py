"""Texts alike in most of their wording, found by 64-bit SimHash fingerprints a few bits apart.

Fingerprints form a binary trie that is joined with itself: two nodes go on
together to their children as long as the bits in which they differ stay
within the budget. The trie is walked three times, each time with another
third of the bits on top. Two fingerprints that differ in four bits differ in
one at most within some third, so few nodes meet before the trie gets sparse.
Spark deals out the pairs of upper nodes; a task walks what lies below a pair.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.batches import annotate, raw
from shoppulse.llm.long_texts import parts
from shoppulse.operators.components import components
from shoppulse.settings import job_dir, state_root

SHINGLE_WORDS = 4
SEED = 42
BUDGET = 4
# With the bits turned so far, a third of them is on top; of the budget, TOP_BUDGET may be spent there.
TURNS, TOP_BITS, TOP_BUDGET = (0, 22, 43), 21, 1
# Upper nodes hold about so many fingerprints, and a task walks so many pairs of nodes at once.
NODE, TOGETHER = 1 << 15, 1 << 17
# Two nodes with so few pairs below them are compared leaf by leaf.
FEW = 32


def fingerprint(text: bytes) -> int:
    """The bits set in more than half of the hashes of all shingles; zero without words."""
    from xxhash import xxh64_intdigest

    ones, n = np.zeros(64, np.int64), 0
    for part, own in parts(text.lower(), rb"\x20\x09-\x0D", SHINGLE_WORDS - 1):
        words = part.split()
        begins = len(words) if own == len(part) else len(part[:own].split())
        found = [xxh64_intdigest(b" ".join(words[i : i + SHINGLE_WORDS]), SEED)
                 for i in range(min(begins, len(words) - SHINGLE_WORDS + 1))]
        if found:
            ones += np.unpackbits(np.array(found, np.uint64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, np.int64)
            n += len(found)
    if not n:
        words = text.lower().split()
        return xxh64_intdigest(b" ".join(words), SEED) if words else 0
    return int(np.packbits(2 * ones > n, bitorder="little").view(np.uint64)[0])


def fingerprints(texts: pa.Array) -> pa.Array:
    data, offsets = raw(texts)
    whole = data.tobytes()
    found = [fingerprint(whole[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)]
    return pa.array(np.array(found, np.uint64).view(np.int64))


def turned(prints: np.ndarray, bits: int) -> np.ndarray:
    """The fingerprints with their first ``bits`` bits moved to the end."""
    return prints << np.uint64(bits) | prints >> np.uint64(64 - bits) if bits else prints


def clusters(label: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the clusters of each a and b; a cluster's label is its smallest place."""
    while True:
        one, other = label[a], label[b]
        apart = one != other
        if not apart.any():
            return label
        a, b = a[apart], b[apart]
        np.minimum.at(label, np.maximum(one, other)[apart], np.minimum(one, other)[apart])
        while (label[label] != label).any():
            label = label[label]


def walk(prints: np.ndarray, depth: int) -> np.ndarray:
    """Clusters of sorted distinct fingerprints, whose first ``depth`` bits agree or take two values one bit apart.

    In the second case only links between the two are looked for. A pair of
    nodes whose leaves all hang together already is not walked again.
    """
    n = len(prints)
    label = np.arange(n)
    top = prints >> np.uint64(64 - depth)
    middle = int(np.searchsorted(top, top[-1]))
    first = (0, middle, middle, n, 1) if middle else (0, n, 0, n, 0)
    waiting = [(depth, np.array([first], np.int64))]
    bits = [np.concatenate([[0], np.cumsum(prints >> np.uint64(63 - d) & np.uint64(1), dtype=np.int64)]) for d in range(depth, 64)]
    breaks = None
    while waiting:
        level, pairs = waiting.pop()
        if len(pairs) > TOGETHER:
            waiting += [(level, pairs[TOGETHER:]), (level, pairs[:TOGETHER])]
            continue
        if breaks is None:
            breaks = np.concatenate([[0, 0], np.cumsum(label[1:] != label[:-1])])
        a, a_end, b, b_end, spent = pairs.T
        joined = (label[a] == label[b]) & (breaks[a_end] == breaks[a + 1]) & (breaks[b_end] == breaks[b + 1])
        a, a_end, b, b_end, spent = pairs = pairs[~joined].T
        many = (a_end - a) * (b_end - b)
        few = many <= FEW
        if few.any():
            size = many[few]
            step = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
            wide = np.repeat((b_end - b)[few], size)
            one, other = np.repeat(a[few], size) + step // wide, np.repeat(b[few], size) + step % wide
            near = np.bitwise_count(prints[one] ^ prints[other]) <= BUDGET
            if (label[one[near]] != label[other[near]]).any():
                label, breaks = clusters(label, one[near], other[near]), None
        a, a_end, b, b_end, spent = pairs[:, ~few]
        if not len(a):
            continue
        ones = bits[level - depth]
        a_one, b_one = a_end - (ones[a_end] - ones[a]), b_end - (ones[b_end] - ones[b])
        same = a == b
        below = np.concatenate([
            np.stack([a, a_one, b, b_one, spent]), np.stack([a_one, a_end, b_one, b_end, spent]),
            np.stack([a, a_one, b_one, b_end, spent + 1]), np.stack([a_one, a_end, b, b_one, spent + 1])[:, ~same]], axis=1).T
        allowed = TOP_BUDGET if level < TOP_BITS else BUDGET
        full = (below[:, 0] < below[:, 1]) & (below[:, 2] < below[:, 3]) & (below[:, 4] <= allowed)
        waiting.append((level + 1, below[full]))
    return label


def near_links(prints: DataFrame, number: int) -> DataFrame:
    """a, b: links that join all fingerprints (the one column, without repeats) at most BUDGET bits apart."""
    depth = min(max(1, (number // NODE).bit_length()), TOP_BITS - 1)
    flips = np.array([0, *(1 << i for i in range(depth))], np.uint64)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = batch.column(0).to_numpy().view(np.uint64)
            for turn, shift in enumerate(TURNS):
                node = turned(held, shift) >> np.uint64(64 - depth)
                other = node[:, None] ^ flips
                low, high = np.minimum(node[:, None], other), np.maximum(node[:, None], other)
                pair = ((np.uint64(turn) << np.uint64(depth) | low) << np.uint64(depth) | high).ravel()
                order = np.argsort(pair, kind="stable")
                pairs, start = np.unique(pair[order], return_index=True)
                sent = np.repeat(held, len(flips))[order]
                blocks = [part.tobytes() for part in np.split(sent, start[1:])]
                yield pa.RecordBatch.from_arrays([pa.array(pairs.view(np.int64)), pa.array(blocks, pa.binary())], ["pair", "block"])

    def join(group: pa.Table) -> pa.Table:
        held = np.frombuffer(b"".join(group.column("block").to_pylist()), np.uint64)
        pair = group.column("pair")[0].as_py()
        shift = TURNS[pair >> 2 * depth]
        tops = {pair >> depth & (1 << depth) - 1, pair & (1 << depth) - 1}
        rows = np.sort(turned(held, shift))
        if len(rows) and len(tops) == 2 and rows[0] >> np.uint64(64 - depth) == rows[-1] >> np.uint64(64 - depth):
            rows = rows[:0]
        label = walk(rows, depth) if len(rows) else np.zeros(0, np.int64)
        linked = np.flatnonzero(label != np.arange(len(rows)))
        back = turned(rows, (64 - shift) % 64).view(np.int64)
        return pa.table({"a": back[linked], "b": back[label[linked]]})

    return prints.mapInArrow(deal, "pair long, block binary").groupBy("pair").applyInArrow(join, "a long, b long")


def near_copies(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """For each row of ``docs``: doc_id, fingerprint (16 hex digits) and component_id, the smallest id reachable by links.

    Words part at white space, A to Z count as a to z, and a shingle has
    SHINGLE_WORDS words; a shorter text is one shingle. Texts without words,
    null ones included, have fingerprint zero and link like any other.
    """
    spark = docs.sparkSession
    state_root(spark)
    folder = job_dir(spark, "simhash")
    rows = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    annotate(rows, F.col("text"), "print", "long", lambda: fingerprints, ["doc_id"]).write.parquet(f"{folder}/prints")
    known = spark.read.parquet(f"{folder}/prints")
    known.groupBy("print").agg(F.min("doc_id").alias("first")).write.parquet(f"{folder}/distinct")
    distinct = spark.read.parquet(f"{folder}/distinct")
    groups = components(near_links(distinct.select("print"), distinct.count())).withColumnRenamed("node", "print")
    named = distinct.join(groups, "print", "left").withColumn("group", F.coalesce("group", "print"))
    first = named.groupBy("group").agg(F.min("first").alias("component_id"))
    found = named.join(first, "group").select("print", "component_id")
    return known.join(found, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
