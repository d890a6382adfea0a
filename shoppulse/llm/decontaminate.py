"""Find benchmark passages in documents with a full-text index of each shard of documents.

A shard is a batch of documents. Its words become symbols, its suffixes are
sorted, and the Burrows-Wheeler transform goes into a wavelet matrix of packed
bits. All benchmark phrases are then searched backwards at once by ranks, and
their places follow from sampled suffix positions. Only stretches of benchmark
words at least as long as the shortest phrase are indexed: no phrase can occur
elsewhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from shoppulse.llm.batches import annotate, raw
from shoppulse.llm.words import ALPHANUMERIC, places, split

WINDOW_WORDS = 13
# A document counts as contaminated when at least one word in so many is hit.
HIT_SHARE = 20
# Benchmark words sent to the executors at once; a longer benchmark takes several passes.
BLOCK_WORDS = 1_000_000
# Every so many positions of a shard the index stores where a suffix begins.
SAMPLE = 16

REPORT = "struct<n_words: long, n_hit: long, items: array<string>, spans: array<struct<start: int, end: int>>>"


class Phrases(NamedTuple):
    """Distinct windows of benchmark items. ``vocabulary``: sorted word fingerprints, the symbol is the place plus 2."""

    vocabulary: np.ndarray
    symbols: np.ndarray  # a row for each window, padded with 0 at the front
    length: np.ndarray
    items: list[list[str]]  # the items of each window


def phrases(items: list[Row], window: int) -> Phrases:
    """All runs of ``window`` words of the items; a shorter item is one run."""
    data, offsets = raw(pa.array([r.text or "" for r in items], pa.string()))
    words = split(data, offsets, ALPHANUMERIC)
    vocabulary, symbol = np.unique(words.hash, return_inverse=True)
    found: dict[tuple[int, ...], set[str]] = {}
    for row, a, b in zip(items, words.first, words.first[1:], strict=False):
        for i in range(a, max(b - window, a) + 1 if b > a else a):
            found.setdefault(tuple(symbol[i : min(i + window, b)] + 2), set()).add(str(row.item_id))
    table = np.zeros((len(found), window), np.int64)
    for k, phrase in enumerate(found):
        table[k, window - len(phrase) :] = phrase
    return Phrases(vocabulary, table, np.array([*map(len, found)], np.int64), [sorted(x) for x in found.values()])


class WaveletMatrix:
    """Ranks of symbols in a sequence, a packed bit vector for each bit of a symbol."""

    def __init__(self, sequence: np.ndarray, bits: int) -> None:
        self.size, self.levels = len(sequence), []
        for bit in reversed(range(bits)):
            ones = (sequence >> bit & 1).astype(bool)
            packed = np.packbits(np.pad(ones, (0, 64 - len(ones) % 64)), bitorder="little").view(np.uint64)
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed), dtype=np.int64)])
            zeros = len(ones) - int(before[-1])
            self.levels.append((bit, packed, before, zeros))
            sequence = np.concatenate([sequence[~ones], sequence[ones]])

    @staticmethod
    def _ones(packed: np.ndarray, before: np.ndarray, at: np.ndarray) -> np.ndarray:
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        return before[word] + np.bitwise_count(packed[word] & ((np.uint64(1) << rest) - np.uint64(1)))

    def rank(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before each place."""
        start = np.zeros_like(at)
        for bit, packed, before, zeros in self.levels:
            one = (symbol >> bit & 1).astype(bool)
            a, b = self._ones(packed, before, start), self._ones(packed, before, at)
            start, at = np.where(one, zeros + a, start - a), np.where(one, zeros + b, at - b)
        return at - start

    def symbol(self, at: np.ndarray) -> np.ndarray:
        """The symbol at each place."""
        out = np.zeros_like(at)
        for bit, packed, before, zeros in self.levels:
            one = (packed[at >> 6] >> (at & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
            ones = self._ones(packed, before, at)
            out |= one.astype(np.int64) << bit
            at = np.where(one, zeros + ones, at - ones)
        return out


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Where the suffixes begin, in sorted order: prefixes are compared by doubled lengths until all differ."""
    rank, step, n = text, 1, len(text)
    while True:
        _, rank = np.unique(rank, return_inverse=True)
        if rank.max() == n - 1:
            return np.argsort(rank)
        later = np.zeros(n, np.int64)
        later[: n - step] = rank[step:] + 1 if step < n else 0
        rank, step = rank * (n + 1) + later, 2 * step


class FullTextIndex:
    """FM-index of a sequence of symbols from 1 up; 0 ends it."""

    def __init__(self, sequence: np.ndarray) -> None:
        text = np.append(sequence, 0)
        order = suffix_order(text)
        self.size, bits = len(text), int(text.max()).bit_length()
        self.ranks = WaveletMatrix(text[order - 1], bits)
        self.first = np.searchsorted(np.sort(text), np.arange(int(text.max()) + 2))
        sampled = order % SAMPLE == 0
        self.sampled, self.places, self.number = sampled, order[sampled], np.cumsum(sampled) - 1

    def search(self, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
        """First and last row of the suffixes that begin with each phrase."""
        low, high = np.zeros(len(phrases.length), np.int64), np.full(len(phrases.length), self.size)
        for column in phrases.symbols.T[::-1]:
            live = np.flatnonzero((column > 0) & (low < high))
            known = column[live] < len(self.first) - 1
            high[live[~known]] = low[live[~known]]
            live = live[known]
            symbol = column[live]
            base = self.first[symbol]
            low[live], high[live] = base + self.ranks.rank(symbol, low[live]), base + self.ranks.rank(symbol, high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Where the suffixes of these rows begin: step back to the next sampled one."""
        rows, steps = rows.copy(), np.zeros(len(rows), np.int64)
        open_ = np.flatnonzero(~self.sampled[rows])
        while len(open_):
            symbol = self.ranks.symbol(rows[open_])
            rows[open_] = self.first[symbol] + self.ranks.rank(symbol, rows[open_])
            steps[open_] += 1
            open_ = open_[~self.sampled[rows[open_]]]
        return self.places[self.number[rows]] + steps


def report(texts: pa.Array, known: Phrases) -> list[dict]:
    """For each text its words, the words hit, the items found and the hit spans, in words."""
    words = split(*raw(texts), ALPHANUMERIC)
    counts = np.diff(words.first)
    out = [{"n_words": int(n), "n_hit": 0, "items": [], "spans": []} for n in counts]
    if not len(known.vocabulary) or not len(words.hash):
        return out
    at = places(known.vocabulary).find(words.hash)
    match = at >= 0
    owner = words.owner()
    # Stretches of benchmark words within a text.
    fresh = np.append(True, (match[1:] != match[:-1]) | (owner[1:] != owner[:-1]))
    stretch = np.cumsum(fresh) - 1
    long = match & (np.bincount(stretch)[stretch] >= known.length.min())
    if not long.any():
        return out
    place, part = np.flatnonzero(long), stretch[long]
    gap = np.append(0, np.cumsum(part[1:] != part[:-1]))
    sequence = np.ones(len(place) + int(gap[-1]), np.int64)
    to = np.arange(len(place)) + gap
    sequence[to] = at[place] + 2
    back = np.zeros(len(sequence), np.int64)
    back[to] = place

    index = FullTextIndex(sequence)
    low, high = index.search(known)
    times = np.maximum(high - low, 0)
    which = np.repeat(np.arange(len(times)), times)
    rows = np.arange(int(times.sum())) - np.repeat(np.cumsum(times) - times, times) + low[which]
    start = back[index.locate(rows)]
    edge = np.zeros(len(owner) + 1, np.int64)
    np.add.at(edge, start, 1)
    np.add.at(edge, start + known.length[which], -1)
    hit = np.cumsum(edge[:-1]) > 0
    begins = np.flatnonzero(hit & np.append(True, ~hit[:-1] | (owner[1:] != owner[:-1])))
    ends = np.flatnonzero(hit & np.append(~hit[1:] | (owner[1:] != owner[:-1]), True)) + 1
    for a, b in zip(begins.tolist(), ends.tolist(), strict=True):
        text = out[owner[a]]
        text["n_hit"] += b - a
        text["spans"].append({"start": a - int(words.first[owner[a]]), "end": b - int(words.first[owner[a]])})
    found: dict[int, set[str]] = {}
    for text, phrase in np.unique(np.stack([owner[start], which]), axis=1).T.tolist():
        found.setdefault(text, set()).update(known.items[phrase])
    for text, items in found.items():
        out[text]["items"] = sorted(items)
    return out


def blocks(benchmark: DataFrame, item_id: str, text: str) -> Iterator[list[Row]]:
    """The benchmark's items in blocks of bounded size; the driver holds one at a time."""
    block, size = [], 0
    for row in benchmark.select(F.col(item_id).alias("item_id"), F.col(text).alias("text")).toLocalIterator():
        block.append(row)
        size += len(row.text or "") // 2
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    yield block


def find_passages(docs: DataFrame, benchmark: DataFrame, carry: list[str], text: str = "text", item_id: str = "item_id",
                  window: int = WINDOW_WORDS, name: str = "passages") -> DataFrame:
    """The columns ``carry`` of ``docs`` and a struct ``name``: n_words, n_hit, items and spans (in words) of each row.

    Words are runs of letters, digits and characters outside ASCII, in lower
    case. A word is hit when it lies in an occurrence of ``window`` consecutive
    words of an item, or of all words of a shorter one. Null and empty texts
    have no words and no hits; items without words never occur; an id that
    several items share stands for all of them. Repeated rows are reported
    each time, and nothing is shuffled.
    """
    sent = [docs.sparkSession.sparkContext.broadcast(tuple(phrases(b, window))) for b in blocks(benchmark, item_id, text)]
    out = docs
    for number, block in enumerate(sent):
        last = number == len(sent) - 1
        columns = [*carry, *([] if last or text in carry else [text]), *([f"{name}_{number - 1}"] if number else [])]
        out = annotate(out, F.col(text), name if len(sent) == 1 else f"{name}_{number}", REPORT,
                               lambda block=block: partial(report, known=Phrases(*block.value)), columns)
        if number:
            out = out.withColumn(f"{name}_{number}", _union(F.col(f"{name}_{number - 1}"), F.col(f"{name}_{number}")))
            out = out.drop(f"{name}_{number - 1}")
    return out if len(sent) == 1 else out.withColumnRenamed(f"{name}_{len(sent) - 1}", name)


def _union(a: Column, b: Column) -> Column:
    """Two reports of one text as one: spans that touch or overlap are joined."""
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def add(done: Column, span: Column) -> Column:
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        touches = (F.size(done) > 0) & (last["end"] >= span["start"])
        return F.when(touches, F.concat(F.slice(done, 1, F.greatest(F.size(done) - 1, F.lit(0))), F.array(joined))).otherwise(
            F.concat(done, F.array(span)))

    spans = F.aggregate(F.array_sort(F.concat(a["spans"], b["spans"])), empty, add)
    hit = F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    items = F.array_sort(F.array_union(a["items"], b["items"]))
    return F.struct(a["n_words"].alias("n_words"), hit.alias("n_hit"), items.alias("items"), spans.alias("spans"))


def contaminated(found: Column) -> Column:
    """Whether enough of a document's words are hit."""
    return (found["n_hit"] > 0) & (found["n_hit"] * HIT_SHARE >= found["n_words"])

