"""Quality classifier: ridge regression on random Fourier features of document statistics.

The features approximate a Gaussian kernel. Partitions sum their share of the
normal equations, the driver solves them, and isotonic regression on rows kept
out of the fit turns raw scores into the share of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.batches import annotate, raw
from shoppulse.llm.words import split
from shoppulse.settings import state_root

# At most about so many labelled rows, chosen by a hash of their id, fit the model.
FIT_ROWS = 40_000
FIT_PARTITIONS = 16
FEATURES = 256
RIDGE = 1e-3
# One labelled row in so many calibrates the scores and stays out of the regression.
CALIBRATION_PART = 4
REJECT_BELOW = 0.3

# Bytes that tell prose from noise; the rest of ASCII and everything outside it are classes too.
CLASSES = ["abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", " \t", "\n\r", ".", ",", "!", "?",
           "|", "#$%&*", "\"'()[]", "<>{}=/\\_", "-:;@+~^`"]
CLASS = np.full(256, len(CLASSES), np.int64)
CLASS[128:] = len(CLASSES) + 1
for _k, _chars in enumerate(CLASSES):
    CLASS[np.frombuffer(_chars.encode(), np.uint8)] = _k
WIDTH = len(CLASSES) + 2
STATISTICS = WIDTH + 6


class Model(NamedTuple):
    mean: np.ndarray
    scale: np.ndarray
    directions: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    raw_scores: np.ndarray
    shares: np.ndarray


def statistics(texts: pa.Array) -> np.ndarray:
    """A row of numbers for each text: shares of byte classes, size, word lengths and repetition."""
    data, offsets = raw(texts)
    n, size = len(texts), np.diff(offsets)
    owner = np.repeat(np.arange(n) * WIDTH, size)
    shares = np.bincount(owner + CLASS[data], minlength=n * WIDTH).reshape(n, WIDTH) / np.maximum(size, 1)[:, None]
    words = split(data, offsets)
    count, of = np.diff(words.first), words.owner()
    each = np.maximum(count, 1)
    order = np.lexsort((words.hash, of))
    again = (words.hash[order][1:] == words.hash[order][:-1]) & (of[order][1:] == of[order][:-1])
    stutter = (words.hash[1:] == words.hash[:-1]) & (of[1:] == of[:-1])
    length = (words.end - words.start).astype(float)
    tally = partial(np.bincount, minlength=n)
    mean = tally(of, length) / each
    spread = np.sqrt(np.maximum(tally(of, length**2) / each - mean**2, 0))
    more = [np.log1p(size), np.log1p(mean), np.log1p(spread), tally(of[1:][again]) / each, tally(of[1:][stutter]) / each,
            np.log1p(shares[:, 4] * size * 20 / each)]
    return np.column_stack([np.sqrt(shares), *more])


def features(rows: np.ndarray, model: Model) -> np.ndarray:
    waves = np.cos((rows - model.mean) / model.scale @ model.directions + model.phases) * np.sqrt(2 / FEATURES)
    return np.column_stack([waves, np.ones(len(rows))])


def isotonic(x: np.ndarray, good: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Non-decreasing shares of good rows along x (pool adjacent violators), as points to interpolate between."""
    pools: list[list[float]] = []
    for a, g, c in sorted(zip(x.tolist(), good.tolist(), count.tolist(), strict=True)):
        pools.append([a * c, g, c])
        while len(pools) > 1 and pools[-2][1] * pools[-1][2] >= pools[-1][1] * pools[-2][2]:
            last = pools.pop()
            pools[-1] = [p + q for p, q in zip(pools[-1], last, strict=True)]
    return np.array([p[0] / p[2] for p in pools]), np.array([p[1] / p[2] for p in pools])


def _summed(rows: DataFrame, function) -> list[np.ndarray]:
    """The sums over partitions of the arrays that ``function`` makes of (statistics, labels)."""

    def work(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for f in frames:
            if len(f):
                made = function(np.stack(f["statistics"]), f["label"].to_numpy(float))
                total = made if total is None else [a + b for a, b in zip(total, made, strict=True)]
        if total is not None:
            yield pd.DataFrame({"part": range(len(total)), "sums": [np.ravel(x) for x in total]})

    out: dict[int, np.ndarray] = {}
    for r in rows.mapInPandas(work, "part int, sums array<double>").toLocalIterator():
        out[r.part] = out.get(r.part, 0) + np.array(r.sums)
    return [out[k] for k in sorted(out)]


def fit(docs: DataFrame, labels: DataFrame, label: str = "quality", doc_id: str = "doc_id", text: str = "text",
        seed: int = 3) -> Model | float:
    """Learn from the rows of ``docs`` that ``labels`` marks 0 or 1; null labels are skipped.

    With fewer than two kinds of label there is nothing to tell apart, and
    the result is the score that every document gets: that label, or 0.5.
    """
    state_root(docs.sparkSession)
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("id")).agg(F.max(label).alias("label"))
    part = min(1.0, FIT_ROWS / max(labels.count(), 1))
    chosen = known.where(F.pmod(F.xxhash64(F.lit(seed), "id"), F.lit(1_000_000)) < int(part * 1_000_000))
    found = docs.select(F.col(doc_id).alias("id"), F.col(text).alias("text")).join(F.broadcast(chosen), "id")
    sample = annotate(found, F.col("text"), "statistics", "array<double>", lambda: lambda t: list(statistics(t)),
                      ["id", "label"]).repartition(FIT_PARTITIONS, "id").checkpoint()
    calibrates = F.pmod(F.xxhash64(F.lit(seed + 1), "id"), F.lit(CALIBRATION_PART)) == 0
    sums = _summed(sample, lambda x, y: [np.array([len(y), y.sum()]), x.sum(0), (x**2).sum(0)])
    if not sums or sums[0][1] in (0, sums[0][0]):
        return float(sums[0][1] / sums[0][0]) if sums else 0.5
    n, mean = sums[0][0], sums[1] / sums[0][0]
    scale = np.sqrt(np.maximum(sums[2] / n - mean**2, 0)) + 1e-3
    chance = np.random.default_rng(seed)
    model = Model(mean, scale, chance.normal(0, 1 / np.sqrt(STATISTICS), (STATISTICS, FEATURES)),
                  chance.uniform(0, 2 * np.pi, FEATURES), np.zeros(FEATURES + 1), np.zeros(0), np.zeros(0))

    def equations(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        z = features(x, model)
        return [z.T @ z, z.T @ y]

    gram, target = _summed(sample.where(~calibrates), equations) or [np.zeros((FEATURES + 1) ** 2), np.zeros(FEATURES + 1)]
    gram = gram.reshape(FEATURES + 1, -1)
    model = model._replace(weights=np.linalg.solve(gram + RIDGE * n * np.eye(FEATURES + 1) / FEATURES, target))

    def bins(x: np.ndarray, y: np.ndarray) -> list[np.ndarray]:
        at = np.clip((features(x, model) @ model.weights + 1) * 1000, 0, 2999).astype(int)
        return [np.bincount(at, minlength=3000), np.bincount(at, y, minlength=3000)]

    count, good = _summed(sample.where(calibrates), bins) or [np.ones(3000), np.linspace(0, 1, 3000)]
    there = count > 0
    points = isotonic((np.arange(3000)[there] + 0.5) / 1000 - 1, good[there], count[there])
    return model._replace(raw_scores=points[0], shares=points[1])


def score(texts: pa.Array, model: Model | float) -> pa.Array:
    """The calibrated share of good documents among those with such statistics, from 0 to 1."""
    if isinstance(model, float):
        return pa.array(np.full(len(texts), model))
    plain = features(statistics(texts), model) @ model.weights
    shares = np.interp(plain, model.raw_scores, model.shares)
    # A trace of the raw score keeps the order among documents of equal share.
    return pa.array(0.99 * shares + 0.01 * np.clip(plain, 0, 1))


def add_scores(docs: DataFrame, model: Model | float, carry: list[str], text: str = "text",
               name: str = "score") -> DataFrame:
    """The columns ``carry`` of ``docs`` and the quality ``name`` of each whole text; null counts as empty."""
    plain = model if isinstance(model, float) else tuple(model)
    return annotate(docs, F.col(text), name, "double",
                    lambda: partial(score, model=plain if isinstance(plain, float) else Model(*plain)), carry)
