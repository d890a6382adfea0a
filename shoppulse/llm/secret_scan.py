"""Find credentials in text: fixed rules, and a small convolutional network for what they miss.

The rules report assignments to words such as password, access key ids and long
hexadecimal strings. Every other long run of key characters is a candidate. A
network reads its characters and those around it, in a window that slides over
the whole run, and the highest score counts; it is trained on the rules' own findings against the remaining candidates of a sample of documents, and
its threshold keeps a set share of known findings that it has not seen.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoppulse.llm.batches import annotate, raw

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                    re.IGNORECASE | re.ASCII)
ACCESS = re.compile(r"AKIA[A-Z0-9]+")
HEX = re.compile(r"[0-9a-f]{32,}")
KEYWORDS = ("passw", "secret", "token", "api")
KEY_BYTES = np.zeros(256, bool)
KEY_BYTES[np.frombuffer(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-", np.uint8)] = True
LEAST_RUN = 16
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{%d,}" % LEAST_RUN)
KINDS = ("assign", "access", "hex", "model")

# Documents, chosen by a hash of their id, whose findings and candidates train the network.
FIT_DOCS = 30_000
FIT_EXAMPLES = 3_000
RECALL = 0.98

BEFORE, LENGTH, AFTER = 16, 40, 8
SPAN = BEFORE + LENGTH + AFTER
# Places of a long candidate that are scored at once.
PLACES = 1 << 14
KERNEL, FILTERS = 5, 24
# Character classes that the network reads: letters by case, hex letters apart, digits, and signs.
GROUPS = ["ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "abcdef", "ghjkmpqvwxyz", "iloru", "nst", "0123456789", " ", "\n", "_", "-",
          "/", "+", "=:", ".", "\"'"]
GROUP = np.full(128, len(GROUPS) + 1, np.int64)
for _k, _chars in enumerate(GROUPS):
    GROUP[np.frombuffer(_chars.encode(), np.uint8)] = _k + 1
INPUTS = len(GROUPS) + 2


class Network(NamedTuple):
    kernel: np.ndarray  # KERNEL * INPUTS rows, FILTERS columns
    bias: np.ndarray
    out: np.ndarray
    shift: np.ndarray
    threshold: np.ndarray


def rule_spans(text: str) -> list[tuple[int, int, str]]:
    """What the fixed rules find: (start, end, kind), ends exclusive, in characters."""
    lower, out = text.lower(), []
    if any(k in lower for k in KEYWORDS):
        out += [(m.start(), m.end(), "assign") for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 8]
    if "AKIA" in text:
        out += [(m.start(), m.end(), "access") for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
    return out + [(m.start(), m.end(), "hex") for m in HEX.finditer(text)]


def candidates(text: str, known: list[tuple[int, int, str]]) -> list[tuple[int, int]]:
    """Long runs of key characters that no known span touches."""
    found = [m.span() for m in CANDIDATE.finditer(text)]
    return [(a, b) for a, b in found if not any(a < e and s < b for s, e, _ in known)]


def window(text: str, start: int, end: int) -> np.ndarray:
    """The character classes before, in and after the first LENGTH characters of a candidate; absent places are 0."""
    end = min(end, start + LENGTH)
    return classes(text[max(0, start - BEFORE) : start].rjust(BEFORE, "\0") + text[start:end].ljust(LENGTH, "\0")
                   + text[end : end + AFTER].ljust(AFTER, "\0"))


def classes(text: str) -> np.ndarray:
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return np.where(codes == 0, 0, GROUP[np.minimum(codes, 127)])


def unfolded(windows: np.ndarray) -> np.ndarray:
    """Every KERNEL neighbouring classes as one row of ones and zeros."""
    ones = np.eye(INPUTS, dtype=np.float32)[windows]
    return np.concatenate([ones[:, i : SPAN - KERNEL + 1 + i] for i in range(KERNEL)], axis=2)


def logits(windows: np.ndarray, net: Network) -> np.ndarray:
    active = np.maximum(unfolded(windows) @ net.kernel + net.bias, 0)
    return np.column_stack([active.max(1), active.mean(1)]) @ net.out + net.shift


def highest(text: str, start: int, end: int, net: Network) -> float:
    """The highest score of all windows in a candidate longer than one."""
    kernel, best = net.kernel.reshape(KERNEL, INPUTS, -1), -np.inf
    for at in range(start, end - LENGTH + 1, PLACES):
        stop = min(at + PLACES - 1, end - LENGTH) + LENGTH + AFTER
        read = classes(text[max(0, at - BEFORE) : at].rjust(BEFORE, "\0") + text[at:stop].ljust(stop - at, "\0"))
        active = np.maximum(sum(kernel[i, read[i : len(read) - KERNEL + 1 + i]] for i in range(KERNEL)) + net.bias, 0)
        each = np.lib.stride_tricks.sliding_window_view(active, SPAN - KERNEL + 1, axis=0)
        best = max(best, float((np.column_stack([each.max(2), each.mean(2)]) @ net.out + net.shift).max()))
    return best


def train(windows: np.ndarray, labels: np.ndarray, rounds: int = 12, seed: int = 5) -> Network:
    """Fit the network by Adam, then move its output so that RECALL of held-out findings score above 0."""
    chance = np.random.default_rng(seed)
    held = chance.random(len(labels)) < 0.25
    weights = [chance.normal(0, 0.15, (KERNEL * INPUTS, FILTERS)), np.zeros(FILTERS),
               chance.normal(0, 0.2, 2 * FILTERS), np.zeros(1)]
    weights = [w.astype(np.float32) for w in weights]
    first, second = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    rows, step = np.flatnonzero(~held), 0
    balance = np.where(labels == 1, 0.5 / max(labels.mean(), 1e-3), 0.5 / max(1 - labels.mean(), 1e-3))
    for _ in range(rounds):
        for part in np.array_split(chance.permutation(rows), max(1, len(rows) // 128)):
            x, step = unfolded(windows[part]), step + 1
            active = np.maximum(x @ weights[0] + weights[1], 0)
            top = active.argmax(1)
            pooled = np.column_stack([active.max(1), active.mean(1)])
            guess = 1 / (1 + np.exp(-np.clip(pooled @ weights[2] + weights[3], -30, 30)))
            error = ((guess - labels[part]) * balance[part] / len(part)).astype(np.float32)
            back = np.repeat((error[:, None] * weights[2][FILTERS:])[:, None] / active.shape[1], active.shape[1], axis=1)
            lines, columns = np.indices(top.shape)
            back[lines, top, columns] += error[:, None] * weights[2][:FILTERS]
            back *= active > 0
            slopes = [np.tensordot(x, back, ([0, 1], [0, 1])), back.sum((0, 1)), pooled.T @ error, error.sum(keepdims=True)]
            for k, slope in enumerate(slopes):
                first[k] = 0.9 * first[k] + 0.1 * slope
                second[k] = 0.999 * second[k] + 0.001 * slope**2
                rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                weights[k] -= rate * first[k] / (np.sqrt(second[k]) + 1e-8)
    net = Network(*weights, np.zeros(1))
    known = logits(windows[held & (labels == 1)], net) if (held & (labels == 1)).any() else np.zeros(1)
    return net._replace(threshold=np.quantile(known, [1 - RECALL]))


def examples(text: str) -> Iterator[tuple[int, np.ndarray]]:
    """Training rows: values that the rules report are findings, other candidates are not.

    Half the findings lose the words before them, so that the characters alone have to tell.
    """
    known = rule_spans(text)
    for start, end, kind in known:
        if kind != "hex" or not any(k == "assign" and s <= start < e for s, e, k in known):
            value = max(text.rfind(c, start, end) for c in "\"' :=") + 1 if kind == "assign" else start
            value = value if value > start else start
            if end - value >= LEAST_RUN:
                row = window(text, value, end)
                if start % 2:
                    row[:BEFORE] = 0
                yield 1, row
                # The same value in capitals is as secret.
                yield 1, window(text[:value] + text[value:end].upper() + text[end:], value, end)
    for start, end in candidates(text, known):
        for at in range(start, max(start, end - LENGTH) + 1, LENGTH):
            yield 0, window(text, at, end)
    for m in list(re.finditer(r"\S{8,}", text))[:3]:
        if not any(m.start() < e and s < m.end() for s, e, _ in known):
            yield 0, window(text, *m.span())


def fit(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> Network | None:
    """Train on a bounded sample of documents; None when their rules find nothing to learn from."""
    part = min(1.0, FIT_DOCS / max(docs.count(), 1))
    sample = docs.where(F.pmod(F.xxhash64(F.lit(11), doc_id), F.lit(1_000_000)) < int(part * 1_000_000))

    def rows() -> object:
        def found(texts: pa.Array) -> list:
            return [[{"label": y, "window": x.tolist()} for y, x in examples(t)] for t in texts.to_pylist()]
        return found

    marked = annotate(sample, F.col(text), "examples", "array<struct<label: int, window: array<int>>>", rows, [doc_id])
    each = marked.select(F.inline("examples")).withColumn("order", F.xxhash64("window", "label"))
    kept = [each.where(F.col("label") == y).orderBy("order").limit(FIT_EXAMPLES) for y in (0, 1)]
    pairs = kept[0].union(kept[1]).select("label", "window").collect()
    if len({r.label for r in pairs}) < 2:
        return None
    return train(np.array([r.window for r in pairs]), np.array([r.label for r in pairs]))


def long_runs(texts: pa.Array) -> np.ndarray:
    """Which texts have a run of LEAST_RUN key characters: no other can hold a candidate or a long value."""
    data, offsets = raw(texts)
    inside = np.concatenate([[False], KEY_BYTES[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    start = edges[::2][edges[1::2] - edges[::2] >= LEAST_RUN]
    return np.unique(np.searchsorted(offsets, start, side="right") - 1)


def scan(texts: pa.Array, net: Network | None) -> list[list[dict]]:
    """The spans of each text in order of their start; those of the network have the kind model."""
    deep = set(long_runs(texts).tolist())
    out: list[list[dict]] = []
    for i, text in enumerate(texts.to_pylist()):
        spans = []
        if i in deep:
            spans = rule_spans(text)
            rest = candidates(text, spans) if net else []
            if rest:
                scores = logits(np.array([window(text, a, b) for a, b in rest]), net)
                scores = [highest(text, a, b, net) if b - a > LENGTH else s for (a, b), s in zip(rest, scores, strict=True)]
                spans += [(a, b, "model") for (a, b), s in zip(rest, scores, strict=True) if s >= net.threshold[0]]
        elif any(k in (lower := text.lower()) for k in KEYWORDS) and ("=" in lower or ":" in lower):
            spans = rule_spans(text)
        spans.sort(key=lambda s: (s[0], KINDS.index(s[2])))
        out.append([{"kind": k, "start": a, "end": b} for a, b, k in spans])
    return out


def find_secrets(docs: DataFrame, net: Network | None, carry: list[str], text: str = "text",
                 name: str = "secrets") -> DataFrame:
    """The columns ``carry`` of ``docs`` and ``name``: kind, start and end (exclusive, in characters) of each secret.

    Whole texts are read, however long; null and empty ones have no secrets,
    repeated rows report theirs each time. Without a network only the rules apply.
    """
    plain = net and tuple(net)
    return annotate(docs, F.col(text), name, "array<struct<kind: string, start: int, end: int>>",
                    lambda: lambda texts: scan(texts, plain and Network(*plain)), carry)
