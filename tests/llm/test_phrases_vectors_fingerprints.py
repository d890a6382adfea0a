"""Phrase collocations, whitened vectors and SimHash groups against plain versions on small made-up rows."""

from __future__ import annotations

import collections
import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from shoppulse.llm import collocations, long_texts, simhash, whitening

WORDS = ["The", "of", "new", "york", "city", "a\x00b", "b\x01", "é", "of\x00", "hall", "x"]


def lowered(text: str | None) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def texts():
    pick = random.Random(4)
    common = "In New York City, the city hall of New York opens at nine"
    made = ["".join(pick.choice(WORDS) + pick.choice([" ", " ", "  ", "\t", ", ", ".\n"]) for _ in range(pick.randint(0, 90)))
            for _ in range(60)]
    return [(i, pick.choice(["en", "EN", None, "und", "d\x00e"]), t) for i, t in
            enumerate([*made, *[common] * 12, *[common + " sharp"] * 3, None, "", " \t", "one", "ONE"])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    # The column n clashes with a name that the operators use themselves.
    return spark.createDataFrame([(i, g, t, 1) for i, g, t in texts], "doc_id long, lang string, text string, n int").repartition(3)


def plain_collocations(texts, least):
    counts, words = collections.defaultdict(collections.Counter), collections.Counter()
    for _, lang, text in texts:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered(text)):
            w = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(w)
            counts[lang].update(tuple(w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    rows = []
    for lang, count in counts.items():
        known = {p: a for p, a in count.items() if len(p) > 1 and a >= least}
        covered = {p[i : i + k] for p, a in known.items() for k in range(2, len(p)) for i in range(len(p) - k + 1)
                   if 100 * a >= 80 * count[p[i : i + k]]}
        scored = []
        for p, a in known.items():
            if p not in covered:
                score, k = min((2_000_000 * a // (count[p[:k]] + count[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), count[p[:k]], count[p[k:]]))
        rows += [(lang, i, p.decode(), -a, left, right, words[lang], -score)
                 for i, (score, a, p, left, right) in enumerate(sorted(scored), 1)]
    return sorted(rows)


@pytest.mark.parametrize("small", [False, True])
def test_collocations(docs, texts, monkeypatch, small):
    if small:
        # Long texts in parts, short chunks, and phrases dealt out to many tasks.
        monkeypatch.setattr(long_texts, "PART_BYTES", 40)
        monkeypatch.setattr(long_texts.parts, "__defaults__", (40,))
        monkeypatch.setattr(collocations, "CHUNK_WORDS", 3)
        monkeypatch.setattr(collocations, "TASK_PHRASES", 200)
    want = plain_collocations(texts, 3)
    assert len(want) > 50
    assert sorted(map(tuple, collocations.collocations(docs, least=3).collect())) == want
    assert collocations.collocations(docs.where("doc_id < 0")).count() == 0


def plain_fingerprint(text):
    w = re.findall(r"[^\x20\x09-\x0D]+", lowered(text))
    if not w:
        return 0
    hashes = [xxh64_intdigest(" ".join(w[i : i + 4]).encode(), 42) for i in range(max(1, len(w) - 3))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_copies(docs, texts):
    prints = {i: plain_fingerprint(t) for i, _, t in texts}
    group = {i: i for i in prints}
    for _ in range(4):
        for i, a in prints.items():
            for j, b in prints.items():
                if (a ^ b).bit_count() <= 4:
                    group[i] = group[j] = min(group[i], group[j])
    want = sorted((i, f"{p:016x}", group[i]) for i, p in prints.items())
    assert sorted(map(tuple, simhash.near_copies(docs).collect())) == want
    assert simhash.near_copies(docs.where("doc_id < 0")).count() == 0


def test_fingerprint_of_a_text_in_parts(monkeypatch):
    text = " ".join(random.Random(2).choices(WORDS, k=500))
    whole = simhash.fingerprint(text.encode())
    monkeypatch.setattr(long_texts.parts, "__defaults__", (50,))
    assert simhash.fingerprint(text.encode()) == whole == plain_fingerprint(text)


def test_trie_walk_finds_the_clusters_of_crowded_fingerprints(spark, monkeypatch):
    """Three families of fingerprints up to three bits from their middle, in tasks that walk few nodes at once."""
    random = np.random.default_rng(3)
    middle = random.integers(0, 2**63, 3, dtype=np.uint64)
    flips = np.bitwise_xor.reduce(np.uint64(1) << random.integers(0, 64, (3, 900)).astype(np.uint64), axis=0)
    prints = np.unique(np.concatenate([middle[random.integers(0, 3, 900)] ^ flips, random.integers(0, 2**63, 300, dtype=np.uint64)]))
    near = np.nonzero(np.bitwise_count(prints[:, None] ^ prints) <= 4)
    want = simhash.clusters(np.arange(len(prints)), *near)
    monkeypatch.setattr(simhash, "TOGETHER", 50)
    monkeypatch.setattr(simhash, "NODE", 100)
    rows = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "print long")
    links = np.array([(r.a, r.b) for r in simhash.near_links(rows, len(prints)).collect()], np.int64).view(np.uint64)
    assert (np.bitwise_count(links[:, 0] ^ links[:, 1]) > 0).all()
    got = simhash.clusters(np.arange(len(prints)), *np.searchsorted(prints, links.T))
    assert (got == want).all()


def plain_whitening(vectors):
    x = np.floor(64 * np.array(vectors, float)).astype(np.int64)
    n, total = len(x), x.sum(0)
    centred = x - total / n
    variance, turn = np.linalg.eigh(centred.T @ centred / n)
    order = np.argsort(-variance)[:32]
    order = order[variance[order] > 1e-9]
    return ((n * x - total) ** 2).sum(1), centred @ turn[:, order] / np.sqrt(variance[order]), variance[order] / variance.sum()


@pytest.mark.parametrize("flat", [False, True])
def test_whitening(spark, flat):
    """With ``flat``, vectors lie in two of five dimensions; two rows are the same."""
    random = np.random.default_rng(8)
    vectors = (random.standard_normal((40, 5)) * [5, 4, 3, 2, 1]).round(3)
    if flat:
        vectors[:, 2:] = 1.5
    good = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(39, vectors[39].tolist())]
    odd = [(50, None), (51, [1.0, None, 1.0, 1.0, 1.0]), (52, [float("nan")] * 5), (53, [float("inf")] * 5), (54, [1.0]), (55, [])]
    docs = spark.createDataFrame([(i, v, 1) for i, v in good + odd], "vec_id long, embedding array<double>, component int")
    rows = whitening.whiten(docs).collect()
    deviation, white, explained = plain_whitening([v for _, v in good])
    assert len(rows) == len(good) * len(explained)
    assert all(r.n == len(good) and r.identity_error < 1e-9 for r in rows)
    sign = {c: np.sign(next(r.whitened for r in rows if r.vec_id == 0 and r.component == c) * white[0, c - 1])
            for c in range(1, len(explained) + 1)}
    for r in rows:
        assert r.deviation == deviation[r.vec_id]
        assert abs(sign[r.component] * r.whitened - white[r.vec_id, r.component - 1]) < 1e-8
        assert abs(r.explained - explained[r.component - 1]) < 1e-10


def test_whitening_without_variance(spark):
    docs = spark.createDataFrame([(1, [2.0, 2.0]), (2, [2.0, 2.0])], "vec_id long, embedding array<float>")
    assert whitening.whiten(docs).count() == 0
    assert whitening.whiten(docs.where("vec_id < 0")).count() == 0


def test_deviation_beyond_64_bits():
    rows = np.array([[1 << 40, 0], [0, 0]], float)
    assert whitening.deviations(rows, 2, np.array([1 << 40, 0], object)) == [None, None]
    assert whitening.deviations(rows / (1 << 20), 2, np.array([1 << 20, 0], object)) == [1 << 40, 1 << 40]
