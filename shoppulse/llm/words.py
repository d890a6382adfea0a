"""Words of many texts at once as 64-bit fingerprints."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

BLANK = np.zeros(256, bool)
BLANK[[0x20, *range(0x09, 0x0E)]] = True

# Words between white space, and words of letters, digits and everything outside ASCII.
SPACED = ~BLANK
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(ord("0"), ord("9") + 1), *range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True

LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BYTE = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """``hash`` of each word, ``start`` and ``end`` byte in the joined texts; text i has words ``first[i]:first[i+1]``."""

    hash: np.ndarray
    start: np.ndarray
    end: np.ndarray
    first: np.ndarray

    def owner(self) -> np.ndarray:
        """The number of the text of each word."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers (one to one)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def powers(n: int) -> np.ndarray:
    out = np.full(max(n, 1), _BASE, np.uint64)
    out[0] = 1
    return np.cumprod(out, dtype=np.uint64)


def split(data: np.ndarray, offsets: np.ndarray, kind: np.ndarray = SPACED) -> Words:
    """Cut texts into maximal runs of the bytes that ``kind`` marks, after lower-casing A to Z."""
    data = LOWER[data]
    inside = kind[data]
    begins, stops = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    stops[:-1] &= ~inside[1:]
    full = offsets[:-1] < offsets[1:]
    heads, tails = offsets[:-1][full], offsets[1:][full] - 1
    begins[heads] = inside[heads]
    stops[tails] = inside[tails]
    start, end = np.flatnonzero(begins), np.flatnonzero(stops) + 1
    first = np.searchsorted(start, offsets)
    if not len(start):
        return Words(np.zeros(0, np.uint64), start, end, first)
    length = end - start
    at = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(at, length)
    value = _BYTE[data[inside]] * powers(int(length.max()))[place]
    return Words(mix(np.add.reduceat(value, at)), start, end, first)


def runs(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Fingerprints of all ``size`` consecutive words of each text, and each one's text.

    A text of fewer words, but not none, gives one run of all its words.
    """
    count = np.diff(words.first)
    owner = words.owner()
    weight = powers(size + 1)[1:]
    n = len(words.hash)
    if n >= size:
        total = np.zeros(n - size + 1, np.uint64)
        for i in range(size):
            total += words.hash[i : n - size + 1 + i] * weight[i]
        whole = owner[: n - size + 1] == owner[size - 1 :]
        total, where = total[whole], owner[: n - size + 1][whole]
    else:
        total, where = np.zeros(0, np.uint64), np.zeros(0, np.int64)
    short = np.flatnonzero((count > 0) & (count < size))
    if len(short):
        sums = [(words.hash[words.first[i] : words.first[i + 1]] * weight[: count[i]]).sum(dtype=np.uint64) for i in short]
        total, where = np.concatenate([total, np.array(sums, np.uint64)]), np.concatenate([where, short])
        order = np.argsort(where, kind="stable")
        total, where = total[order], where[order]
    return mix(total), where


class Places(NamedTuple):
    """Sorted distinct fingerprints with a table of where those of each leading bits begin."""

    keys: np.ndarray
    start: np.ndarray
    shift: np.uint64

    def find(self, wanted: np.ndarray) -> np.ndarray:
        """The place of each fingerprint among the keys, -1 where it is none."""
        slot = (wanted >> self.shift).astype(np.int64)
        at, end = self.start[slot], self.start[slot + 1]
        found = np.full(len(wanted), -1, np.int64)
        left = np.flatnonzero(at < end)
        while len(left):
            same = self.keys[at[left]] == wanted[left]
            found[left[same]] = at[left[same]]
            left = left[~same]
            at[left] += 1
            left = left[at[left] < end[left]]
        return found


def places(keys: np.ndarray) -> Places:
    """Make sorted distinct fingerprints ready for look-ups: about one key in four slots."""
    bits = max(8, (4 * len(keys)).bit_length())
    shift = np.uint64(64 - bits)
    # Half the size of the usual 64-bit places, and made piece by piece: every task holds its own table.
    start = np.full((1 << bits) + 1, len(keys), np.int32 if len(keys) < 1 << 31 else np.int64)
    for at in range(0, 1 << bits, 1 << 18):
        limits = np.arange(at, min(at + (1 << 18), 1 << bits), dtype=np.uint64) << shift
        start[at : at + len(limits)] = np.searchsorted(keys, limits)
    return Places(keys, start, shift)
