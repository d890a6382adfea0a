"""Texts are worked on in pieces of bounded size."""

from __future__ import annotations

import tracemalloc

import pyarrow as pa

from shoppulse.llm.batches import raw, slices
from shoppulse.llm.words import ALPHANUMERIC, split


def test_words_of_a_large_batch_take_little_memory():
    batch = pa.record_batch({"text": ["some words of a text " * 100] * 4000})
    tracemalloc.start()
    for part in slices(batch):
        split(*raw(part.column(0)), ALPHANUMERIC)
    _, most = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert most < 80 << 20
