"""Work on texts of any length in bounded memory: slices of a batch, and parts of a text that is longer."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from shoppulse.llm.batches import raw, slices

# Text that is worked on at once.
PART_BYTES = 1 << 20


def parts(text: bytes, gaps: bytes, follow: int, most: int = PART_BYTES) -> Iterator[tuple[bytes, int]]:
    """Consecutive parts of ``text``, cut between words, and how many bytes of each are its own.

    ``gaps`` are the bytes that part words, as the inside of a character
    class. Behind its own bytes a part repeats the next ``follow`` words.
    """
    gap = re.compile(b"[" + gaps + b"]")
    more = re.compile(b"(?:[" + gaps + b"]+[^" + gaps + b"]+){0,%d}" % follow)
    start = 0
    while start < len(text):
        found = gap.search(text, start + most)
        end = found.start() if found else len(text)
        yield text[start : more.match(text, end).end()], end - start
        start = end


def bounded(batch: pa.RecordBatch, gaps: bytes, follow: int) -> Iterator[tuple[pa.RecordBatch, pa.Array, int | None]]:
    """Rows of ``batch`` with their texts (the last column), and where the own bytes of a part of a long text end.

    Short texts come together and whole (None), a long one part by part.
    """
    for rows in slices(batch, PART_BYTES):
        texts = rows.column(rows.num_columns - 1)
        if rows.num_rows > 1 or texts[0].as_py() is None or len(raw(texts)[0]) <= PART_BYTES:
            yield rows, texts, None
        else:
            for part, own in parts(raw(texts)[0].tobytes(), gaps, follow):
                yield rows, pa.array([part]), own


def cut_out(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The spans ``start:end`` of UTF-8 bytes as a string array; spans may overlap."""
    size = end - start
    places = np.concatenate([[0], np.cumsum(size)])
    at = np.arange(places[-1]) + np.repeat(start - places[:-1], size)
    return pa.LargeStringArray.from_buffers(len(start), pa.py_buffer(places.astype(np.int64)), pa.py_buffer(data[at]))
