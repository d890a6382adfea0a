"""Apply a numpy or Arrow function to a text column, batch by batch, without a shuffle."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse import llm

# Tasks carry this subpackage's code along, so that executors need no copy of it.
cloudpickle.register_pickle_by_value(llm)

# Text that is worked on at once: numpy temporaries take some tens of bytes for each byte of it, in every task of an executor.
CHUNK_BYTES = 1 << 20


def annotate(docs: DataFrame, text: Column, name: str, kind: str,
             function: Callable[[], Callable[[pa.Array], list | pa.Array]], carry: Sequence[str],
             most: int = CHUNK_BYTES) -> DataFrame:
    """The columns ``carry`` of ``docs`` and a new last column ``name`` of SQL type ``kind`` made from ``text``.

    ``function`` is called once in each task and returns what turns an Arrow
    array of texts (null read as empty) into as many values. Rows stay where
    they are, repeated rows included, and no text is cut. It gets about
    ``most`` bytes of text at once.
    """
    rows = docs.select(*carry, F.coalesce(text, F.lit("")).alias("read_" + "_".join(carry)))
    schema = T.StructType([*rows.schema.fields[:-1], *T.StructType.fromDDL(f"`{name}` {kind}")])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        target = to_arrow_schema(schema)
        apply = function()
        for batch in batches:
            for part in slices(batch, most):
                made = apply(part.column(part.num_columns - 1))
                if not isinstance(made, pa.Array):
                    made = pa.array(made, type=target.field(name).type)
                columns = [c.cast(f.type) for c, f in zip(part.columns[:-1], target, strict=False)]
                yield pa.RecordBatch.from_arrays([*columns, made], schema=target)

    return rows.mapInArrow(work, schema)


def slices(batch: pa.RecordBatch, most: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive rows of a batch whose last column holds about ``most`` bytes; a longer text comes alone."""
    _, offsets = raw(batch.column(batch.num_columns - 1))
    start = 0
    while start < batch.num_rows:
        end = int(np.searchsorted(offsets, offsets[start] + most, side="right")) - 1
        end = min(max(end, start + 1), batch.num_rows)
        yield batch.slice(start, end - start)
        start = end


def raw(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of an Arrow string array in one piece, and where each text begins (one more at the end)."""
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, places, data = texts.buffers()
    if not len(texts) or places is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(places, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1]
    offsets = offsets.astype(np.int64)
    whole = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return whole[offsets[0] : offsets[-1]], offsets - offsets[0]
