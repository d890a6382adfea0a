"""Whitening of embeddings by Golub-Kahan-Lanczos bidiagonalisation.

The vectors, rounded to a grid, are the rows of X less their mean. Each step
multiplies X by a direction v and the result u by the transpose of X, in one
distributed pass over packed blocks of rows. The driver holds only vectors as
long as an embedding: every u is X times a known vector, so it is made
orthogonal to all earlier ones through those. What is left is a small
bidiagonal matrix with the singular values of X.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoppulse.llm.batches import raw
from shoppulse.settings import job_dir

COMPONENTS = 32
GRID = 64
# Numbers packed into one block at least, where a task has so many.
BLOCK = 1 << 20
# So many tasks at most work through the blocks.
TASKS = 4096
# An entry beyond this on the grid is no exact double and counts as not finite.
LARGEST = 1 << 52


class Fit(NamedTuple):
    """``n`` vectors with sums ``total`` on the grid; unit ``directions`` (columns) with the variance along each."""

    n: int
    total: np.ndarray
    directions: np.ndarray
    variance: np.ndarray
    trace: float


def on_grid(column: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors count, and these as rows of whole numbers: GRID times each entry, rounded down."""
    sizes = column.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    fits = np.flatnonzero(sizes == width)
    values = column.take(pa.array(fits)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(fits), width)
    with np.errstate(invalid="ignore", over="ignore"):
        values = np.floor(values * GRID)
        good = (np.abs(values) < LARGEST).all(axis=1)
    return fits[good], values[good]


def narrow(values: np.ndarray) -> np.ndarray:
    """The same whole numbers in the smallest type that holds them all."""
    most = np.abs(values).max(initial=0)
    return values.astype(np.int16 if most < 1 << 15 else np.int32 if most < 1 << 31 else np.int64)


def opened(batch: pa.RecordBatch, width: int) -> Iterator[np.ndarray]:
    """The vectors of each packed block."""
    data, offsets = raw(batch.column(1))
    for size, start, end in zip(batch.column(0).to_pylist(), offsets, offsets[1:], strict=False):
        yield data[start:end].view(f"i{size}").reshape(-1, width)


def pack(vectors: DataFrame, width: int, path: str) -> DataFrame:
    """size, rows: the vectors that count in blocks of ``size``-byte numbers, written once."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def block() -> pa.RecordBatch:
            rows = narrow(np.concatenate(held))
            return pa.RecordBatch.from_arrays([pa.array([rows.itemsize], pa.int32()), pa.array([rows.tobytes()])], ["size", "rows"])

        held, many = [], 0
        for batch in batches:
            _, rows = on_grid(batch.column(0), width)
            held.append(rows)
            many += rows.size
            if many >= BLOCK:
                yield block()
                held, many = [], 0
        if many:
            yield block()

    vectors.mapInArrow(work, "size int, rows binary").write.parquet(path)
    return vectors.sparkSession.read.schema("size int, rows binary").parquet(path)


def summed(blocks: DataFrame, width: int, each: Callable[[np.ndarray], np.ndarray], exact: bool = False) -> np.ndarray:
    """The sum of ``each(rows)`` over all blocks; with ``exact``, of whole numbers without a limit.

    A task sends one sum of its blocks, and TASKS of them work at most, so the
    driver adds up few short vectors whatever the number of rows.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for rows in opened(batch, width):
                made = each(rows).astype(object if exact else float)
                total = made if total is None else total + made
        if total is not None:
            values = [str(t) for t in total] if exact else total.tolist()
            yield pa.RecordBatch.from_arrays([pa.array([values])], ["sums"])

    parts = blocks.coalesce(TASKS).mapInArrow(work, "sums array<string>" if exact else "sums array<double>").collect()
    return sum(np.array([int(t) for t in r.sums] if exact else r.sums, object if exact else float) for r in parts)


def bidiagonalise(product, width: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """Orthonormal directions (columns) and the bidiagonal matrix of X in them.

    ``product(v)`` gives XᵀXv. Steps end when the ``wanted`` largest singular
    triplets stand to double precision, or when all dimensions are used.
    """
    random = np.random.default_rng(5)
    tiny = np.finfo(float).eps

    def orthogonal(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            for other in right:
                v = v - (other @ v) * other
        return v

    right, left, images, diagonal, above = [], [], [], [], []
    v = random.standard_normal(width)
    v /= np.linalg.norm(v)
    scale = 0.0
    while True:
        # u = X·weights and Xᵀu = image; both follow from XᵀXv.
        weights, image = v, product(v)
        right.append(v)
        before = length = max(weights @ image, 0.0)
        for again in range(3):
            for w, m in zip(left, images, strict=True):
                part = w @ image
                weights, image = weights - part * w, image - part * m
            length = max(weights @ image, 0.0)
            # Where most of it went, rounding errors show: multiply anew and repeat.
            if again == 2 or length > 0.01 * before or length <= (tiny * scale) ** 2:
                break
            before, image = length, product(weights)
        alpha = length**0.5
        scale = max(scale, alpha)
        if alpha <= width * tiny * scale:
            alpha, weights, image = 0.0, np.zeros(width), np.zeros(width)
        else:
            weights, image = weights / alpha, image / alpha
        left.append(weights)
        images.append(image)
        diagonal.append(alpha)
        matrix = np.diag(diagonal) + np.diag(above, 1)
        if len(right) == width:
            return np.array(right).T, matrix
        rest = orthogonal(image - alpha * v)
        beta = float(np.linalg.norm(rest))
        if beta > width * tiny * scale:
            if len(right) >= wanted:
                ends = np.abs(np.linalg.svd(matrix)[0][-1, :wanted]) * beta
                if ends.max() <= tiny * scale:
                    return np.array(right).T, matrix
            v = rest / beta
        else:
            # Nothing leads on from here: start afresh beside all directions so far.
            beta, rest = 0.0, orthogonal(random.standard_normal(width))
            v = rest / np.linalg.norm(rest)
        above.append(beta)


def fit(blocks: DataFrame, width: int, components: int = COMPONENTS) -> Fit:
    """The directions of most variance of the packed vectors; those without any variance are left out."""
    # Vectors are whole numbers below 2^52, so the sums of 1024 fit 64 bits.
    def count(rows: np.ndarray) -> np.ndarray:
        some = np.array_split(rows, -(-len(rows) // 1024))
        return np.append(sum(part.sum(0, np.int64).astype(object) for part in some), len(rows))

    *total, n = summed(blocks, width, count, exact=True) if not blocks.isEmpty() else [0] * (width + 1)
    total = np.array(total, object)
    if not n or not width:
        return Fit(n, total, np.zeros((width, 0)), np.zeros(0), 0.0)
    mean = np.array([float(t / n) for t in total])

    def product(v: np.ndarray) -> np.ndarray:
        def each(rows: np.ndarray) -> np.ndarray:
            rows = rows - mean
            return (rows @ v) @ rows

        return summed(blocks, width, each)

    trace = float(summed(blocks, width, lambda rows: ((rows - mean) ** 2).sum(0)).sum()) / n
    if not trace:
        return Fit(n, total, np.zeros((width, 0)), np.zeros(0), 0.0)
    right, matrix = bidiagonalise(product, width, min(components, width))
    _, singular, turn = np.linalg.svd(matrix)
    variance = singular[:components] ** 2 / n
    real = variance > trace * width * np.finfo(float).eps
    return Fit(n, total, (right @ turn.T)[:, :components][:, real], variance[real], trace)


def identity_error(blocks: DataFrame, width: int, model: Fit) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    mean, turn = np.array([float(t / model.n) for t in model.total]), model.directions / np.sqrt(model.variance)
    many = turn.shape[1]

    def each(rows: np.ndarray) -> np.ndarray:
        white = np.column_stack([(rows - mean) @ turn, np.ones(len(rows))])
        return (white.T @ white).ravel()

    products = summed(blocks, width, each).reshape(many + 1, many + 1) / model.n
    middle = products[-1, :-1]
    return float(np.abs(products[:-1, :-1] - np.outer(middle, middle) - np.eye(many)).max())


def deviations(rows: np.ndarray, n: int, total: np.ndarray) -> list[int | None]:
    """Σ(n·x - S)² of each row, exact; null beyond 64 bits."""
    most = int(np.abs(rows).max(initial=0)) + 1
    exact = np.int64 if most * max(most, *(abs(int(t)) for t in total)) * rows.shape[1] < 1 << 63 else object
    rows = rows.astype(np.int64).astype(exact)
    squares, crossed, own = (rows * rows).sum(1), rows @ total.astype(exact), sum(int(t) ** 2 for t in total)
    found = (n * n * int(q) - 2 * n * int(c) + own for q, c in zip(squares, crossed, strict=True))
    return [d if d < 1 << 63 else None for d in found]


def whiten(docs: DataFrame, vec_id: str = "vec_id", vector: str | Column = "embedding", components: int = COMPONENTS) -> DataFrame:
    """vec_id, component, n, deviation, whitened, explained, identity_error for each vector and component.

    Vectors are read on a grid of 1/GRID. Null vectors and those with null,
    infinite or missing numbers are left out, as are those of another length
    than most. Equal rows count each. Components without variance are left
    out, so a table of equal vectors gives no rows.
    """
    spark = docs.sparkSession
    given = docs.select(F.col(vec_id).alias("vec_id"), (F.col(vector) if isinstance(vector, str) else vector).alias("vector"))
    widths = given.where("vector is not null").groupBy(F.size("vector").alias("width")).count()
    usual = widths.orderBy(F.desc("count"), F.desc("width")).first()
    width = usual.width if usual else 0
    blocks = pack(given.select("vector"), width, job_dir(spark, "vectors"))
    model = fit(blocks, width, components)
    error = identity_error(blocks, width, model) if len(model.variance) else 0.0
    mean = np.array([float(t / max(model.n, 1)) for t in model.total])
    turn = model.directions / np.sqrt(model.variance)
    schema = T.StructType([given.schema[0], *T.StructType.fromDDL("deviation long, white array<double>")])

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, rows = on_grid(batch.column(1), width)
            white = (rows - mean) @ turn
            places = np.arange(len(kept) + 1, dtype=np.int32) * turn.shape[1]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(kept)), pa.array(deviations(rows, model.n, model.total), pa.int64()),
                 pa.ListArray.from_arrays(pa.array(places), pa.array(white.ravel()))], ["vec_id", "deviation", "white"])

    found = given.mapInArrow(work, schema).select("vec_id", "deviation", F.posexplode("white").alias("at", "whitened"))
    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.variance]) if len(model.variance) else F.array(F.lit(0.0))
    return found.select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))
