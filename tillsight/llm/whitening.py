"""Whiten embeddings: project them on the leading components of their covariance, each scaled to variance 1.

Spark sums the moments of all vectors; only a matrix of dimensions times dimensions reaches the driver.  There the
leading eigenvalues are isolated by spectrum slicing: the pivots of an LDL' factorisation of the shifted covariance tell
how many eigenvalues lie below the shift.  Rayleigh quotient iteration then finds each eigenvector, and the same counts
certify that none was passed over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from decimal import Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Entries are worked on as whole numbers: ``floor(SCALE * entry) + OFFSET``.
SCALE, OFFSET = 1024, 100_000

RESULT = (
    "vec_id long, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double"
)

EPSILON = np.finfo(float).eps


# ------------------------------------------------------------------------------------------------ eigenvectors


def tridiagonal(matrix: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Diagonal and off-diagonal of a tridiagonal matrix with the same eigenvalues (Householder reflections)."""
    m = matrix.astype(float).copy()
    for i in range(len(m) - 2):
        mirror = m[i + 1 :, i].copy()
        mirror[0] += np.copysign(np.linalg.norm(mirror), mirror[0])
        length = np.linalg.norm(mirror)
        if length > 0:
            mirror /= length
            m[i + 1 :, i:] -= 2 * np.outer(mirror, mirror @ m[i + 1 :, i:])
            m[i:, i + 1 :] -= 2 * np.outer(m[i:, i + 1 :] @ mirror, mirror)
    return np.diag(m).copy(), np.diag(m, -1).copy()


def eigenvalues_below(shift: float, diagonal: np.ndarray, beside: np.ndarray) -> int:
    """How many eigenvalues lie below ``shift``: the negative pivots of the LDL' factors of the shifted matrix."""
    negative, pivot = 0, 1.0
    floor = EPSILON * EPSILON * (1 + float(np.abs(diagonal).max()))
    for here, left in zip(diagonal.tolist(), [0.0, *beside.tolist()]):
        pivot = here - shift - left * left / pivot
        if abs(pivot) < floor:
            pivot = -floor
        negative += pivot < 0
    return negative


def _rayleigh(matrix: np.ndarray, shift: float, start: np.ndarray, found: list[np.ndarray]) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, at right angles to the eigenvectors found so far."""

    def straighten(vector: np.ndarray) -> np.ndarray:
        for _ in range(2):
            for other in found:
                vector = vector - other * (other @ vector)
            vector = vector / np.linalg.norm(vector)
        return vector

    size, vector, best = np.linalg.norm(matrix), straighten(start), None
    for _ in range(50):
        try:
            vector = straighten(np.linalg.solve(matrix - shift * np.eye(len(matrix)), vector))
        except np.linalg.LinAlgError:
            shift += EPSILON * size
            continue
        shift = float(vector @ matrix @ vector)
        error = np.linalg.norm(matrix @ vector - shift * vector)
        if best is not None and error >= best[0]:
            break
        best = (error, shift, vector)
    return best[1], best[2]


def leading_components(covariance: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and their unit eigenvectors as rows; those that are zero are left out."""
    size = len(covariance)
    diagonal, beside = tridiagonal(covariance)
    scale = float(np.linalg.norm(covariance))
    slack = 16 * size * EPSILON * scale
    values: list[float] = []
    vectors: list[np.ndarray] = []
    start = np.random.default_rng(0).standard_normal(size)
    for rank in range(size - 1, max(-1, size - 1 - count), -1):  # the number of smaller eigenvalues
        low, high = -slack, scale + slack
        while True:
            middle = (low + high) / 2
            if eigenvalues_below(middle, diagonal, beside) <= rank:
                low = middle
            else:
                high = middle
            alone = eigenvalues_below(high, diagonal, beside) - eigenvalues_below(low, diagonal, beside) == 1
            if high - low > slack and not (alone and high - low < 0.01 * high):
                continue
            if high <= slack:
                return np.array(values), np.array(vectors).reshape(len(values), size)
            value, vector = _rayleigh(covariance, (low + high) / 2, start, vectors)
            if low - slack <= value <= high + slack:
                break
            if high - low <= slack:
                raise ArithmeticError(f"no eigenvector found between {low} and {high}")
        if not eigenvalues_below(value - slack, diagonal, beside) <= rank < eigenvalues_below(value + slack, diagonal, beside):
            raise ArithmeticError(f"eigenvalue {value} is not the one numbered {size - rank}")
        values.append(value)
        vectors.append(vector)
    return np.array(values), np.array(vectors)


# ------------------------------------------------------------------------------------------------ moments


def _whole_numbers(batch: pa.RecordBatch, size: int) -> np.ndarray:
    entries = batch["embedding"].flatten().to_numpy(zero_copy_only=False).astype(float)
    return np.floor(SCALE * entries).astype(np.int64).reshape(-1, size) + OFFSET


def _added(key: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = sum(np.stack(batch["sums"].to_numpy(zero_copy_only=False)).sum(axis=0) for batch in batches)
    yield pa.RecordBatch.from_pydict({"line": [key[0].as_py()], "sums": [total]})


def _matrix_of(vectors: DataFrame, kind: str, partial: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """The sum over all batches of the matrix that ``partial`` makes of each: first by task, then by line."""

    def by_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                total = partial(batch) if total is None else total + partial(batch)
        if total is not None:
            yield pa.RecordBatch.from_pydict({"line": range(len(total)), "sums": list(total)})

    schema = f"line long, sums array<{kind}>"
    lines = vectors.select("embedding").mapInArrow(by_task, schema).groupBy("line").applyInArrow(_added, schema)
    return np.array([row.sums for row in lines.orderBy("line").collect()])


def _squares(spread: np.ndarray) -> list[int]:
    """The exact sum of squares of each row of whole numbers, beyond 64 bits if need be."""
    high, low = spread >> 24, spread & 0xFFFFFF
    parts = ((high * high).sum(axis=1), (high * low).sum(axis=1), (low * low).sum(axis=1))
    return [(int(a) << 48) + (int(b) << 25) + int(c) for a, b, c in zip(*parts)]


def whiten(embeddings: DataFrame, count: int = 8) -> DataFrame:
    """Every vector's value on up to ``count`` leading components, one row per vector and component.

    ``deviation`` is the sum over the dimensions of ``(n * x - sum of x)`` squared, a measure of how far the vector lies
    from the mean; ``explained`` the component's share of the whole variance; ``identity_error`` the largest absolute
    difference between the covariance of the whitened values and the identity matrix.

    Vectors that are null, empty or hold a null or non-finite entry are left out, and so are those of another length
    than most (the longest of equally common ones).  Repeated rows count and return as often as they occur.  Components
    without variance are not returned, so equal vectors, a single one or an empty table give no rows.
    """
    usable = "size(embedding) > 0 and forall(embedding, c -> c is not null and not isnan(c) and abs(c) < double('infinity'))"
    vectors = embeddings.select("vec_id", "embedding").where(usable)
    common = vectors.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if common is None:
        return embeddings.sparkSession.createDataFrame([], RESULT)
    size, n = common["size"], common["count"]
    vectors = vectors.where(F.size("embedding") == size)

    sums = _matrix_of(vectors, "long", lambda batch: _whole_numbers(batch, size).sum(axis=0)[None, :])[0]
    mean = sums / n

    def spread(batch: pa.RecordBatch) -> np.ndarray:
        return _whole_numbers(batch, size) - mean

    covariance = _matrix_of(vectors, "double", lambda batch: spread(batch).T @ spread(batch)) / n
    values, components = leading_components((covariance + covariance.T) / 2, count)
    if not len(values):
        return embeddings.sparkSession.createDataFrame([], RESULT)
    explained = values / np.trace(covariance)
    scaled = (components / np.sqrt(values)[:, None]).T

    def products(batch: pa.RecordBatch) -> np.ndarray:
        whitened = spread(batch) @ scaled
        return np.vstack([whitened.T @ whitened, whitened.sum(axis=0)])

    *square, total = _matrix_of(vectors, "double", products) / n
    error = float(np.abs(np.array(square) - np.outer(total, total) - np.eye(len(values))).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, each = batch.num_rows, len(values)
            deviation = [Decimal(d) for d in _squares(n * _whole_numbers(batch, size) - sums)] if rows else []
            yield pa.RecordBatch.from_pydict(
                {
                    "vec_id": batch["vec_id"].take(pa.array(np.repeat(np.arange(rows), each))),
                    "component": pa.array(np.tile(np.arange(1, each + 1), rows), pa.int32()),
                    "n": pa.array(np.full(rows * each, n), pa.int64()),
                    "deviation": pa.array(deviation, pa.decimal128(38, 0)).take(pa.array(np.repeat(np.arange(rows), each))),
                    "whitened": (spread(batch) @ scaled).ravel() if rows else pa.array([], pa.float64()),
                    "explained": pa.array(np.tile(explained, rows), pa.float64()),
                    "identity_error": pa.array(np.full(rows * each, error), pa.float64()),
                }
            )

    return vectors.mapInArrow(project, RESULT)
