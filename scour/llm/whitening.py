"""Whitening vectors: their leading principal components, each scaled to variance one.

The vectors' covariance is gathered by Spark; its size depends on their length only. Its largest eigenvalues are
then isolated by slicing the spectrum: factoring (covariance - shift) into L D Lᵀ leaves as many positive pivots in D as
eigenvalues lie above the shift. Within the slice that holds one eigenvalue only, Rayleigh quotient iteration
finds it with its eigenvector, and the counts on both sides certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from scour.llm.tables import read_table

COMPONENTS = 8
SCALE = 1024
LARGEST = 2.0 ** 40  # steps in a component, at most; sums of so many stay whole numbers
ROWS = 4096  # vectors multiplied at a time
CLOSE = 1e-13  # eigenvalues this share of the trace apart count as equal
FLAT = 1e-12  # share of the trace below which a component has no variance


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of the symmetric ``matrix`` exceed ``shift``: the positive pivots of L D Lᵀ = matrix - shift.

    Pivots are single entries or, where the diagonal is too small, blocks of two with one eigenvalue of either sign.
    """
    rest, above = matrix - shift * np.eye(len(matrix)), 0
    while rest.any():
        size = np.abs(rest)
        k = int(size.diagonal().argmax())
        i, j = divmod(int(size.argmax()), len(rest))
        single = size[k, k] >= 0.64 * size[i, j]
        pivot = [k] if single else [i, j]
        above += rest[k, k] > 0 if single else 1
        keep = np.delete(np.arange(len(rest)), pivot)
        side = rest[np.ix_(keep, pivot)]
        rest = rest[np.ix_(keep, keep)] - side @ np.linalg.solve(rest[np.ix_(pivot, pivot)], side.T)
    return int(above)


def _polish(matrix: np.ndarray, shift: float, found: np.ndarray, whole: float) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its unit eigenvector at right angles to those ``found``, by Rayleigh quotients."""
    vector = np.random.default_rng(len(found)).normal(size=len(matrix))
    for step in range(12):
        # A little beside the quotient, the equations always have a solution.
        vector = np.linalg.solve(matrix - (shift + 3e-15 * whole) * np.eye(len(matrix)), vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - found.T @ (found @ vector)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if step > 1:  # the first steps turn a random vector towards the slice
            if abs(value - shift) <= 1e-15 * whole:
                break
            shift = value
    return value, vector


def leading_eigenvectors(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` largest eigenvalues of a covariance ``matrix``, falling, and their unit eigenvectors as rows.

    Equal eigenvalues get vectors at right angles to each other. A zero matrix has the unit vectors.
    """
    whole = float(np.trace(matrix))
    if whole <= 0:
        return np.zeros(count), np.eye(count, len(matrix))
    above = {-1e-6 * whole: len(matrix), (1 + 1e-6) * whole: 0}
    values, found = [], np.empty((0, len(matrix)))
    while len(values) < count:
        number = len(values)
        low = max(s for s, n in above.items() if n > number)
        high = min(s for s, n in above.items() if n <= number)
        tight = high - low <= CLOSE * whole
        if tight or above[low] == number + 1 and above[high] == number:
            value, vector = _polish(matrix, (low + high) / 2, found, whole)
            if tight or low <= value <= high:
                values.append(value)
                found = np.vstack([found, vector])
                continue
        above[(low + high) / 2] = count_above(matrix, (low + high) / 2)
    for number, value in enumerate(values):
        margin = 10 * CLOSE * whole
        if count_above(matrix, value + margin) > number or count_above(matrix, value - margin) <= number:
            raise ArithmeticError(f"eigenvalue {number + 1} is out of order")
    return np.array(values), found


def _whole(column: pa.ListArray, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of ``column`` take part, and their components in whole steps, as int64."""
    begins = column.offsets.to_numpy()
    rows = np.flatnonzero(np.asarray(column.is_valid()) & (np.diff(begins) == size))
    values = column.values.to_numpy(zero_copy_only=False)[begins[rows, None] + np.arange(size)]
    fine = (np.abs(values) <= LARGEST / scale).all(axis=1)  # NaN compares false
    return rows[fine], np.floor(scale * values[fine]).astype(np.int64)


def _parts(batches: Iterator[pa.RecordBatch], size: int, scale: int) -> Iterator[tuple[pa.Array, np.ndarray]]:
    for batch in batches:
        for at in range(0, len(batch), ROWS):
            part = batch.slice(at, ROWS)
            rows, whole = _whole(part.column("vector"), size, scale)
            yield part.column("vec_id").take(pa.array(rows)), whole


def _totals(vectors: DataFrame, size: int, scale: int) -> tuple[int, np.ndarray]:
    """Number of vectors and the sum of each component."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, whole in _parts(batches, size, scale):
            totals = np.append(whole.sum(axis=0), len(whole))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(size + 1, dtype=np.int32)), pa.array(totals)], ["cell", "total"])

    rows = vectors.mapInArrow(add, "cell int, total long").groupBy("cell").agg(F.sum("total").alias("total")).collect()
    totals = np.zeros(size + 1, np.int64)
    for row in rows:
        totals[row["cell"]] = row["total"]
    return int(totals[-1]), totals[:-1]


def _covariance(vectors: DataFrame, size: int, scale: int, n: int, totals: np.ndarray) -> np.ndarray:
    """The covariance matrix with divisor ``n``.

    Vectors are centred before they are multiplied: on the whole number nearest to the mean, which keeps all products
    exact, so that no order of adding them changes the result. What is left of the mean is taken off at the end.
    """
    centre = np.rint(totals / n).astype(np.int64)
    upper = np.triu_indices(size)

    def multiply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        products = np.zeros((size, size))
        for _, whole in _parts(batches, size, scale):
            centred = (whole - centre).astype(np.float64)
            products += centred.T @ centred
        yield pa.RecordBatch.from_arrays([pa.array((upper[0] * size + upper[1]).astype(np.int32)), pa.array(products[upper])], ["cell", "total"])

    cells = vectors.mapInArrow(multiply, "cell int, total double").groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    matrix = np.zeros(size * size)
    matrix[cells.column("cell").to_numpy()] = cells.column("total").to_numpy()
    matrix = matrix.reshape(size, size)
    left = (totals - n * centre) / n
    return (matrix + np.triu(matrix, 1).T) / n - np.outer(left, left)


def whiten(vectors: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """A row for each row of ``vectors`` (vec_id, vector) and each of the leading ``components``, numbered from 1.

    ``whitened`` is the vector's part along the component, of mean 0 and variance 1 over all vectors; ``explained`` the
    component's share of all variance; ``identity_error`` by how much the covariance of the whitened vectors differs from
    the identity, at most. ``n`` is the number of vectors; ``deviation`` the squared distance of n times the
    vector from the sum of all, in squared steps, null if it exceeds 64 bits.

    Components of vectors count as whole steps of 1 / ``scale``, rounded down, which makes sums exact. Vectors that are
    null, or hold null, non-finite or huge (over 2 ** 40 steps) components take no part, nor do those of
    another length than most (of equally frequent lengths, the largest counts). Rows may repeat or lack a ``vec_id``; other
    columns are ignored. A component without variance has null ``whitened`` values. Without vectors the result is empty.
    ``vectors`` is read several times.
    """
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"))
    usable = F.col("vector").isNotNull() & F.forall("vector", lambda x: F.coalesce(F.abs(x) <= LARGEST / scale, F.lit(False)))
    lengths = vectors.where(usable & (F.size("vector") > 0)).groupBy(F.size("vector").alias("size")).agg(F.count("*").alias("n"))
    common = lengths.orderBy(F.desc("n"), F.desc("size")).first()
    size = common["size"] if common else 0
    schema = "vec_id long, component int, n long, deviation long, whitened double, explained double, identity_error double"
    if not size:
        return vectors.sparkSession.createDataFrame([], schema)
    n, totals = _totals(vectors, size, scale)
    covariance = _covariance(vectors, size, scale, n, totals)
    values, axes = leading_eigenvectors(covariance, min(components, size))
    whole = float(np.trace(covariance))
    varied = values > FLAT * whole
    scaled = np.where(varied[:, None], axes / np.sqrt(np.where(varied, values, 1))[:, None], np.nan)
    kept = scaled[varied]
    error = float(np.abs(kept @ covariance @ kept.T - np.eye(len(kept))).max(initial=0))
    explained = values / whole if whole > 0 else np.zeros(len(values))

    mean, rest = np.divmod(totals, n)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        k = len(values)
        for names, vectors_ in _parts(batches, size, scale):
            away = n * vectors_ - totals
            centred = vectors_ - mean - rest / n
            whitened = centred @ scaled.T
            rough = ((n * centred) ** 2).sum(axis=1)
            order = pa.array(np.repeat(np.arange(len(vectors_)), k))
            yield pa.RecordBatch.from_arrays([
                names.take(order), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(vectors_))), pa.array(np.full(len(order), n)),
                pa.array((away ** 2).sum(axis=1), mask=rough >= 2.0 ** 63).take(order), pa.array(whitened.ravel(), from_pandas=True),
                pa.array(np.tile(explained, len(vectors_))), pa.array(np.full(len(order), error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return vectors.mapInArrow(project, schema)


def embedding_components(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings, whitened."""
    return whiten(read_table(spark, folder, "embeddings").select("vec_id", F.col("embedding").alias("vector")))
