"""Whitening of embeddings: uncorrelated components of equal variance.

Spark adds up the covariance of all vectors.  Its eigenvectors come from spectral
divide and conquer: the polar factor of the covariance less a shift is +1 on the
components above the shift and -1 on those below, so it splits the space in two,
and each part is split again.  The polar factor comes from the QR-based Halley
iteration with dynamic weights (QDWH).  The few components then travel to the
tasks that whiten the vectors.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimcast.llm.tables import read_table

SCALE, OFFSET = 1024, 100_000
# Larger entries count as this, so that they fit a long.
LARGEST = 2.0**40


def polar_factor(matrix: np.ndarray) -> np.ndarray:
    """The orthogonal factor of a symmetric matrix: its eigenvalues become their signs."""
    size = len(matrix)
    x, unit, low = matrix / np.linalg.norm(matrix), np.eye(size), 1e-16
    for _ in range(30):
        # The weights bring all singular values between ``low`` and 1 as near to 1 as one step can.
        root = np.sqrt(1 + np.cbrt(4 * (1 - low**2) / low**4))
        a = root + np.sqrt(max(0.0, 8 - 4 * (root**2 - 1) + 8 * (2 - low**2) / (low**2 * root))) / 2
        b = (a - 1)**2 / 4
        c = a + b - 1
        q, _ = np.linalg.qr(np.vstack([np.sqrt(c) * x, unit]))
        after = b / c * x + (a - b / c) / np.sqrt(c) * q[:size] @ q[size:].T
        low = min(1.0, low * (a + b * low**2) / (1 + c * low**2))
        change, x = np.linalg.norm(after - x), (after + after.T) / 2
        if low > 1 - 1e-12 and change < 1e-12 * size:
            break
    return x


def _split(matrix: np.ndarray, shift: float) -> tuple[np.ndarray, int, float]:
    """An orthogonal basis whose first columns span the components above ``shift``, their number,
    and how much of the matrix still mixes both parts."""
    size = len(matrix)
    projector = (polar_factor(matrix - shift * np.eye(size)) + np.eye(size)) / 2
    above = min(max(round(np.trace(projector)), 0), size)
    basis = np.random.default_rng(5).standard_normal((size, size))
    for _ in range(3):
        basis, _ = np.linalg.qr(projector @ basis[:, :above], mode="complete")
    return basis, above, float(np.linalg.norm(basis[:, :above].T @ matrix @ basis[:, above:]))


def leading_components(matrix: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``most`` largest eigenvalues of a symmetric matrix, falling, and their unit eigenvectors as columns."""
    size, middle = len(matrix), float(np.mean(np.diag(matrix)))
    scale = np.linalg.norm(matrix)
    if size == 1 or most <= 0 or np.linalg.norm(matrix - middle * np.eye(size)) <= 1e-15 * scale:
        return np.diag(matrix)[:most], np.eye(size)[:, :most]
    # A shift on an eigenvalue splits badly; another one between the extremes doesn't.
    shifts = [float(np.median(np.diag(matrix))), middle, *(middle + part * (np.diag(matrix).max() - middle) for part in (0.3, 0.7))]
    best = None
    for shift in shifts:
        basis, above, mixed = _split(matrix, shift)
        if 0 < above < size and (best is None or mixed < best[2]):
            best = basis, above, mixed
        if best and best[2] <= 1e-14 * scale:
            break
    if best is None:  # equal eigenvalues, up to rounding
        return np.diag(matrix)[:most], np.eye(size)[:, :most]
    basis, above, _ = best
    values, vectors = [], []
    for part, wanted in ((basis[:, :above], most), (basis[:, above:], most - above)):
        if wanted > 0:
            inner = part.T @ matrix @ part
            found, directions = leading_components((inner + inner.T) / 2, wanted)
            values.append(found)
            vectors.append(part @ directions)
    return np.concatenate(values), np.concatenate(vectors, axis=1)


def _whole_vectors(column: pa.ListArray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Rows with ``length`` finite entries, and the entries as whole numbers."""
    sizes = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    entries = column.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    rows = np.flatnonzero(sizes == length)
    found = entries[(np.cumsum(sizes)[rows] - length)[:, None] + np.arange(length)]
    finite = np.isfinite(found).all(1)
    return rows[finite], np.clip(np.floor(SCALE * found[finite]), -LARGEST, LARGEST).astype(np.int64) + OFFSET


def _product_sums(vectors: DataFrame, length: int, left: Callable[[np.ndarray], np.ndarray],
                  right: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
    """Sum of ``left(x).T @ right(x)`` over all vectors: added up in each task, then by Spark."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            _, x = _whole_vectors(batch.column(0), length)
            if len(x):
                product = left(x).T.astype(np.float64) @ right(x).astype(np.float64)
                total = product if total is None else total + product
        if total is not None:
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays(
                [pa.array(i.ravel(), pa.int32()), pa.array(j.ravel(), pa.int32()), pa.array(total.ravel())], names=["i", "j", "value"])

    cells = vectors.mapInArrow(add, "i int, j int, value double").groupBy("i", "j").agg(F.sum("value").alias("value")).collect()
    total = np.zeros([max((row[axis] for row in cells), default=-1) + 1 for axis in (0, 1)])
    for i, j, value in cells:
        total[i, j] = value
    return total


def whitened_components(rows: DataFrame, most: int = 8, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """One row per vector and component, up to ``most``: id, component, n, deviation, whitened, explained, identity_error.

    Entries become whole numbers, ``floor(1024 * c) + 100000``.  ``whitened`` is the centred
    vector's share of the component, scaled to variance 1; ``explained`` the component's part of
    all variance; ``deviation`` the sum over entries of (n * x - S)**2, null beyond a long;
    ``identity_error`` how far the measured covariance of the result is from the identity.

    Vectors that are null, hold null or non-finite entries, or have another length than most
    are left out.  Repeated rows count each time.  Components without variance don't exist, so
    equal vectors, or a single one, give no rows.
    """
    vectors = rows.select(vector_column)
    lengths = vectors.groupBy(F.size(vector_column).alias("length")).count().filter("length > 0").orderBy(F.desc("count"), F.desc("length")).first()
    kind = rows.schema[id_column].dataType.simpleString()
    schema = (f"`{id_column}` {kind}, component int, n bigint, deviation bigint, whitened double, explained double, identity_error double")
    nothing = rows.sparkSession.createDataFrame([], schema)
    if lengths is None:
        return nothing
    length = lengths["length"]

    def ones(x: np.ndarray) -> np.ndarray:
        return np.ones((len(x), 1))

    sums = _product_sums(vectors, length, ones, lambda x: np.hstack([ones(x), x]))
    if not sums.size:
        return nothing
    n, totals = int(sums[0, 0]), sums[0, 1:].astype(np.int64)
    # Whole numbers near the mean keep the products exact; the rest of the mean is below one.
    near = totals // n
    rest = (totals - n * near) / n
    covariance = _product_sums(vectors, length, lambda x: x - near, lambda x: x - near) / n - np.outer(rest, rest)
    values, directions = leading_components(covariance, most)
    filled = values > length * np.finfo(float).eps * max(values.max(), 1.0)
    if not filled.any():
        return nothing
    explained, weights = values[filled] / np.trace(covariance), directions[:, filled] / np.sqrt(values[filled])
    count = len(explained)

    def whiten(x: np.ndarray) -> np.ndarray:
        return ((x - near) - rest) @ weights

    measured = _product_sums(vectors, length, lambda x: np.hstack([ones(x), whiten(x)]), whiten) / n
    error = float(np.abs(measured[1:] - np.outer(measured[0], measured[0]) - np.eye(count)).max())

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, x = _whole_vectors(batch.column(1), length)
            # Long arithmetic wraps, so a sum that fits is right whatever came between.
            deviation = ((n * x - totals)**2).sum(1)
            beyond = ((n * (x - near - rest))**2).sum(1) >= 2.0**63
            size = len(found) * count
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(np.repeat(found, count))), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), len(found))),
                 pa.array(np.full(size, n)), pa.array(np.repeat(deviation, count), mask=np.repeat(beyond, count)),
                 pa.array(whiten(x).ravel()), pa.array(np.tile(explained, len(found))), pa.array(np.full(size, error))],
                names=[id_column, "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.select(id_column, vector_column).mapInArrow(convert, schema)


def embedding_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight strongest whitened components of all embeddings."""
    return whitened_components(read_table(spark, data_dir, "embeddings"))
