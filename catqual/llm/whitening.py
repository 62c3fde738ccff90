"""Whitening of embeddings: project them on the leading eigenvectors of their covariance,
each scaled to variance 1.

Spark adds up the covariance of the distinct vectors. The eigenvalues of that one small matrix
are found by spectrum slicing: an LDLᵀ factorisation of the matrix less a shift counts those
above the shift, which isolates each; Rayleigh quotient iteration then converges on it.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from catqual.llm.frames import read_table, stored

_EPS = np.finfo(float).eps
_LONGEST = 9.2e18


class Whitening(NamedTuple):
    """What ``fit`` learned. The mean is ``sums / n``; ``axes`` has one column a component."""
    n: int
    sums: list
    values: np.ndarray
    axes: np.ndarray
    trace: float
    error: float


def above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are greater than ``shift``.

    By Sylvester's law of inertia they are as many as the positive eigenvalues of D in
    LDLᵀ = matrix - shift. Bunch-Kaufman pivots keep the factorisation stable; each of their
    2x2 blocks has one positive and one negative eigenvalue.
    """
    a = matrix - shift * np.eye(len(matrix))
    positive = 0
    while len(a):
        below = np.abs(a[1:, 0])
        most = below.max(initial=0)
        size = 1
        if abs(a[0, 0]) < 0.6404 * most:
            r = 1 + int(below.argmax())
            across = np.delete(np.abs(a[r]), r).max()
            if abs(a[0, 0]) * across < 0.6404 * most ** 2:
                size = 1 if abs(a[r, r]) >= 0.6404 * across else 2
                order = np.arange(len(a))
                order[[size - 1, r]] = order[[r, size - 1]]
                a = a[np.ix_(order, order)]
        if size == 2:
            positive += 1
            a = a[2:, 2:] - a[2:, :2] @ np.linalg.solve(a[:2, :2], a[:2, 2:])
        else:
            positive += a[0, 0] > 0
            a = a[1:, 1:] - np.outer(a[1:, 0], a[1:, 0]) / a[0, 0] if most else a[1:, 1:]
    return int(positive)


def leading(matrix: np.ndarray, number: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``number`` greatest eigenvalues of a symmetric matrix, falling, and their unit vectors
    as columns. Equal eigenvalues get orthogonal vectors of their common space."""
    number = min(number, len(matrix))
    bound = np.abs(matrix).sum(1).max(initial=0) or 1.0
    near = 64 * _EPS * bound
    counts = {-1.01 * bound: len(matrix), 1.01 * bound: 0}
    values, axes = np.empty(0), np.empty((len(matrix), 0))
    random = np.random.default_rng(3)

    def count(shift: float) -> int:
        if shift not in counts:
            counts[shift] = above(matrix, shift)
        return counts[shift]

    for k in range(1, number + 1):
        while True:
            low = max(s for s, c in counts.items() if c >= k)
            high = min(s for s, c in counts.items() if c < k and s > low)
            middle = (low + high) / 2
            together = high - low <= 4 * near
            if count(low) - count(high) > 1 and not together:
                count(middle)
                continue
            value, axis = _rayleigh(matrix, middle, axes, random.normal(size=len(matrix)), bound, fixed=together)
            # The counts on both sides of the value certify that it is number k.
            if together or low < value <= high and count(value - near) >= k > count(value + near):
                break
            count(middle)
        values, axes = np.append(values, value), np.column_stack((axes, axis))
    return values, axes


def _rayleigh(matrix, shift, known, vector, bound, fixed) -> tuple[float, np.ndarray]:
    """An eigenvalue near ``shift`` and its vector, orthogonal to the ``known`` ones: inverse
    iteration at first, then with the Rayleigh quotient as the shift unless ``fixed``."""
    eye = np.eye(len(matrix))
    for step in range(30):
        try:
            vector = np.linalg.solve(matrix - shift * eye, vector)
        except np.linalg.LinAlgError:
            vector = np.linalg.solve(matrix - (shift + 4 * _EPS * bound) * eye, vector)
        for _ in range(2):
            vector = vector / np.linalg.norm(vector)
            vector = vector - known @ (known.T @ vector)
        vector = vector / np.linalg.norm(vector)
        value = float(vector @ matrix @ vector)
        if np.linalg.norm(matrix @ vector - value * vector) <= 8 * _EPS * bound and step > 2:
            break
        if step > 1 and not fixed:
            shift = value
    return value, vector


def _matrix(batch: pa.RecordBatch, column: str, model: Whitening) -> np.ndarray:
    """The vectors less the mean. Its whole part is taken off first, so that nothing is lost
    where the mean is much greater than the deviations."""
    rows = batch.column(column).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
    whole = [s // model.n for s in model.sums]
    part = [(s - w * model.n) / model.n for s, w in zip(model.sums, whole)]
    return (rows - np.array(whole, rows.dtype)).astype(float) - np.array(part, float)


def _moments(vectors: DataFrame, model: Whitening) -> np.ndarray:
    """The covariance of the vectors less the mean, projected on the model's axes. Every task
    sends one sum a cell, whatever the number of rows."""
    size = model.axes.shape[1]
    i, j = np.triu_indices(size)

    def products(batches):
        total = np.zeros((size, size))
        for batch in batches:
            if batch.num_rows:
                rows = _matrix(batch, "x", model) @ model.axes
                total += rows.T @ rows
        yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total[i, j])], ["i", "j", "v"])

    cells = vectors.mapInArrow(products, "i long, j long, v double").groupBy("i", "j").agg(F.sum("v").alias("v"))
    out = np.zeros((size, size))
    for cell in cells.collect():
        out[cell.i, cell.j] = out[cell.j, cell.i] = cell.v / model.n
    return out


def fit(rows: DataFrame, vector: str, components: int = 16) -> Whitening | None:
    """Learn the whitening from each distinct vector of ``rows``, an array of numbers, once.

    Vectors that are null, empty or hold a null or a number that is not finite take no part, nor
    do those of another length than the commonest (the greater of two as common). Directions
    in which the vectors do not vary are no components, so there can be fewer than
    ``components``. None where no direction is left, as in an empty table.
    """
    vectors = stored(rows.select(F.col(vector).alias("x")).where(usable("x")).distinct(), "distinct")
    sizes = vectors.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if sizes is None:
        return None
    vectors = vectors.where(F.size("x") == sizes["size"])
    totals = vectors.select(F.posexplode("x").alias("at", "v")).groupBy("at").agg(F.sum("v").alias("s"))
    sums = [r.s for r in totals.orderBy("at").collect()]
    whole = Whitening(sizes["count"], sums, np.ones(len(sums)), np.eye(len(sums)), 0.0, 0.0)
    covariance = _moments(vectors, whole)
    values, axes = leading(covariance, components)
    trace = float(np.trace(covariance))
    varied = values > 1e-12 * trace
    if not varied.any():
        return None
    model = whole._replace(values=values[varied], axes=axes[:, varied] / np.sqrt(values[varied]), trace=trace)
    return model._replace(error=float(np.abs(_moments(vectors, model) - np.eye(varied.sum())).max()))


def usable(vector: str):
    """Whether a vector has numbers only. Infinities and NaN differ from themselves less themselves."""
    return F.coalesce((F.size(vector) > 0) & F.forall(
        vector, lambda v: v.isNotNull() & ~F.isnan(v.cast("double")) & (F.abs(v.cast("double")) != float("inf"))),
        F.lit(False))


def whitened(rows: DataFrame, vector: str, model: Whitening) -> DataFrame:
    """``rows`` with the column ``whitened``, an array with one number a component. Rows whose
    vector took no part in ``fit`` are left out."""
    def project(batches):
        for batch in batches:
            if batch.num_rows:
                found = pa.array(list(_matrix(batch, vector, model) @ model.axes), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([*batch.columns, found], [*batch.schema.names, "whitened"])

    rows = rows.where(usable(vector) & (F.size(vector) == len(model.sums)))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
    return rows.mapInArrow(project, f"{kinds}, whitened array<double>")


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Per embedding and component: its whitened value, beside how many distinct vectors the
    components rest on, the vector's squared distance from their mean (times n squared, as a
    whole number; null where a long can't hold it), the component's share of the variance
    and how far the whitened covariance is from the identity.

    The embeddings' numbers are rounded down to steps of 1/64; more than a billion steps count as a billion.
    """
    rows = read_table(spark, folder, "embeddings").where(usable("embedding"))
    steps = F.transform("embedding", lambda c: F.floor(F.greatest(F.lit(-1e9), F.least(F.lit(1e9), 64 * c.cast("double")))) + 1000000)
    rows = rows.select("vec_id", steps.alias("x"))
    model = fit(rows, "x")
    if model is None:
        return spark.createDataFrame([], "vec_id long, component int, n long, deviation long, whitened double, "
                                         "explained double, identity_error double")
    sums = F.array(*[F.lit(s).cast("long") for s in model.sums])

    def distance(kind: str):
        parts = F.zip_with("x", sums, lambda x, s: (F.lit(model.n).cast("long") * x - s).cast(kind))
        return F.aggregate(parts, F.lit(0).cast(kind), lambda total, part: total + part * part)

    shares = F.array(*[F.lit(float(v / model.trace)) for v in model.values])
    return whitened(rows, "x", model).select(
        "vec_id", F.when(distance("double") < _LONGEST, distance("long")).alias("deviation"),
        F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation",
        "whitened", F.get(shares, F.col("at")).alias("explained"), F.lit(model.error).alias("identity_error"))
