"""Whitening of vectors by an eigendecomposition that is updated row by row and shared out.

Each task keeps the spectrum of the vectors that it has seen: their number, mean, and the
eigenvalues and eigenvectors of their scatter matrix. A new vector is a centred rank-one update, whose
eigenvalues are the roots of a secular equation; directions that it doesn't touch, and one of each two
equal eigenvalues, are deflated. A batch of rows is first reduced to the rows of its triangular factor, which
have the same scatter, so that a batch needs no more updates than a vector has entries. Two spectra combine by
rank-one updates as well, in a tree of tasks. The combined eigenvectors are then refined: the exactly centred
vectors are projected on them, and the small covariance matrix of the projections is solved (Rayleigh-Ritz).
"""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from decimal import Decimal
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopwright.session import shared_dir

SCALE, SHIFT = 64, 1_000_000
#: Scaled entries beyond this size can't be summed exactly; their vectors are left out.
LARGEST = 1 << 40
COMPONENTS = 32
#: Partial results that one task combines.
COMBINED_AT_ONCE = 16
HALVINGS = 60
EPS = np.finfo(float).eps


def secular_roots(poles: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """``root - pole`` for each root (rows) and pole (columns) of ``1 + sum(weights / (poles - root)) = 0``.

    ``poles`` ascend without ties. Each root is found by bisection as its distance from the nearer pole beside it.
    """
    ends = np.append(poles[1:], poles[-1] + weights.sum())
    half = (ends - poles) / 2
    gaps = poles[None, :] - poles[:, None]
    with np.errstate(divide="ignore", invalid="ignore"):
        upper = 1 + (weights / (gaps - half[:, None])).sum(1) < 0
        upper[-1] = False
        base = np.arange(len(poles)) + upper
        gaps = poles[None, :] - poles[base][:, None]
        low, high = np.where(upper, -half, 0.0), np.where(upper, 0.0, half)
        high[-1] = 2 * half[-1]
        for _ in range(HALVINGS):
            middle = (low + high) / 2
            below = 1 + (weights / (gaps - middle[:, None])).sum(1) < 0
            low, high = np.where(below, middle, low), np.where(below, high, middle)
    return (low + high)[:, None] / 2 - gaps


def updated(values: np.ndarray, vectors: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The eigenvalues, ascending, and eigenvectors of a matrix after ``row`` times itself is added."""
    z = row @ vectors
    small = 8 * EPS * max(values[-1], z @ z)
    if z @ z == 0:
        return values, vectors
    vectors = vectors.copy()
    for i in np.flatnonzero(np.diff(values) <= small):
        # Of two equal eigenvalues, one direction is turned away from the row.
        length = np.hypot(z[i], z[i + 1])
        if length:
            c, s = z[i + 1] / length, z[i] / length
            vectors[:, [i, i + 1]] = vectors[:, [i, i + 1]] @ np.array([[c, s], [-s, c]])
            z[i], z[i + 1] = 0.0, length
    touched = np.abs(z) * np.sqrt(z @ z) > small
    if not touched.any():
        return values, vectors
    poles, z = values[touched], z[touched]
    away = secular_roots(poles, z**2)
    # Weights for which the roots are exact keep the eigenvectors at right angles.
    gaps = poles[:, None] - poles[None, :]
    np.fill_diagonal(gaps, 1.0)
    exact = np.sqrt(np.abs((away / gaps).prod(0))) * np.where(z < 0, -1, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        turned = np.nan_to_num(exact / away, nan=1.0, posinf=1e300, neginf=-1e300)
    turned /= np.abs(turned).max(1, keepdims=True)
    turned /= np.linalg.norm(turned, axis=1, keepdims=True)
    values = values.copy()
    values[touched] = poles + away.diagonal()
    vectors[:, touched] = vectors[:, touched] @ turned.T
    order = np.argsort(values, kind="stable")
    return values[order], vectors[:, order]


class Spectrum(NamedTuple):
    """Number, exact sum, and the eigenvalues and eigenvectors of the scatter of some vectors."""

    count: int
    total: np.ndarray
    values: np.ndarray
    vectors: np.ndarray


def with_rows(a: Spectrum, count: int, total: np.ndarray, rows: np.ndarray) -> Spectrum:
    """The spectrum after ``count`` more vectors with this ``total``, whose scatter is that of the centred ``rows``."""
    values, vectors = a.values, a.vectors
    if a.count:
        apart = (total / count - a.total / a.count).astype(float) * np.sqrt(a.count * count / (a.count + count))
        values, vectors = updated(values, vectors, apart)
    for row in rows:
        values, vectors = updated(values, vectors, row)
    return Spectrum(a.count + count, a.total + total, values, vectors)


def combine(a: Spectrum, b: Spectrum) -> Spectrum:
    """The spectrum of both sets of vectors."""
    if not a.count or not b.count:
        return a if a.count else b
    return with_rows(a, b.count, b.total, (b.vectors * np.sqrt(np.maximum(b.values, 0))).T)


def add_rows(spectrum: Spectrum, rows: np.ndarray) -> Spectrum:
    """The spectrum with a batch of whole-number rows added."""
    total = rows.sum(0).astype(object)
    return with_rows(spectrum, len(rows), total, np.linalg.qr(rows - (total / len(rows)).astype(float), mode="r"))


def usable_vectors(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id, v``: vectors without null, non-finite or huge entries, of the commonest length (of equally common ones the longest)."""
    x = F.col(vector_column).cast("array<double>")
    usable = F.forall(x, lambda c: F.coalesce(F.abs(c) < LARGEST / SCALE, F.lit(False)))
    rows = vectors.where(usable & (F.size(x) > 0)).select(F.col(id_column).alias("vec_id"), x.alias("v"))
    common = rows.groupBy(F.size("v").alias("entries")).count().orderBy(F.desc("count"), F.desc("entries")).first()
    return rows.where(F.size("v") == (common["entries"] if common else 0))


def whole_numbers(column: pa.Array) -> np.ndarray:
    """Scaled vectors as a matrix, before the shift."""
    return np.floor(SCALE * column.flatten().to_numpy(zero_copy_only=False)).astype("i8").reshape(len(column), -1)


def gathered(rows: DataFrame, start: object, add: Callable, merge: Callable, path: str) -> object:
    """What all rows add up to: ``add`` takes batches in each task, ``merge`` combines results in a tree of tasks."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        state = start
        for batch in batches:
            if batch.num_rows:
                state = add(state, whole_numbers(batch.column(0)))
        yield pa.RecordBatch.from_pydict({"state": [pickle.dumps(tuple(state))]})

    def join(parts: pd.DataFrame) -> pd.DataFrame:
        states = [type(start)(*pickle.loads(x)) for x in parts.sort_values("place")["state"]]
        state = states[0]
        for other in states[1:]:
            state = merge(state, other)
        return pd.DataFrame({"state": [pickle.dumps(tuple(state))]})

    spark, level = rows.sparkSession, 0
    states = rows.select("v").mapInArrow(read, "state binary")
    while True:
        states.withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{path}/{level}")
        states = spark.read.parquet(f"{path}/{level}")
        if (count := states.count()) <= 1:
            found = states.first()
            return type(start)(*pickle.loads(found["state"])) if found else start
        groups = -(-count // COMBINED_AT_ONCE)
        states = states.groupBy(F.pmod(F.xxhash64("place"), F.lit(groups))).applyInPandas(join, "state binary")
        level += 1


class Products(NamedTuple):
    """The sum of the products of projected rows."""

    matrix: np.ndarray


class Whitening(NamedTuple):
    """Exact count and sums, the mean, and a column for each component that also divides by its deviation."""

    count: int
    total: np.ndarray
    mean: np.ndarray
    components: np.ndarray
    explained: np.ndarray
    identity_error: float


def fit_whitening(vectors: DataFrame, components: int = COMPONENTS) -> Whitening | None:
    """Fit on all ``vectors`` (``vec_id, v``); None without any. Components without variance are left out."""
    first = vectors.first()
    if first is None:
        return None
    size = len(first["v"])
    path = shared_dir(vectors.sparkSession, "whitening")
    start = Spectrum(0, np.zeros(size, object), np.zeros(size), np.eye(size))
    spectrum = gathered(vectors, start, add_rows, combine, f"{path}/spectra")
    mean = (spectrum.total / spectrum.count).astype(float)

    def products(onto: np.ndarray, name: str) -> np.ndarray:
        def add(state: Products, rows: np.ndarray) -> Products:
            seen = (rows - mean) @ onto
            return Products(state.matrix + seen.T @ seen)

        zero = Products(np.zeros((onto.shape[1], onto.shape[1])))
        return gathered(vectors, zero, add, lambda a, b: Products(a.matrix + b.matrix), f"{path}/{name}").matrix / spectrum.count

    basis = np.linalg.qr(spectrum.vectors[:, ::-1])[0]
    values, turned = np.linalg.eigh(products(basis, "refined"))
    kept = np.flatnonzero(values > values[-1] * size * EPS)[::-1][:components]
    axes = basis @ turned[:, kept]
    axes *= np.where(axes[np.abs(axes).argmax(0), range(len(kept))] < 0, -1, 1)
    axes /= np.sqrt(values[kept])
    error = np.abs(products(axes, "checked") - np.eye(len(kept))).max(initial=0.0)
    return Whitening(spectrum.count, spectrum.total, mean, axes, values[kept] / values.sum(), float(error))


def squared_deviations(rows: np.ndarray, count: int, total: np.ndarray) -> list[int]:
    """The exact sum of ``(count * entry - total) ** 2`` of each row."""
    middle = total // count
    near, rest = rows - middle.astype("i8"), total - middle * count
    largest = count * (int(np.abs(near).max(initial=0)) + 1)
    if largest**2 * rows.shape[1] < 1 << 63:
        return ((count * near - rest.astype("i8")) ** 2).sum(1).tolist()
    return ((count * near.astype(object) - rest) ** 2).sum(1).tolist()


def whitened(vectors: DataFrame, fit: Whitening) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: a row for each vector and component."""
    kept = len(fit.explained)
    types = vectors.select("vec_id").schema[0].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = whole_numbers(batch.column(1))
            size = len(rows) * kept
            far = pa.array([Decimal(x) for x in squared_deviations(rows, fit.count, fit.total)], pa.decimal128(38, 0))
            each = pa.array(np.repeat(np.arange(len(rows)), kept))
            yield pa.RecordBatch.from_pydict({
                "vec_id": batch.column(0).take(each),
                "component": np.tile(np.arange(1, kept + 1, dtype="i4"), len(rows)),
                "n": np.full(size, fit.count),
                "deviation": far.take(each),
                "whitened": ((rows - fit.mean) @ fit.components).ravel(),
                "explained": np.tile(fit.explained, len(rows)),
                "identity_error": np.full(size, fit.identity_error),
            })

    return vectors.select("vec_id", "v").mapInArrow(read, f"vec_id {types}, component int, n long, deviation decimal(38,0), whitened double, explained double, identity_error double")


def whiten(vectors: DataFrame, components: int = COMPONENTS, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Fit a whitening on all usable vectors and apply it to them.

    Entries are scaled to whole numbers. Null vectors and those with null, non-finite or huge entries, or of another length
    than most, are left out. Repeated rows count and are returned as often as they occur; other columns take
    no part. Without usable vectors, or if all are equal, there are no rows.
    """
    rows = usable_vectors(vectors, id_column, vector_column)
    fit = fit_whitening(rows, components)
    if fit is None:
        none = np.zeros(0)
        fit = Whitening(1, none.astype(object), none, np.zeros((0, 0)), none, 0.0)
        rows = rows.limit(0)
    return whitened(rows, fit)


def run_whiten(spark: SparkSession, root: str) -> DataFrame:
    """All embeddings on their 32 strongest components; a deviation too large for 64 bits is null."""
    found = whiten(spark.read.parquet(f"{root}/embeddings.parquet").select("vec_id", "embedding"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))
