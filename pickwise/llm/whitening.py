"""Whitening of embeddings with exact covariances.

Entries become whole numbers, so that all sums are exact on any partitioning. The covariance of two
dimensions follows from squares alone: it is half of what the variance of their sum exceeds their two
variances by. Squares of centred values are summed for every dimension and every sum of two
dimensions; only these totals, whose number depends on the dimensions alone, reach the driver, which
takes the eigenvectors of the covariance matrix.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pickwise.llm.tables import read

#: An entry c becomes floor(SCALE * c) + SHIFT.
SCALE, SHIFT = 1024, 100_000
COMPONENTS = 8
#: Vectors worked on at a time.
ROWS = 2048


@dataclass
class Whitening:
    """What whitens a vector: number, sums and exact centre of the fitted vectors, and the kept components."""

    n: int
    sums: list[int]
    vectors: np.ndarray
    values: np.ndarray
    explained: np.ndarray

    @property
    def centre(self) -> np.ndarray:
        """The whole numbers next to the means."""
        return np.array([round(s / self.n) for s in self.sums], np.int64)

    @property
    def rest(self) -> np.ndarray:
        """n times the centre less the sum of each dimension, which is small."""
        return np.array([self.n * int(c) - s for c, s in zip(self.centre, self.sums, strict=True)], object)

    def whiten(self, x: np.ndarray) -> np.ndarray:
        """Coordinates of whole-number vectors along the components, each with variance 1."""
        centred = (x - self.centre) + (self.rest / self.n).astype(float)
        return centred @ self.vectors / np.sqrt(self.values)


def usable(vector: Column) -> Column:
    """Whether a vector has entries and all of them are finite."""
    broken = F.exists(vector, lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == float("inf")))
    return vector.isNotNull() & (F.size(vector) > 0) & ~broken


def whole_numbers(column: pa.Array, dimensions: int) -> np.ndarray:
    entries = column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    return np.floor(entries.astype(float) * SCALE).astype(np.int64) + SHIFT


def exact(x: np.ndarray, factor: int, terms: int) -> np.ndarray:
    """The numbers, as Python's if the sum of so many squares of factor times a number might not fit 64 bits."""
    most = factor * (int(np.abs(x).max(initial=0)) + 1)
    return x if most * most * terms < 2**63 else x.astype(object)


def squares(x: np.ndarray, centre: np.ndarray) -> np.ndarray:
    """Sums over the rows of the squares of each dimension, then of each sum of two dimensions."""
    y = exact(x - centre, 2, len(x))
    return np.concatenate([(y**2).sum(axis=0)] + [((y[:, i : i + 1] + y[:, i + 1 :]) ** 2).sum(axis=0) for i in range(y.shape[1] - 1)])


def _totals(batches: Iterator[pa.RecordBatch], dimensions: int, figures: Callable[[np.ndarray], np.ndarray], kind: pa.DataType) -> Iterator[pa.RecordBatch]:
    total = 0
    for batch in batches:
        for at in range(0, batch.num_rows, ROWS):
            part = figures(whole_numbers(batch.column(0).slice(at, ROWS), dimensions))
            total = total + (part.astype(object) if pa.types.is_decimal(kind) else part)
    if not isinstance(total, int):
        values = [Decimal(int(t)) for t in total] if pa.types.is_decimal(kind) else total.tolist()
        yield pa.RecordBatch.from_arrays([pa.array(range(len(values)), pa.int32()), pa.array(values, kind)], ["place", "total"])


def totals(vectors: DataFrame, dimensions: int, figures: Callable[[np.ndarray], np.ndarray], whole: bool = True) -> list:
    """Sums over all vectors of what figures gives for some of them: whole numbers, exactly, or floats."""
    kind, name = (pa.decimal128(38, 0), "decimal(38,0)") if whole else (pa.float64(), "double")
    parts = vectors.mapInArrow(partial(_totals, dimensions=dimensions, figures=figures, kind=kind), f"place int, total {name}")
    rows = parts.groupBy("place").agg(F.sum("total").alias("total")).collect()
    return [int(r.total) if whole else r.total for r in sorted(rows)]


def covariances(n: int, rest: np.ndarray, summed: list[int]) -> np.ndarray:
    """Covariance matrix from the totals of squares(), with the centre made exact."""
    d = len(rest)
    own = [n * s - int(r) ** 2 for s, r in zip(summed, rest, strict=False)]
    out, at = np.diag([v / n**2 for v in own]), d
    for i in range(d):
        for j in range(i + 1, d):
            both = n * summed[at] - int(rest[i] + rest[j]) ** 2
            out[i, j] = out[j, i] = (both - own[i] - own[j]) / (2 * n**2)
            at += 1
    return out


def fit(vectors: DataFrame, n: int, dimensions: int, components: int = COMPONENTS) -> Whitening:
    """Learn the whitening from n usable vectors of one length, in a table with one column.

    Components are numbered by falling variance; those without variance are left out.
    """
    found = Whitening(n, totals(vectors, dimensions, partial(np.sum, axis=0)), *[np.empty(0)] * 3)
    matrix = covariances(n, found.rest, totals(vectors, dimensions, partial(squares, centre=found.centre)))
    values, basis = np.linalg.eigh(matrix)
    order = [i for i in np.argsort(-values, kind="stable") if values[i] > values.max() * dimensions * np.finfo(float).eps][:components]
    found.vectors, found.values, found.explained = basis[:, order], values[order], values[order] / np.trace(matrix)
    return found


def _products(x: np.ndarray, model: Whitening) -> np.ndarray:
    w = model.whiten(x)
    return np.append(w.sum(axis=0), w.T @ w)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """Largest entry by which the covariance of the whitened vectors differs from the identity matrix."""
    k = len(model.values)
    if not k:
        return 0.0
    sums = np.array(totals(vectors, len(model.sums), partial(_products, model=model), whole=False)) / model.n
    return float(np.abs(sums[k:].reshape(k, k) - np.outer(sums[:k], sums[:k]) - np.eye(k)).max())


def _rows(batches: Iterator[pa.RecordBatch], model: Whitening) -> Iterator[pa.RecordBatch]:
    k = len(model.values)
    for whole in batches:
        for at in range(0, whole.num_rows, ROWS):
            batch = whole.slice(at, ROWS)
            x = whole_numbers(batch.column(1), len(model.sums))
            away = exact(x - model.centre, model.n, x.shape[1]) * model.n + model.rest.astype(np.int64)
            deviation = pa.array([Decimal(int(v)) for v in (away**2).sum(axis=1)], pa.decimal128(38, 0))
            row = pa.array(np.repeat(np.arange(len(x)), k))
            columns = [batch.column(0).take(row), np.tile(np.arange(1, k + 1, dtype=np.int32), len(x)), deviation.take(row), model.whiten(x).ravel()]
            yield pa.RecordBatch.from_arrays([pa.array(c) if isinstance(c, np.ndarray) else c for c in columns], ["id", "component", "deviation", "whitened"])


def whitened(vectors: DataFrame, key: str, vector: str, components: int = COMPONENTS) -> DataFrame:
    """Rows (key, component, n, deviation, whitened, explained, identity_error) for each usable vector and component.

    Null and empty vectors and those with null or non-finite entries are left out, and so are all that
    lack the commonest length. Repeated rows count as often as they occur. deviation is the squared
    distance from the mean, times n squared. Entries may be as large as 2 to the power of 40.
    """
    rows = vectors.where(usable(F.col(vector))).select(F.col(key).alias("id"), F.col(vector).alias("vector"))
    kind = rows.schema["id"].dataType.simpleString()
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    schema = f"id {kind}, component int, deviation decimal(38,0), whitened double"
    if lengths is None:
        model, error, out = Whitening(0, [], *[np.empty(0)] * 3), 0.0, vectors.sparkSession.createDataFrame([], schema)
    else:
        rows = rows.where(F.size("vector") == lengths["length"])
        model = fit(rows.select("vector"), lengths["count"], lengths["length"], components)
        error = identity_error(rows.select("vector"), model)
        out = rows.mapInArrow(partial(_rows, model=model), schema)
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")[F.col("component") - 1]
    return out.select(
        F.col("id").alias(key), "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained.alias("explained"), F.lit(error).alias("identity_error"),
    )


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable embedding along the eight components of largest variance.

    deviation is null where it is too large for a long, which takes millions of vectors.
    """
    rows = whitened(read(spark, folder, "embeddings"), "vec_id", "embedding")
    return rows.withColumn("deviation", F.expr("try_cast(deviation as long)"))
