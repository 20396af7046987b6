"""Whitening of embeddings: decorrelated components of unit variance, by falling variance.

The model is fitted on each distinct vector once, so that copies carry no weight.  Tasks add up
exact sums first and products of the centred vectors after that; a sum of matrices is itself
shuffled by matrix row, so only one matrix of dimension by dimension numbers reaches the driver,
whatever the number of vectors.  Its leading eigenvectors, scaled to unit variance, are broadcast
and every vector is projected on them where it is read.

Vectors are integers, which makes sums and deviations exact.

Defined cases: null vectors take no part and give no rows; a shorter vector counts as padded with
zeros; directions in which the vectors don't vary are no components, so there may be fewer than
asked for, and none for a single distinct vector or an empty table; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.llm.eigen import leading_eigenpairs
from kestrel.llm.vector_search import padded_matrix
from kestrel.session import scratch_path

#: Variance under this part of the largest one is rounding error.
LEAST_VARIANCE = 1e-10


def sum_of_matrices(frame: DataFrame, matrix_of: Callable[[pa.RecordBatch], np.ndarray], shape: tuple[int, int],
                    dtype: type) -> np.ndarray:
    """Add up one matrix per batch of ``frame`` over all batches."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape, dtype)
        for batch in batches:
            total += matrix_of(batch)
        yield pa.record_batch({"row": np.arange(shape[0]), "numbers": pa.array([x.tobytes() for x in total], pa.binary())})

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for row, numbers in zip(*(batch.column(i).to_pylist() for i in (0, 1))):
                totals[row] = totals.get(row, 0) + np.frombuffer(numbers, dtype)
        yield pa.record_batch({"row": pa.array(list(totals), pa.int64()),
                               "numbers": pa.array([x.tobytes() for x in totals.values()], pa.binary())})

    rows = frame.mapInArrow(add, "row long, numbers binary").repartition("row") \
        .mapInArrow(merge, "row long, numbers binary").collect()
    total = np.zeros(shape, dtype)
    for row, numbers in rows:
        total[row] = np.frombuffer(numbers, dtype)
    return total


@dataclass
class Whitening:
    """``projection`` has one row per component; ``explained`` are their shares of the variance.

    ``identity_error`` is how far the covariance of the whitened fit vectors is from the identity.
    """

    count: int
    sums: np.ndarray
    projection: np.ndarray
    explained: np.ndarray
    identity_error: float

    @classmethod
    def fit(cls, vectors: DataFrame, components: int = 16, vector: str = "vector") -> Whitening:
        """Learn up to so many components from the distinct vectors (arrays of long)."""
        spark = vectors.sparkSession
        path = scratch_path(spark, "distinct-vectors")
        vectors.select(F.col(vector).alias("vector")).where("vector IS NOT NULL").distinct().write.parquet(path)
        distinct = spark.read.parquet(path)
        count, width = distinct.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
        if not count:
            return cls(0, np.zeros(0, np.int64), np.zeros((0, 0)), np.zeros(0), 0.0)
        sums = sum_of_matrices(distinct, lambda b: padded_matrix(b.column(0), width).sum(axis=0, keepdims=True),
                               (1, width), np.int64)[0]
        model = cls(count, sums, np.zeros((0, width)), np.zeros(0), 0.0)

        def products(batch: pa.RecordBatch) -> np.ndarray:
            centred = model.deviations(batch.column(0)) / count
            return centred.T @ centred

        covariance = sum_of_matrices(distinct, products, (width, width), float) / count
        values, directions = leading_eigenpairs(covariance, components)
        some = values > LEAST_VARIANCE * values[:1].sum()
        values, directions = values[some], directions[some]
        model = cls(count, sums, directions / np.sqrt(values)[:, None], values / max(np.trace(covariance), 1e-300), 0.0)

        def whitened_products(batch: pa.RecordBatch) -> np.ndarray:
            white = model.deviations(batch.column(0)) / count @ model.projection.T
            return white.T @ white

        if k := len(values):
            error = sum_of_matrices(distinct, whitened_products, (k, k), float) / count - np.eye(k)
            model = cls(count, sums, model.projection, model.explained, float(np.abs(error).max()))
        return model

    def deviations(self, vectors: pa.ListArray) -> np.ndarray:
        """``count`` times the difference of each vector from the mean, as exact integers."""
        return self.count * padded_matrix(vectors, len(self.sums)) - self.sums

    def apply(self, vectors: DataFrame, keep: Sequence[str] = ("vec_id",), vector: str = "vector") -> DataFrame:
        """The ``keep`` columns with ``deviation`` and ``whitened`` (one number per component).

        ``deviation`` is the squared distance from the mean times the square of ``count``.
        """
        shared = vectors.sparkSession.sparkContext.broadcast(self)

        def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            model = shared.value
            for batch in batches:
                apart = model.deviations(batch.column("vector"))
                white = apart / model.count @ model.projection.T
                if float(np.abs(apart).max(initial=0)) ** 2 * max(apart.shape[1], 1) >= 2**62:
                    apart = apart.astype(object)  # whole numbers of any size
                squares = [str(x) for x in (apart * apart).sum(axis=1).tolist()]
                yield pa.record_batch({
                    "row": batch.column("row"), "deviation": pa.array(squares, pa.string()),
                    "whitened": pa.array(list(white), pa.list_(pa.float64()))})

        rows = vectors.select(F.struct(*keep).alias("row"), F.col(vector).alias("vector")).where("vector IS NOT NULL")
        return rows.mapInArrow(
            project, f"row {rows.schema['row'].dataType.simpleString()}, deviation string, whitened array<double>"
        ).select("row.*", F.col("deviation").cast("decimal(38,0)").alias("deviation"), "whitened")
