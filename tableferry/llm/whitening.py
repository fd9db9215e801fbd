"""PCA whitening: project embeddings onto their principal components, giving uncorrelated unit-variance coordinates.

The fit never forms the covariance matrix, because squaring would lose the low-variance components. Each task
reduces its centred rows to a triangular factor by blockwise QR, and the factors are merged by tree reduction. Only
the last few, whose size depends on the dimension alone, are collected to the driver for the final decomposition.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.functions.columns import column
from tableferry.llm.bidiagonal import EPSILON, right_singular_pairs
from tableferry.storage.scratch import scratch_space

# Number of factors merged by each task, or by the driver.
FAN_IN = 16
SCATTER_SCHEMA = "count long, mean array<double>, factor array<double>"
MODEL_SCHEMA = "count long, mean array<double>, directions array<double>, variances array<double>, total double"


@dataclass(frozen=True)
class ScatterMatrix:
    """Summary of ``count`` rows: their ``mean`` and a ``factor`` R, where R'R is the sum of centred outer products."""

    count: int
    mean: np.ndarray
    factor: np.ndarray

    @classmethod
    def of_block(cls, rows: np.ndarray) -> ScatterMatrix:
        # Subtract the first row before centring so that a constant column becomes exactly zero.
        offsets = rows - rows[0]
        return cls(
            len(rows), rows[0] + offsets.mean(axis=0), offsets - offsets.mean(axis=0)
        )

    @classmethod
    def of_all(
        cls, scatters: Iterable[ScatterMatrix], dimensions: int
    ) -> ScatterMatrix:
        return reduce(
            cls.merged,
            scatters,
            cls(0, np.zeros(dimensions), np.zeros((dimensions, dimensions))),
        )

    def merged(self, other: ScatterMatrix) -> ScatterMatrix:
        """Merge two scatter matrices. An extra stacked row corrects for recentring on the combined mean."""
        count = self.count + other.count
        mean_delta = other.mean - self.mean
        stacked = np.vstack(
            [
                self.factor,
                other.factor,
                math.sqrt(self.count * other.count / count) * mean_delta,
            ]
        )
        return ScatterMatrix(
            count,
            self.mean + mean_delta * (other.count / count),
            np.linalg.qr(stacked, mode="r"),
        )


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``count`` vectors: their ``mean``, principal ``directions`` and ``variances``.

    Directions are unit column vectors in order of descending variance, signed so that the entry of largest
    magnitude is positive. Variances are population variances (divided by ``count``).
    """

    count: int
    mean: np.ndarray
    directions: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def load(cls, spark: SparkSession, directory: str) -> WhiteningModel:
        """Load a model written by :meth:`save`. The round trip is bit-exact."""
        count, mean, directions, variances, total_variance = (
            spark.read.schema(MODEL_SCHEMA).parquet(directory).first()
        )
        shape = len(mean), len(variances)
        return cls(
            count,
            np.array(mean),
            np.reshape(directions, shape),
            np.array(variances),
            total_variance,
        )

    def save(self, spark: SparkSession, directory: str) -> None:
        """Write the model to a new directory, so later vectors (e.g. search queries) get the same transform."""
        arrays = {
            name: [getattr(self, name).ravel()]
            for name in ("mean", "directions", "variances")
        }
        model_table = pa.table(
            {"count": [self.count], **arrays, "total": [self.total_variance]}
        )
        spark.createDataFrame(model_table, MODEL_SCHEMA).write.parquet(directory)

    @property
    def explained(self) -> np.ndarray:
        """The explained variance ratio of each component, relative to the total variance in all dimensions."""
        return self.variances / (self.total_variance or 1.0)

    def whiten(self, vector_column: str = "embedding") -> Column:
        """Return an array column of whitened coordinates, null for invalid vectors that fitting would skip.

        Only the vector column is read, so duplicate rows give the same result.
        """
        mean = self.mean
        weights = self.directions / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            coordinates = (_to_matrix(vectors.drop_null(), len(mean)) - mean) @ weights
            end_offsets = (
                np.cumsum(vectors.is_valid().to_numpy(zero_copy_only=False))
                * weights.shape[1]
            )
            offsets = np.append(0, end_offsets).astype(np.int32)
            return pa.ListArray.from_arrays(
                offsets, coordinates.ravel(), mask=vectors.is_null()
            )

        return project(
            F.when(
                is_valid_vector(vector_column, len(mean)),
                _to_double_array(vector_column),
            )
        )

    def identity_error(
        self, rows: DataFrame, vector_column: str = "embedding"
    ) -> float:
        """Return the maximum absolute difference between the covariance of all whitened rows and the identity."""
        num_components = len(self.variances)
        scatter = compute_scatter(
            rows.select(self.whiten(vector_column)), num_components
        )
        return float(
            np.abs(
                scatter.factor.T @ scatter.factor / max(scatter.count, 1)
                - np.eye(num_components)
            ).max(initial=0.0)
        )


def fit_whitening(
    rows: DataFrame,
    components: int | None = None,
    vector_column: str = "embedding",
    dimensions: int | None = None,
) -> WhiteningModel:
    """Fit a whitening model on all valid vectors, keeping at most ``components`` principal components.

    A vector is skipped if it is null or empty, contains a null or non-finite element, or does not have
    ``dimensions`` elements. ``dimensions`` defaults to the most common length, with ties going to the larger.
    Zero-variance directions cannot be scaled and are dropped, so an empty table, a single row or all-identical
    rows give no components. Directions with equal variance form an arbitrary orthogonal basis of their subspace.
    Rows are not deduplicated, and other columns are ignored. Memory use is quadratic in the dimension.
    """
    if dimensions is None:
        length_counts = (
            rows.where(is_valid_vector(vector_column))
            .groupBy(F.size(column(vector_column)).alias("length"))
            .count()
        )
        dimensions = (
            length_counts.agg(F.max(F.struct("count", "length"))["length"]).first()[0]
            or 0
        )
    scatter = compute_scatter(
        rows.where(is_valid_vector(vector_column, dimensions)).select(
            _to_double_array(vector_column)
        ),
        dimensions,
    )

    # Bound the rounding error that the rows and their means can leave in a zero-variance direction.
    factor_norm = np.linalg.norm(scatter.factor)
    tolerance = EPSILON * (
        4 * dimensions * factor_norm
        + math.sqrt(scatter.count) * np.linalg.norm(scatter.mean)
    )
    singular_values, directions = right_singular_pairs(
        scatter.factor, dimensions if components is None else components, tolerance
    )
    signs = [
        np.sign(direction[np.abs(direction).argmax()]) for direction in directions.T
    ]
    divisor = max(scatter.count, 1)
    variances = singular_values[: len(signs)] ** 2 / divisor
    return WhiteningModel(
        scatter.count,
        scatter.mean,
        directions * signs,
        variances,
        float(factor_norm**2 / divisor),
    )


def is_valid_vector(vector_column: str, dimensions: int | None = None) -> Column:
    """Check that a vector is non-empty, all finite, and of length ``dimensions`` if given. Null for a null vector."""
    vector = _to_double_array(vector_column)
    # Spark sorts nulls first and treats NaN as greater than any other number.
    is_finite = (F.get(F.sort_array(vector), 0) > -math.inf) & (
        F.array_max(vector) < math.inf
    )
    return (
        is_finite if dimensions is None else is_finite & (F.size(vector) == dimensions)
    )


def compute_scatter(vectors: DataFrame, dimensions: int) -> ScatterMatrix:
    """Compute the scatter matrix of a single-column DataFrame of arrays, ignoring nulls.

    Each level of the tree reduction is materialised in scratch space.
    """

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (_to_matrix(batch[0].drop_null(), dimensions) for batch in batches)
        return _packed(
            ScatterMatrix.of_all(
                map(ScatterMatrix.of_block, filter(len, blocks)), dimensions
            )
        )

    def reduce_factors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _packed(
            ScatterMatrix.of_all(_deserialise_scatters(batches, dimensions), dimensions)
        )

    with scratch_space(vectors.sparkSession) as scratch:
        level = scratch.stage(vectors.mapInArrow(reduce_rows, SCATTER_SCHEMA))
        while level.count > FAN_IN:
            repartitioned = level.rows.repartition(math.ceil(level.count / FAN_IN))
            level = scratch.stage(
                repartitioned.mapInArrow(reduce_factors, SCATTER_SCHEMA)
            )
        return ScatterMatrix.of_all(
            _deserialise_scatters(level.rows.toArrow().to_batches(), dimensions),
            dimensions,
        )


def _to_double_array(vector_column: str) -> Column:
    return column(vector_column).cast("array<double>")


def _to_matrix(vectors: pa.ListArray, dimensions: int) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), dimensions)


def _packed(scatter: ScatterMatrix) -> Iterator[pa.RecordBatch]:
    if scatter.count:
        yield pa.record_batch(
            {
                "count": [scatter.count],
                "mean": [scatter.mean],
                "factor": [scatter.factor.ravel()],
            }
        )


def _deserialise_scatters(
    batches: Iterable[pa.RecordBatch], dimensions: int
) -> Iterator[ScatterMatrix]:
    for batch in batches:
        for count, mean, factor in zip(*batch.columns):
            factor_matrix = factor.values.to_numpy().reshape(dimensions, dimensions)
            yield ScatterMatrix(count.as_py(), mean.values.to_numpy(), factor_matrix)
