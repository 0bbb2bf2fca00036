"""PCA whitening: project embeddings onto their principal components, each scaled to unit variance.

The covariance matrix is never materialized. Each matrix product requested by ``subspace`` is one pass in which
every task centres its rows X and accumulates ``X.T @ (X @ Q)``. Only Q and partial sums of the same shape
(the number of dimensions by a few dozen columns) are transferred between the tasks and the driver.
"""

import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from decimal import Decimal
from fractions import Fraction
from math import ceil, isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_size, arrow_udf, when

from leaselens.distributed.scratch import scratch_scope, scratch_table
from leaselens.functions.columns import ColumnOrName, to_column
from leaselens.llm.arrays import sizes_to_offsets
from leaselens.llm.memory import use_small_batches
from leaselens.llm.subspace import TOLERANCE, compute_top_eigenpairs
from leaselens.llm.vectors import (
    VectorBytes,
    as_matrix,
    is_valid_vector,
    select_valid_vectors,
)
from leaselens.sources import files

_ENTRIES_PER_TASK = 1 << 20

# Partial sums are merged by tree aggregation, so neither a task nor the driver receives more than this many.
_FAN_IN = 64

# The largest integer whose square fits in an int64.
_INT64_MAX_SQRT = isqrt(2**63 - 1)


@dataclass(frozen=True)
class Centroid:
    """The mean of a set of vectors, stored as their ``count`` and per-dimension ``sums`` (exact for integers)."""

    count: int
    sums: tuple[Fraction, ...]

    def centred(self, matrix: np.ndarray) -> np.ndarray:
        """Subtract the mean from each row, in two steps so that a large common offset loses no precision."""
        means = [total / self.count for total in self.sums]
        approx_means = np.array([float(mean) for mean in means]).astype(matrix.dtype)
        return (
            matrix
            - approx_means
            - [
                float(mean - Fraction(approx))
                for mean, approx in zip(means, approx_means.tolist(), strict=True)
            ]
        )

    def deviation(self, vector: ColumnOrName) -> Column:
        """Compute the exact sum of ``(count * x - sum) ** 2`` over a ``fitting`` integer vector. Null on int64 overflow.

        Intermediate products may wrap around, which is harmless as long as the true difference is small.
        This is checked by comparing each element against precomputed bounds.
        """
        count = self.count
        sums = [int(total) for total in self.sums]
        lower_bounds = np.array(
            [max(-((_INT64_MAX_SQRT - total) // count), -(2**63)) for total in sums],
            np.int64,
        )
        upper_bounds = np.array(
            [min((_INT64_MAX_SQRT + total) // count, 2**63 - 1) for total in sums],
            np.int64,
        )
        wrapped_sums = np.array([total % 2**64 for total in sums], np.uint64).view(
            np.int64
        )

        @arrow_udf("bigint")
        def sum_squares(vectors: pa.Array) -> pa.Array:
            matrix = as_matrix(vectors.fill_null([]), len(sums)).astype(np.int64)
            squares = np.square(matrix * count - wrapped_sums)
            overflows = (
                (matrix < lower_bounds)
                | (matrix > upper_bounds)
                | (squares.cumsum(axis=1) < 0)
            ).any(axis=1)
            return pa.array(
                squares.sum(axis=1),
                mask=overflows | vectors.is_null().to_numpy(zero_copy_only=False),
            )

        return sum_squares.asNondeterministic()(self.fitting(vector))

    def fitting(self, vector: ColumnOrName) -> Column:
        """Return the vector, or null if it has null or non-finite elements or more dimensions than the centroid."""
        return when(
            is_valid_vector(vector) & (array_size(vector) <= len(self.sums)),
            to_column(vector),
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted model: unit ``components`` as columns, descending ``variances``, and ``explained`` variance ratios.

    ``identity_error`` is the maximum absolute difference between the whitened training covariance and the identity.
    """

    centre: Centroid
    components: np.ndarray
    variances: np.ndarray
    explained: np.ndarray
    identity_error: float = 0.0

    def whiten(self, vector: ColumnOrName) -> Column:
        """Return the whitened vector. Null if the input is null, too long, or has null or non-finite elements."""
        centroid = self.centre
        projection = self.components / np.sqrt(self.variances)

        @arrow_udf("array<double>")
        def project(vectors: pa.Array) -> pa.Array:
            coordinates = (
                centroid.centred(as_matrix(vectors.drop_null(), len(centroid.sums)))
                @ projection
            )
            offsets = sizes_to_offsets(
                projection.shape[1] * vectors.is_valid().to_numpy(zero_copy_only=False)
            )
            return pa.ListArray.from_arrays(
                offsets, coordinates.ravel(), mask=vectors.is_null()
            )

        # Marked nondeterministic only to stop the optimizer from duplicating the UDF into filters.
        return project.asNondeterministic()(centroid.fitting(vector))

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model at full precision to a new JSON file. Raises FileExistsError if the path already exists."""
        centroid = {
            "count": self.centre.count,
            "sums": [str(total) for total in self.centre.sums],
        }
        arrays = {
            name: getattr(self, name).tolist()
            for name in ("components", "variances", "explained")
        }
        files.write_file_atomically(
            spark,
            path,
            json.dumps(centroid | arrays | {"identity_error": self.identity_error}),
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load a saved model, to project new vectors such as queries into the same space as the training vectors."""
        saved = json.loads(files.read_text(spark, path))
        centroid = Centroid(saved["count"], tuple(map(Fraction, saved["sums"])))
        variances = np.array(saved["variances"])
        explained = np.array(saved["explained"])
        components = np.reshape(
            saved["components"], (len(centroid.sums), len(variances))
        )
        return cls(centroid, components, variances, explained, saved["identity_error"])


def fit_whitening(
    df: DataFrame, vector: ColumnOrName = "vector", components: int = 16
) -> Whitening:
    """Fit a whitening model on deduplicated vectors, so that a heavily repeated one can't form its own component.

    Uses the population covariance (divisor n). Vectors that are null or have null or non-finite elements are
    skipped, and shorter or empty ones are zero-padded. Returns fewer components than requested if the centred
    data has lower rank, and none for a single vector or an empty table. Where variances are tied, any
    orthonormal components may be chosen. Extra columns of any name are ignored.
    """
    if components < 1:
        raise ValueError("there must be at least one component")
    use_small_batches(df.sparkSession)
    with scratch_scope(df.sparkSession):
        vectors = _TrainingVectors(select_valid_vectors(df, vector))
        dimensions = len(vectors.centre.sums)
        if vectors.centre.count < 2:
            return Whitening(
                vectors.centre, np.empty((dimensions, 0)), np.empty(0), np.empty(0)
            )

        def multiply_by_covariance(block: np.ndarray) -> np.ndarray:
            return vectors.mean_of(
                lambda centred: centred.T @ (centred @ block)
            ).reshape(block.shape)

        eigenpairs = compute_top_eigenpairs(
            multiply_by_covariance, dimensions, min(components, dimensions)
        )
        has_variance = eigenpairs.values > 2 * TOLERANCE * eigenpairs.values[0]
        eigenvectors = eigenpairs.vectors[:, has_variance]
        variances = eigenpairs.values[has_variance]

        def compute_second_moments(centred: np.ndarray) -> np.ndarray:
            whitened = centred @ (eigenvectors / np.sqrt(variances))
            return np.append(np.square(centred).sum(), whitened.T @ whitened)

        trace, *covariance = vectors.mean_of(compute_second_moments)
    identity_error = np.abs(covariance - np.eye(len(variances)).ravel()).max(initial=0)
    return Whitening(
        vectors.centre,
        eigenvectors,
        variances,
        variances / trace,
        float(identity_error),
    )


class _TrainingVectors:
    """The deduplicated vectors, binary-encoded and written to shared scratch storage once, then read on every pass."""

    def __init__(self, vectors: DataFrame) -> None:
        self._form = VectorBytes.covering(vectors)
        distinct_vectors = scratch_table(self._form.encode(vectors).distinct())
        self.centre = Centroid(
            distinct_vectors.count(), _sum_by_dimension(distinct_vectors, self._form)
        )
        self._tasks = (
            ceil(self.centre.count * self._form.width / _ENTRIES_PER_TASK) or 1
        )
        self._vectors = distinct_vectors.coalesce(self._tasks)

    def mean_of(self, block_sum: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """Sum ``block_sum`` over all blocks of centred vectors in one pass, flatten, and divide by the vector count."""
        centroid = self.centre
        encoding = self._form
        num_partitions = self._tasks
        partial_sums = _compute_partial_sums(
            self._vectors,
            lambda batch: block_sum(centroid.centred(encoding.decode(batch["vector"]))),
        )
        while num_partitions > _FAN_IN:
            num_partitions = ceil(num_partitions / _FAN_IN)
            partial_sums = _compute_partial_sums(
                partial_sums.repartition(num_partitions),
                lambda batch: _merge_partial_sums(batch["sum"].to_pylist()),
            )
        return (
            _merge_partial_sums([row.sum for row in partial_sums.collect()])
            / centroid.count
        )


def _sum_by_dimension(
    vectors: DataFrame, encoding: VectorBytes
) -> tuple[Fraction, ...]:
    """Sum encoded vectors per dimension. Integers are summed as high and low 32-bit halves to avoid overflow."""

    def sum_columns(matrix: np.ndarray) -> pa.Array:
        if not encoding.is_integral:
            return pa.array(matrix.sum(axis=0))
        high, low = (
            half.sum(axis=0).astype(object) for half in np.divmod(matrix, 2**32)
        )
        return pa.array(map(Decimal, high * 2**32 + low), pa.decimal128(38))

    def sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                {
                    "pos": np.arange(encoding.width),
                    "sum": sum_columns(encoding.decode(batch["vector"])),
                }
            )

    partial_sums = vectors.mapInArrow(
        sum_batches,
        f"pos bigint, sum {'decimal(38)' if encoding.is_integral else 'double'}",
    )
    return tuple(
        Fraction(total)
        for _, total in sorted(partial_sums.groupBy("pos").sum("sum").collect())
    )


def _compute_partial_sums(
    df: DataFrame, batch_sum: Callable[[pa.RecordBatch], np.ndarray]
) -> DataFrame:
    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(batch_sum(batch) for batch in batches)
        if np.ndim(total):
            yield pa.record_batch({"sum": [total.tobytes()]})

    return df.mapInArrow(sum_partition, "sum binary")


def _merge_partial_sums(partial_sums: list[bytes]) -> np.ndarray:
    return sum(map(np.frombuffer, partial_sums))
