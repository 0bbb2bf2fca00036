"""Helpers for handling embeddings as Spark columns and as NumPy matrices inside tasks."""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_min,
    array_repeat,
    array_size,
    arrays_overlap,
    col,
    concat,
    explode,
    floor,
    lit,
    transform,
    when,
)
from pyspark.sql.types import IntegralType

from leaselens.functions.columns import ColumnOrName, to_column, null_as_false
from leaselens.llm.arrays import RaggedArray, from_binary


def is_valid_vector(vector: ColumnOrName) -> Column:
    """Return whether the vector is non-null and all its elements are finite numbers."""
    # Unlike forall, arrays_overlap supports codegen. It returns null if nothing matches and the vector contains a null.
    return null_as_false(
        ~arrays_overlap(
            to_column(vector).cast("array<double>"), lit([np.nan, np.inf, -np.inf])
        )
    )


def select_valid_vectors(df: DataFrame, vector: ColumnOrName) -> DataFrame:
    """Select only the ``vector`` column, keeping the rows that pass ``is_valid_vector``."""
    # Filters aren't pushed down through a generator, so a derived vector is evaluated only once.
    return df.select(explode(array(vector)).alias("vector")).filter(
        is_valid_vector("vector")
    )


def quantize_vector(vector: ColumnOrName, scale: int, offset: int = 0) -> Column:
    """Compute ``floor(scale * x) + offset`` for each element cast to double. Null unless ``is_valid_vector`` holds."""
    return when(
        is_valid_vector(vector),
        transform(vector, lambda x: floor(scale * x.cast("double")) + offset),
    )


def pad_vector(vector: ColumnOrName, width: int) -> Column:
    """Right-pad the vector with zeros to ``width`` elements."""
    return concat(
        vector, array_repeat(lit(0).cast("tinyint"), width - array_size(vector))
    )


def as_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Stack non-null vectors of at most ``width`` elements as zero-padded rows. The result may be read-only."""
    values = vectors.flatten().to_numpy()
    if len(values) == len(vectors) * width:
        return values.reshape(len(vectors), width)
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < vectors.value_lengths().to_numpy()[:, None]] = values
    return matrix


class VectorBytes(NamedTuple):
    """A lossless binary encoding of vectors: ``width`` elements of dtype ``kind``, stored as offsets from ``base``.

    Spark hashes, shuffles and transfers a binary value as a whole, but an array element by element.
    Quantized embeddings also shrink from eight bytes per element to one or two. Equal vectors encode to equal bytes.
    """

    width: int
    base: np.int64 | np.float64
    kind: np.dtype

    @classmethod
    def covering(cls, df: DataFrame) -> "VectorBytes":
        """Infer the narrowest encoding that can represent every ``vector`` in ``df``. All vectors must be valid."""
        size = array_size("vector")
        row_min = array_min("vector")
        row_max = array_max("vector")
        bounds = df.agg(
            F.min(size), F.max(size), F.min(row_min), F.max(row_max)
        ).first()
        min_size, width, min_value, max_value = (value or 0 for value in bounds)
        if min_size < width:
            min_value = min(min_value, 0)
            max_value = max(max_value, 0)
        if isinstance(df.schema["vector"].dataType.elementType, IntegralType):
            return cls(
                width, np.int64(min_value), np.min_scalar_type(max_value - min_value)
            )
        return cls(width, np.float64(0), np.dtype(np.float64))

    @property
    def is_integral(self) -> bool:
        """Whether the elements are integers."""
        return self.kind != np.float64

    def encode(self, df: DataFrame) -> DataFrame:
        """Encode the ``vector`` column as binary, zero-padding shorter vectors."""

        def encode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                # Adding zero normalizes -0.0 to 0.0.
                values = (
                    as_matrix(batch["vector"], self.width) - self.base + 0
                ).astype(self.kind)
                encoded = RaggedArray(
                    values.ravel(), self.width * np.arange(len(batch) + 1)
                ).to_binary()
                yield batch.set_column(
                    batch.schema.get_field_index("vector"), "vector", encoded
                )

        widened_vector = col("vector").cast(
            "array<bigint>" if self.is_integral else "array<double>"
        )
        schema = df.withColumn("vector", lit(None).cast("binary")).schema
        return df.withColumn("vector", widened_vector).mapInArrow(
            encode_batches, schema
        )

    def decode(self, vectors: pa.Array) -> np.ndarray:
        """Decode binary vectors into a matrix with one row per vector. Runs inside a task."""
        values = from_binary(vectors, self.kind).values
        return (
            values.reshape(len(vectors), self.width).astype(self.base.dtype) + self.base
        )
