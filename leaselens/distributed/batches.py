"""Limit the memory of Python workers that parse text. They run outside the executor heap and are reused across jobs."""

from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import SparkSession

_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Parsed Python objects take several times the memory of their source text.
_BYTES_PER_CHUNK = 256 << 10


def use_small_batches(spark: SparkSession) -> None:
    """Lower the Arrow batch size from 64 MB to 4 MB, unless it is already configured.

    The JVM and Python each hold several copies of a batch. Spark reads the setting at execution time,
    so it is not restored afterwards.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")


def map_texts(
    texts: pa.Array, parse: Callable[[Any], Any], result_type: pa.DataType
) -> pa.Array:
    """Apply ``parse`` to each text, holding only one small chunk as Python objects regardless of batch size."""
    arrays, chunk, chunk_size = [], [], 0
    for scalar in texts:
        text = scalar.as_py()
        chunk.append(parse(text))
        chunk_size += len(text or "")
        if chunk_size >= _BYTES_PER_CHUNK:
            arrays.append(pa.array(chunk, result_type))
            chunk, chunk_size = [], 0
    return pa.concat_arrays([*arrays, pa.array(chunk, result_type)])
