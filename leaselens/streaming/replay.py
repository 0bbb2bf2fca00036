"""Replay stored tables through a streaming job to test it on historical data."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, when
from pyspark.sql.streaming import StreamingQuery

from leaselens.distributed.ranges import compute_range_boundaries, range_conditions
from leaselens.distributed.scratch import COMPACT_PARQUET_OPTIONS, create_scratch_folder
from leaselens.session import run_concurrently
from leaselens.sources import files
from leaselens.streaming.runner import Schedule, create_file_stream_reader

# Small row groups let many tasks read a chunk in parallel even if only a few tasks wrote it.
_ROW_GROUP_SIZE_BYTES = 2 * 1024 * 1024


class ReplayFeed(NamedTuple):
    """Stored ``rows`` to replay, range-partitioned on the ``order`` column into ``instalments`` chunks."""

    rows: DataFrame
    order: str
    instalments: int


def replay(
    feeds: Sequence[ReplayFeed], start_query: Callable[..., StreamingQuery]
) -> None:
    """Move each feed's rows, unchanged, to a landing directory one chunk at a time, running the job after each.

    ``start_query`` receives one stream per feed, followed by a ``Schedule``. The job stops once it has caught
    up, so every run after the first resumes from the checkpoint, just like a scheduled run.
    """
    spark = feeds[0].rows.sparkSession
    folders = run_concurrently(spark, *(partial(_stage, *feed) for feed in feeds))
    streams = [
        create_file_stream_reader(spark)
        .schema(feed.rows.schema)
        .parquet(f"{folder}/landing", recursiveFileLookup=True)
        for feed, folder in zip(feeds, folders, strict=True)
    ]
    schedule = Schedule(create_scratch_folder(spark))
    for chunk_id in range(max(feed.instalments for feed in feeds)):
        for folder in folders:
            for staged_path in files.matching_paths(
                spark, f"{folder}/staged/instalment={chunk_id}"
            ):
                files.move(spark, staged_path, f"{folder}/landing/{chunk_id}")
        start_query(*streams, schedule).awaitTermination()


def _stage(rows: DataFrame, order: str, instalments: int) -> str:
    """Stage all chunks in one pass, seed the landing directory with an empty Parquet file, and return their parent."""
    folder = create_scratch_folder(rows.sparkSession)
    conditions = range_conditions(
        order, compute_range_boundaries(rows, order, instalments)
    )
    chunk_id = coalesce(
        *(when(condition, index) for index, condition in enumerate(conditions))
    )
    writer = rows.withColumn("instalment", chunk_id).write.option(
        "parquet.block.size", _ROW_GROUP_SIZE_BYTES
    )
    writer.options(**COMPACT_PARQUET_OPTIONS).parquet(
        f"{folder}/staged", partitionBy="instalment"
    )
    rows.limit(0).write.parquet(f"{folder}/landing")
    return folder
