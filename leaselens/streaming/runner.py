"""Helpers for starting streaming queries and processing micro-batches with exactly-once semantics."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from leaselens.distributed.scratch import scratch_scope
from leaselens.sources.store import Store, retry_on_conflict

BatchHandler = Callable[[DataFrame, int], None]


@dataclass(frozen=True)
class Schedule:
    """A streaming query's ``checkpoint`` location and trigger ``interval``, such as ``"10 minutes"``.

    Without an interval, the query processes all available data and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def start(
        self, stream: DataFrame, handler: BatchHandler, output_mode: str = "append"
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and its ID. Scratch data is scoped to one batch."""

        def handle_in_scope(batch: DataFrame, batch_id: int) -> None:
            with scratch_scope(stream.sparkSession):
                handler(batch, batch_id)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(output_mode)
            .foreachBatch(handle_in_scope)
            .trigger(**trigger)
        )
        return writer.start(checkpointLocation=self.checkpoint)


def create_file_stream_reader(
    spark: SparkSession, max_files: int | None = None
) -> DataStreamReader:
    """Create a file stream reader that reads the oldest files first, at most ``max_files`` per micro-batch."""
    rate_limit_options = {} if max_files is None else {"maxFilesPerTrigger": max_files}
    # By default, Spark skips files more than a week older than the newest file it has seen.
    return spark.readStream.options(maxFileAge="36500d", **rate_limit_options)


def get_stream_id(spark: SparkSession) -> str:
    """Return the query ID of the current micro-batch. It is stored in the checkpoint, so it survives restarts."""
    return spark.sparkContext.getLocalProperty("sql.streaming.queryId")


def make_idempotent_handler(
    store: Store, step: str, process_batch: Callable[[DataFrame], None]
) -> BatchHandler:
    """Wrap ``process_batch`` to commit its writes atomically with the batch ID and skip committed batches.

    Spark replays the last batch after a restart. Batch IDs are tracked per query and ``step``, so a query
    with a new checkpoint isn't mistaken for a replay. If another job, such as the nightly retention job,
    modifies the store concurrently, the batch is retried on top of that change.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        last_batch_key = f"last_batch.{step}.{get_stream_id(store.spark)}"
        with store.transaction():
            if batch_id > store.recall(last_batch_key, -1):
                process_batch(batch)
                store.note(last_batch_key, batch_id)

    return lambda batch, batch_id: retry_on_conflict(
        lambda: commit_batch(batch, batch_id)
    )
