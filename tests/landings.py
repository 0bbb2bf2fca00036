"""Helpers for feeding test data to streaming queries and injecting failures."""

import pytest
from pyspark.errors import StreamingQueryException

from leaselens.streaming.runner import Schedule, create_file_stream_reader


class LandingZone:
    """A landing directory that tests append rows to and read as a stream."""

    def __init__(self, spark, folder, schema, max_files=None):
        folder.mkdir()
        self.folder = str(folder)
        self.stream = (
            create_file_stream_reader(spark, max_files)
            .schema(schema)
            .parquet(self.folder)
        )

    def land(self, df):
        df.write.parquet(self.folder, mode="append")


class CrashingSchedule(Schedule):
    """A schedule that fails after processing a batch but before Spark commits it, forcing a replay on restart."""

    def start(self, stream, handler, output_mode="append"):
        def handle_and_fail(batch, batch_id):
            handler(batch, batch_id)
            raise RuntimeError("power cut")

        return super().start(stream, handle_and_fail, output_mode)


def run_with_restart(start_query, checkpoint):
    with pytest.raises(StreamingQueryException, match="power cut"):
        start_query(CrashingSchedule(str(checkpoint))).awaitTermination()
    start_query(Schedule(str(checkpoint))).awaitTermination()
