"""Store intermediate results in the cluster's shared folder so that they survive executor loss.

Results are kept until the application exits, unless they are created within a ``scratch_scope``.
Long-running jobs process each batch in its own scope so that scratch usage doesn't grow over time.
"""

import logging
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar

from py4j.protocol import Py4JError
from pyspark.sql import DataFrame, SparkSession

from leaselens.sources import files

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

# Parquet options for copies of a whole feed. Writer version 2 delta-encodes increasing keys and timestamps.
COMPACT_PARQUET_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}

# Folders created in the innermost active scope.
_scoped_scratch_paths: ContextVar[list[str] | None] = ContextVar(
    "made_in_scope", default=None
)

_logger = logging.getLogger(__name__)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, such as ``local[8]``."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``; without one, a new folder in the session's warehouse.

    Raises RuntimeError on a cluster whose warehouse is a local folder, which its machines needn't share.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not folder:
        warehouse_dir = files.qualified(
            spark, spark.conf.get("spark.sql.warehouse.dir")
        )
        if warehouse_dir.startswith("file:") and not is_local_mode(spark):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that all executors share; {warehouse_dir} is local"
            )
        folder = files.new_folder(spark, warehouse_dir)
        files.remove_at_exit(spark, folder)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch data created in the block on exit, even on error. DataFrames backed by it become unusable.

    Scopes can be nested and propagate to ``run_concurrently`` threads. Data created by other threads is not affected.
    """
    scoped_paths: list[str] = []
    token = _scoped_scratch_paths.set(scoped_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for folder in scoped_paths:
            try:
                files.remove(spark, folder)
            except Py4JError:
                _logger.warning(
                    "could not remove the scratch folder %s", folder, exc_info=True
                )


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder and register it for cleanup."""
    folder = files.new_folder(spark, get_shared_folder(spark))
    if (scoped_paths := _scoped_scratch_paths.get()) is None:
        files.remove_at_exit(spark, folder)
    else:
        scoped_paths.append(folder)
    return folder


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to a reliable checkpoint so that a plan can reuse it without recomputation."""
    get_shared_folder(rows.sparkSession)
    checkpointed_df = rows.checkpoint()
    if (scoped_paths := _scoped_scratch_paths.get()) is not None:
        # Spark itself only deletes a checkpoint after garbage collection, and only if configured to.
        scoped_paths.append(
            checkpointed_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
    return checkpointed_df


def scratch_table(
    rows: DataFrame, options: Mapping[str, str] | None = None
) -> DataFrame:
    """Like ``materialize``, but write Parquet, which is slower to set up, much cheaper to read, and has a known size.

    Use this for copies of a whole feed and in loops. A checkpoint keeps its plan's size estimate,
    and estimates multiply with every join until planning takes longer than execution.
    """
    return compute_to_scratch(rows.sparkSession, lambda: rows, options)


def compute_to_scratch(
    spark: SparkSession,
    compute: Callable[[], DataFrame],
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Save the result of ``compute`` as a ``scratch_table`` and delete any intermediate scratch data it created."""
    path = f"{create_scratch_folder(spark)}/rows"
    with scratch_scope(spark):
        result_df = compute()
        result_df.write.options(**options or {}).parquet(path)
    return spark.read.schema(result_df.schema).parquet(path)
