"""Store rejected input rows and their rejection reasons in tables named ``quarantine_<feed>``."""

from pyspark.sql import DataFrame

from leaselens.distributed.ranges import batch_range_filter
from leaselens.sources.store import Store


def _quarantine_table_name(feed: str) -> str:
    return f"quarantine_{feed}"


def quarantine(store: Store, feed: str, rejected_df: DataFrame) -> None:
    """Append rejected rows idempotently, so that redelivered input and job reruns add no duplicates.

    Rows are deduplicated only against existing rows in the batch's range of ``seq``, or of ``doc_id`` for responses.
    """
    if not store.paths(_quarantine_table_name(feed)):
        store.log(_quarantine_table_name(feed), rejected_df.distinct())
    elif not rejected_df.isEmpty():
        sequence_col = "seq" if "seq" in rejected_df.columns else "doc_id"
        existing_df = read_quarantine(store, feed).filter(
            batch_range_filter(rejected_df, sequence_col)
        )
        store.log(
            _quarantine_table_name(feed),
            rejected_df.select(*existing_df.columns).subtract(existing_df),
        )


def append_quarantine(store: Store, feed: str, rejected_df: DataFrame) -> None:
    """Append rejected rows without deduplicating, for jobs that never process the same input twice."""
    store.log(_quarantine_table_name(feed), rejected_df)


def overwrite_quarantine(store: Store, feed: str, rejected_df: DataFrame) -> None:
    """Overwrite the feed's quarantine table, for jobs that revalidate all of their input on every run."""
    store.replace(_quarantine_table_name(feed), rejected_df)


def read_quarantine(store: Store, feed: str) -> DataFrame:
    """Read all quarantined rows for a feed."""
    return store.read(_quarantine_table_name(feed))
