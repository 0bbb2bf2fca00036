"""Outbox tables for update messages awaiting delivery. Each export is committed atomically.

The library sends nothing and stores no credentials; delivery is left to the process that holds the API key.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from leaselens.functions.times import timestamp_ntz_literal
from leaselens.operators.messages import with_url_encoded_xml
from leaselens.sources.store import Store

_OUTBOX_TABLE = "outbox"
_TIMED_OUTBOX_TABLE = "timed_outbox"
_XML_MESSAGES_TABLE = "xml_messages"


def write_outbox(outbox: Store, messages: DataFrame) -> None:
    """Overwrite the outbox Parquet table with the messages and their URL-encoded form."""
    outbox.replace(_OUTBOX_TABLE, with_url_encoded_xml(messages))


def read_outbox(outbox: Store) -> DataFrame:
    """Read the current messages. Each ``encoded`` value is one request to the firewall."""
    return outbox.read(_OUTBOX_TABLE)


def append_timed_export(
    outbox: Store, tick: datetime, messages: DataFrame, keep: int | None = None
) -> None:
    """Append the messages for the latest ``tick``, with their URL-encoded form, as a new partition.

    Earlier ticks are never rewritten. All of them are retained, or only the last ``keep`` if it is set.
    """
    export_df = with_url_encoded_xml(messages).withColumn(
        "tick", timestamp_ntz_literal(tick)
    )
    with outbox.transaction():
        outbox.create(_TIMED_OUTBOX_TABLE, export_df.schema, partition_by="tick")
        outbox.append(_TIMED_OUTBOX_TABLE, export_df, keep)
        outbox.note("last_tick", tick.isoformat())


def get_latest_tick(outbox: Store) -> datetime | None:
    """Return the tick of the latest timed export, even if that export was empty."""
    tick_iso = outbox.recall("last_tick")
    return tick_iso and datetime.fromisoformat(tick_iso)


def read_timed_outbox(outbox: Store) -> DataFrame:
    """Read the messages for all retained ticks."""
    return outbox.read(_TIMED_OUTBOX_TABLE)


def read_latest_export(outbox: Store) -> DataFrame:
    """Read the latest tick's messages, which are the ones to send. Earlier partitions are neither read nor listed."""
    with outbox.transaction():
        return outbox.read(_TIMED_OUTBOX_TABLE, last_write=True).filter(
            col("tick") == timestamp_ntz_literal(get_latest_tick(outbox))
        )


def write_xml_messages(store: Store, messages: DataFrame) -> None:
    """Write the messages as text files with one XML document per line."""
    xml_df = messages.select("xml")
    with store.transaction():
        store.create(_XML_MESSAGES_TABLE, xml_df.schema, "text")
        store.replace(_XML_MESSAGES_TABLE, xml_df)


def read_xml_messages(store: Store) -> DataFrame:
    """Read the lines of the current XML files into the ``xml`` column."""
    return store.read(_XML_MESSAGES_TABLE)
