"""Aggregate one-row-per-turn conversation tables into chat records, and compute digests to audit the formatted output."""

from collections.abc import Iterator
from hashlib import sha256
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_list,
    floor,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
    to_json,
    transform,
)
from pyspark.sql.pandas.types import from_arrow_schema

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.ordering import rank_within_key
from leaselens.distributed.scratch import scratch_table
from leaselens.llm.chat_template import ChatTemplate, format_chats

# Long conversations are split into multiple records to limit row size.
TURNS_PER_RECORD = 64

DIGEST_SCHEMA = pa.schema(
    [
        ("conv_id", pa.int64()),
        ("n_turns", pa.int64()),
        ("turns_sha256", pa.string()),
        ("loss_chars", pa.int64()),
        ("loss_sha256", pa.string()),
        ("formatted_chars", pa.int64()),
    ]
)


def collect_turns(turns_df: DataFrame) -> DataFrame:
    """Aggregate (``conv_id``, ``turn``, ``role``, ``text``) rows into a sorted ``turns`` array per ``conv_id`` and ``part``.

    Turns are ordered by turn number (nulls last), then role, then text. Null roles and texts become empty
    strings, duplicate rows are kept, and other columns are ignored.
    """
    cleaned_df = turns_df.select("conv_id", "turn", "role", "text").fillna(
        "", ["role", "text"]
    )
    sorted_turns = sort_array(
        collect_list(struct(isnull("turn"), "turn", "role", "text"))
    )
    return (
        _with_parts(cleaned_df)
        .groupBy("conv_id", "part")
        .agg(sorted_turns.alias("turns"))
    )


def format_turns(
    turns_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Apply ``format_chats`` to each ``conv_id`` and ``part`` returned by ``collect_turns``."""
    messages = transform(
        "turns",
        lambda turn: struct(turn.role.alias("role"), turn.text.alias("content")),
    )
    record = to_json(struct(messages.alias("messages")))
    return format_chats(collect_turns(turns_df), ["conv_id", "part"], record, template)


def digest_conversations(
    formatted_df: DataFrame, template: ChatTemplate = ChatTemplate()
) -> DataFrame:
    """Parse the formatted parts and return a ``DIGEST_SCHEMA`` row per conversation, covering its turns and trained text."""
    parsed_df = formatted_df.select(
        "conv_id",
        "part",
        template.parse("text").alias("turns"),
        template.trained_text("text", "loss_spans").alias("trained"),
        length("text").alias("chars"),
    )
    sorted_df = parsed_df.repartition("conv_id").sortWithinPartitions(
        "conv_id", asc_nulls_last("part")
    )
    return sorted_df.mapInArrow(_digest_partition, from_arrow_schema(DIGEST_SCHEMA))


def _with_parts(turns_df: DataFrame) -> DataFrame:
    """Add a ``part`` column that splits each conversation into ordered chunks of at most ``TURNS_PER_RECORD`` rows.

    The part is derived from the turn number. Only conversations in which null or duplicate turn numbers
    overflow a part are sorted and split by row position instead.
    """
    chunked_df = turns_df.withColumn("part", floor(col("turn") / TURNS_PER_RECORD))
    oversized_parts_df = (
        chunked_df.groupBy("conv_id", "part")
        .count()
        .filter(col("count") > TURNS_PER_RECORD)
    )
    skewed_ids_df = scratch_table(
        oversized_parts_df.select("conv_id", lit(True).alias("crowded")).distinct()
    )
    flagged_df = lookup_join(
        chunked_df, skewed_ids_df, "conv_id", "left", match_nulls=True
    )

    # Without a tie-breaker, range partitioning would send all identical rows to one task.
    skewed_df = flagged_df.filter("crowded").withColumn(
        "tie", monotonically_increasing_id()
    )
    ranked_df = rank_within_key(
        skewed_df, "conv_id", [asc_nulls_last("turn"), "role", "text", "tie"]
    )
    rechunked_df = ranked_df.withColumn(
        "part", floor((col("position") - 1) / TURNS_PER_RECORD)
    )
    return (
        flagged_df.filter(isnull("crowded"))
        .select(*chunked_df.columns)
        .union(rechunked_df.select(*chunked_df.columns))
    )


def _digest_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Digest each conversation in a sorted partition. SHA-256 is sequential, so parts are streamed in order."""
    parts = (part.as_py() for batch in batches for part in batch.to_struct_array())
    digests = (
        _digest_conversation(conv_id, group)
        for conv_id, group in groupby(parts, itemgetter("conv_id"))
    )
    while rows := list(islice(digests, 10_000)):
        yield pa.RecordBatch.from_pylist(rows, DIGEST_SCHEMA)


def _digest_conversation(conv_id: int | None, parts: Iterator[dict]) -> dict:
    turns_hash, loss_hash = sha256(), sha256()
    row = {"conv_id": conv_id, "n_turns": 0, "loss_chars": 0, "formatted_chars": 0}
    for part in parts:
        turns_hash.update(
            "".join(
                f"{turn['role']}\n{turn['text']}\n" for turn in part["turns"]
            ).encode()
        )
        loss_hash.update(part["trained"].encode())
        row["n_turns"] += len(part["turns"])
        row["loss_chars"] += len(part["trained"])
        row["formatted_chars"] += part["chars"]
    return row | {
        "turns_sha256": turns_hash.hexdigest(),
        "loss_sha256": loss_hash.hexdigest(),
    }
