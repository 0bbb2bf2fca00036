"""Pack documents into training sequences that each hold the same mixture of sources.

Each source's documents form a token queue, whose size, quantum and deficit are stored as a row of
a Spark table. Deficit round-robin (see ``mixture``) interleaves the queues into one stream, which is
split into fixed-size windows, so only the last window can be partial.

A document's offset in its queue determines the rounds in which it is sent. Documents can therefore be
split into *blocks* of consecutive rounds, about a million tokens each, that are packed independently.
A block holds only each source's share, regardless of the number of sources or the skew in their sizes.
"""

from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_position,
    bit_count,
    col,
    collect_list,
    concat,
    crc32,
    lit,
    make_valid_utf8,
    rpad,
    sort_array,
    spark_partition_id,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.ordering import with_preceding_sum
from leaselens.distributed.scratch import scratch_table
from leaselens.llm.arrays import (
    RaggedArray,
    blocks,
    sizes_to_offsets,
    from_binary,
    chunk_by_size,
    expand_ranges,
)
from leaselens.llm.columns import text_bytes
from leaselens.llm.memory import release_memory, use_small_batches
from leaselens.llm.mixture import (
    Queues,
    MixtureSchedule,
    ScheduledChunks,
    build_schedule,
)
from leaselens.llm.tokens import WordEncoder, get_token_id_dtype, read_tokenizer

_MAX_BATCH_TEXT_BYTES = 6 << 20
_BLOCK_TOKENS = 1 << 20


def pack_documents(
    documents: DataFrame,
    tokenizer_path: str | None = None,
    window: int = 1024,
    end_id: int = 0,
    weights: Mapping[str, float] | None = None,
    other_weight: float = 1.0,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the token ids into pieces assigned to sequences.

    Each output row is one piece, with its document's ``doc_id``, ``source`` and ``doc_tokens``, its ``start``
    in the document, its ``length`` and ``ids`` (little-endian 32-bit), and its ``sequence_id`` and ``offset``
    in that sequence.

    By default, a source's target is its share of all tokens, so the mixture is constant throughout. With
    ``weights``, the listed sources use those weights and the rest split ``other_weight`` in proportion to their
    sizes. An exhausted source's share is redistributed to the others. No tokens are dropped or repeated.

    Within a round, sources are ordered by name. Those with a quantum below one token start with a deficit
    of the CRC-32 of their name divided by 2**32; otherwise equal-sized sources would all send in the same round.

    A null source sorts first. Null or empty text yields only ``end_id``, long text spans multiple sequences,
    duplicate rows are each packed, and empty input gives empty output. Other columns are ignored, regardless
    of their names. Input order is preserved within each source, so sort the input first to change it.
    """
    if window < 1 or min([other_weight, *(weights or {}).values()]) <= 0:
        raise ValueError("window and all weights must be positive")
    use_small_batches(documents.sparkSession)
    definition = read_tokenizer(tokenizer_path)
    dtype = get_token_id_dtype(definition) if end_id < 1 << 16 else "<u4"

    texts_df = documents.select(
        "doc_id", "source", text_bytes(make_valid_utf8("text")).alias("text")
    )
    passthrough_ddl = ", ".join(
        f"{name} {data_type}" for name, data_type in texts_df.drop("text").dtypes
    )
    encode = partial(_encode_partition, definition, dtype, end_id)
    encoded_df = texts_df.mapInArrow(
        encode, f"{passthrough_ddl}, ahead bigint, doc_tokens bigint, ids binary"
    )
    # Materialize so that partition ids and offsets stay stable if an executor is lost.
    queued_df = scratch_table(encoded_df.withColumn("part", spark_partition_id()))

    sizes_df = queued_df.groupBy("source", "part").agg(
        F.sum("doc_tokens").alias("size")
    )
    source_window = Window.partitionBy("source")
    partition_offset = F.sum("size").over(source_window.orderBy("part")) - col("size")
    partitions_df = scratch_table(
        sizes_df.withColumns(
            {"earlier": partition_offset, "total": F.sum("size").over(source_window)}
        )
    )
    schedule, queues_df = _plan_mixture(
        partitions_df, weights or {}, other_weight, window
    )
    positioned_df = lookup_join(
        queued_df, queues_df, ["source", "part"], match_nulls=True
    ).selectExpr(
        "doc_id",
        "source",
        "doc_tokens",
        *Queues._fields,
        "earlier + ahead AS first",
        "ids",
    )

    rounds_per_block = max(_BLOCK_TOKENS // window, 1)
    grouped_sizes = _split_into_blocks(
        positioned_df.drop("ids"), schedule, rounds_per_block, dtype
    ).groupBy(lit(0).alias("stream"), "block")
    block_starts_df = with_preceding_sum(
        grouped_sizes.agg(F.sum("size").alias("size")),
        "stream",
        ["block"],
        start=col("size"),
    )

    def pack_segments(segments: pa.Table, block: pa.Table) -> pa.Table:
        return _pack_block(segments, block["start"][0].as_py(), schedule, window, dtype)

    numeric_ddl = ", ".join(
        f"{name} bigint"
        for name in ("start", "length", "doc_tokens", "sequence_id", "offset")
    )
    cogrouped = (
        _split_into_blocks(positioned_df, schedule, rounds_per_block, dtype)
        .groupBy("block")
        .cogroup(block_starts_df.groupBy("block"))
    )
    return cogrouped.applyInArrow(
        pack_segments, f"{passthrough_ddl}, {numeric_ddl}, ids binary"
    )


def assemble_sequences(
    pieces: DataFrame, window: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Aggregate ``pack_documents`` output to one row per ``sequence_id``, with ``ids``, ``n_tokens`` and piece ``offsets``.

    A short sequence is padded to the window size unless its length is a power of two.
    """
    sequences_df = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded_length = (
        when(bit_count("n_tokens") == 1, col("n_tokens")).otherwise(window).cast("int")
    )
    padded_ids = rpad(ids, 4 * padded_length, lit(pad_id.to_bytes(4, "little")))
    return sequences_df.select(
        "sequence_id",
        padded_ids.alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


def _plan_mixture(
    partitions_df: DataFrame,
    weights: Mapping[str, float],
    other_weight: float,
    window: int,
) -> tuple[MixtureSchedule, DataFrame]:
    """Return the schedule and ``partitions_df`` with the queue columns added.

    Each source in ``weights`` is its own group, and all remaining sources share one group.
    """
    weighted_sources = lit(list(weights)).cast(
        ArrayType(partitions_df.schema["source"].dataType)
    )
    with_group_df = partitions_df.withColumn(
        "group", zeroifnull(array_position(weighted_sources, col("source"))).cast("int")
    )
    totals = np.zeros(len(weights) + 1, np.int64)
    for group, total in with_group_df.groupBy("group").sum("size").collect():
        totals[group] = total
    schedule = build_schedule(
        totals, np.array([other_weight, *weights.values()], float), window
    )

    group_quantum, group_total = (
        lit(values.tolist())[col("group")]
        for values in (schedule.quanta[0], totals.astype(float))
    )
    jitter = crc32(text_bytes(col("source").cast("string"))) / 2**32
    queues_df = with_group_df.withColumn(
        "quantum", group_quantum * col("total") / group_total
    )
    return schedule, queues_df.withColumn(
        "deficit", when(col("quantum") < 1, jitter).otherwise(0.0)
    )


def _encode_partition(
    definition: str, dtype: str, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each document's token ids and its token offset (``ahead``) within its source in this partition."""
    encoder = WordEncoder(definition)
    source_sizes = Counter()
    for batch in batches:
        for row_slice in blocks(batch["text"], _MAX_BATCH_TEXT_BYTES, len(batch)):
            block = batch[row_slice]
            text_ids = encoder.encode(block["text"])
            release_memory()
            sizes = np.diff(text_ids.bounds) + 1
            ids = RaggedArray(
                np.insert(text_ids.values.astype(dtype), text_ids.bounds[1:], end_id),
                sizes_to_offsets(sizes),
            )
            source_offsets = np.zeros(len(block), np.int64)
            for index, (source, size) in enumerate(
                zip(block["source"].to_pylist(), sizes.tolist())
            ):
                source_offsets[index] = source_sizes[source]
                source_sizes[source] += size
            columns = {
                "ahead": source_offsets,
                "doc_tokens": sizes,
                "ids": ids.to_binary(),
            }
            yield pa.record_batch(
                {"doc_id": block["doc_id"], "source": block["source"], **columns}
            )
    del encoder
    release_memory()


def _split_into_chunks(
    schedule: MixtureSchedule,
    batch: pa.RecordBatch,
    place: str,
    size: str,
    rounds: int = 1,
) -> ScheduledChunks:
    queues = Queues(*(batch[name].to_numpy() for name in Queues._fields))
    return schedule.cut(queues, batch[place].to_numpy(), batch[size].to_numpy(), rounds)


def _split_into_blocks(
    documents: DataFrame, schedule: MixtureSchedule, rounds_per_block: int, dtype: str
) -> DataFrame:
    """Split documents into one segment per ``block``, with its queue offset (``place``), ``size`` and ``ids`` if present."""

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in chunk_by_size(
                batch["doc_tokens"].to_numpy(), _BLOCK_TOKENS, len(batch)
            ):
                chunks = _split_into_chunks(
                    schedule, batch[row_slice], "first", "doc_tokens", rounds_per_block
                )
                columns = {
                    name: batch[name][row_slice].take(chunks.run)
                    for name in batch.column_names
                    if name != "ids"
                }
                if "ids" in batch.column_names:
                    ids = from_binary(batch["ids"][row_slice], dtype).values
                    columns["ids"] = RaggedArray(
                        ids, sizes_to_offsets(chunks.size)
                    ).to_binary()
                yield pa.record_batch(
                    columns
                    | {
                        "block": chunks.period,
                        "place": chunks.place,
                        "size": chunks.size,
                    }
                )

    segment_columns = {
        name: lit(None).cast("bigint") for name in ("block", "place", "size")
    }
    return documents.mapInArrow(
        split_batches, documents.withColumns(segment_columns).schema
    )


def _pack_block(
    block: pa.Table, start: int, schedule: MixtureSchedule, window: int, dtype: str
) -> pa.Table:
    """Split a block's segments into per-round chunks, order them from offset ``start``, and split at window boundaries."""
    [segments] = block.combine_chunks().to_batches()
    chunks = _split_into_chunks(schedule, segments, "place", "size")
    source_ranks = pc.rank(
        segments["source"], null_placement="at_start", tiebreaker="dense"
    ).to_numpy()
    order = np.lexsort((chunks.place, source_ranks[chunks.run], chunks.period))
    stream_offsets = np.empty_like(chunks.size)
    stream_offsets[order] = start + sizes_to_offsets(chunks.size[order])[:-1]

    chunk_indices, sequence_ids = expand_ranges(
        stream_offsets // window, (stream_offsets + chunks.size - 1) // window
    )
    offsets = np.maximum(stream_offsets[chunk_indices] - sequence_ids * window, 0)
    lengths = (
        np.minimum(
            (stream_offsets + chunks.size)[chunk_indices] - sequence_ids * window,
            window,
        )
        - offsets
    )
    segment_indices = chunks.run[chunk_indices]
    queue_offsets = (
        (chunks.place - stream_offsets)[chunk_indices] + sequence_ids * window + offsets
    )
    return pa.table(
        {
            "doc_id": segments["doc_id"].take(segment_indices),
            "source": segments["source"].take(segment_indices),
            "start": queue_offsets - segments["first"].to_numpy()[segment_indices],
            "length": lengths,
            "doc_tokens": segments["doc_tokens"].take(segment_indices),
            "sequence_id": sequence_ids,
            "offset": offsets,
            "ids": RaggedArray(
                from_binary(segments["ids"], dtype).values.astype("<u4"),
                sizes_to_offsets(lengths),
            ).to_binary(),
        }
    )
