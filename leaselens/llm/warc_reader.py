"""Read gzipped WARC files in parallel by byte range, without an index.

Each task scans its range for the gzip magic number and accepts a candidate as a record only if it
decompresses to a WARC header, has the declared length and passes its checksum. The task owns every
record that starts in its range, and reads past the end of the range to finish the last one.

A payload can itself contain an archive, which gzip stores uncompressed, so the nested records look valid.
However, a stored deflate block is limited to 64 KB. A candidate is therefore trusted as a record boundary
only if consecutive valid records extend from it for more than that, or to the end of the file.
"""

import re
import zlib
from collections.abc import Iterator
from functools import partial
from math import ceil
from typing import Any, NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, length, lit, sequence, struct
from pyspark.sql.pandas.types import from_arrow_schema

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import scratch_table
from leaselens.llm.warc_writer import SUFFIX, digest
from leaselens.sources.listing import resolve_filesystem

DAMAGED = "damaged"

RECORD_SCHEMA = pa.schema(
    [
        ("path", pa.string()),
        ("offset", pa.int64()),
        ("stored_bytes", pa.int64()),
        ("record_type", pa.string()),
        ("record_id", pa.string()),
        ("url", pa.string()),
        ("date", pa.string()),
        ("refers_to", pa.string()),
        ("payload", pa.binary()),
        ("payload_digest", pa.string()),
    ]
)

# The two ID bytes of a gzip member, followed by its compression method (deflate).
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = zlib.MAX_WBITS | 16
_MAX_STORED_BLOCK_BYTES = 65535

_VERSION_PREFIX = b"WARC/1."
_HEADER_TERMINATOR = b"\r\n\r\n"
_HEADER_FIELD_PATTERN = re.compile(r"\r\n([^:\s]+):[ \t]*([^\r]*)")

_MAX_HEADER_BYTES = 1 << 20
_READ_BYTES = 1 << 20
_INFLATE_BYTES = 1 << 13
_BATCH_BYTES = 1 << 22
_TASK_BYTES = 1 << 27


def read_archives(
    spark: SparkSession, folder: str, range_bytes: int = 4 << 20
) -> DataFrame:
    """Read a folder's ``*.warc.gz`` files, of any size, into one row per record (see ``RECORD_SCHEMA``).

    ``payload`` is the record's content block, without the headers if it is an HTTP message, and ``payload_digest``
    is computed from it. Both are null for revisit records. Corrupt data is not skipped silently: each invalid
    byte range produces a row of type ``damaged``, as does a file that was gzipped as a whole instead of per
    record. A task holds one record in memory: decompression stops as soon as a gzip member exceeds the length
    declared in its header, or has no valid header within the first megabyte.
    """
    files = spark.read.load(folder, "binaryFile", pathGlobFilter=f"*{SUFFIX}").select(
        "path", "length"
    )
    start_offsets = sequence(lit(0), col("length") - 1, lit(range_bytes))
    ranges = files.filter("length > 0").withColumn("start", explode(start_offsets))
    num_ranges = ranges.count()
    num_partitions = max(
        1,
        min(
            num_ranges,
            max(
                ceil(num_ranges * range_bytes / _TASK_BYTES),
                2 * spark.sparkContext.defaultParallelism,
            ),
        ),
    )
    return ranges.repartition(num_partitions).mapInArrow(
        partial(_read_ranges, range_bytes), from_arrow_schema(RECORD_SCHEMA)
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Drop ``payload`` and populate ``payload_bytes`` and ``payload_digest`` for all records, including revisits.

    A revisit inherits both from the response it refers to; they are null if that response is missing.
    """
    metadata = scratch_table(
        records.withColumn("payload_bytes", length("payload").cast("bigint")).drop(
            "payload"
        )
    )
    payload_cols = ["payload_bytes", "payload_digest"]
    is_revisit = col("record_type") == "revisit"
    non_revisits = metadata.filter(~is_revisit)
    originals = non_revisits.groupBy(col("record_id").alias("refers_to")).agg(
        F.max(struct(*payload_cols)).alias("facts")
    )
    revisits = metadata.filter(is_revisit).drop(*payload_cols)
    return non_revisits.unionByName(
        lookup_join(
            revisits, originals.select("refers_to", "facts.*"), "refers_to", "left"
        )
    )


class _RecordHeader(NamedTuple):
    """A parsed WARC header: ``fields`` keyed by lowercase name, and the declared byte range of the content ``block``."""

    fields: dict[str, str]
    block: slice


class _WarcRecord(NamedTuple):
    """A valid record: header ``fields`` keyed by lowercase name, the content ``block``, and its ``end`` file offset."""

    fields: dict[str, str]
    block: bytes
    end: int


class ArchiveScanner:
    """Locates and decodes the records in an open WARC file."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file, self._size = file, file.size()
        self._buffer, self._buffer_start = b"", 0

    def records(self, start: int, end: int) -> Iterator[dict[str, Any]]:
        """Yield the rows for a byte range. Adjacent ranges share a boundary, so no record is lost or duplicated."""
        offset = self._next_trusted(start, min(end, self._size)) if start else 0
        if offset >= end:
            return
        boundary = self._next_trusted(end, self._size)
        while offset < boundary:
            if record := self._member_at(offset):
                row = _record_to_row(record)
                next_offset = record.end
            else:
                valid_offsets = (
                    candidate
                    for candidate in self._candidates(offset, boundary)
                    if self._member_at(candidate)
                )
                row = {"record_type": DAMAGED}
                next_offset = next(valid_offsets, boundary)
            yield row | {"offset": offset, "stored_bytes": next_offset - offset}
            offset = next_offset

    def _read(self, offset: int, size: int) -> bytes:
        if (
            not self._buffer_start
            <= offset
            <= min(offset + size, self._size)
            <= self._buffer_start + len(self._buffer)
        ):
            self._buffer, self._buffer_start = (
                self._file.read_at(_READ_BYTES, offset),
                offset,
            )
        return self._buffer[
            offset - self._buffer_start : offset - self._buffer_start + size
        ]

    def _candidates(self, start: int, end: int) -> Iterator[int]:
        for offset in range(start, end, _INFLATE_BYTES):
            chunk = self._read(
                offset, min(_INFLATE_BYTES, end - offset) + len(_GZIP_MAGIC) - 1
            )
            yield from (
                offset + match.start() for match in re.finditer(_GZIP_MAGIC, chunk)
            )

    def _next_trusted(self, start: int, end: int) -> int:
        return next(filter(self._is_trusted, self._candidates(start, end)), self._size)

    def _is_trusted(self, candidate: int) -> bool:
        offset = candidate
        while offset < self._size and offset - candidate <= _MAX_STORED_BLOCK_BYTES:
            if not (record := self._member_at(offset)):
                return False
            offset = record.end
        return True

    def _member_at(self, offset: int) -> _WarcRecord | None:
        decompressor = zlib.decompressobj(_GZIP_WBITS)
        record = bytearray()
        header = None
        while not decompressor.eof:
            chunk = self._read(offset, _INFLATE_BYTES)
            try:
                record += decompressor.decompress(chunk)
            except zlib.error:
                return None
            if not chunk or not _VERSION_PREFIX.startswith(
                record[: len(_VERSION_PREFIX)]
            ):
                return None
            header = header or _parse_header(record)
            if len(record) > (
                header.block.stop + len(_HEADER_TERMINATOR)
                if header
                else _MAX_HEADER_BYTES
            ):
                return None
            offset += len(chunk)
        if (
            not header
            or len(record) < header.block.stop
            or record[header.block.stop :] not in (b"", _HEADER_TERMINATOR)
        ):
            return None
        return _WarcRecord(
            header.fields,
            bytes(memoryview(record)[header.block]),
            offset - len(decompressor.unused_data),
        )


def _parse_header(record: bytearray) -> _RecordHeader | None:
    if (header_size := record.find(_HEADER_TERMINATOR, 0, _MAX_HEADER_BYTES)) < 0:
        return None
    fields = {
        name.lower(): value.strip()
        for name, value in _HEADER_FIELD_PATTERN.findall(
            record[:header_size].decode(errors="replace")
        )
    }
    if "warc-type" not in fields or not re.fullmatch(
        "[0-9]{1,18}", fields.get("content-length", "")
    ):
        return None
    block_start = header_size + len(_HEADER_TERMINATOR)
    return _RecordHeader(
        fields, slice(block_start, block_start + int(fields["content-length"]))
    )


def _record_to_row(record: _WarcRecord) -> dict[str, Any]:
    fields = record.fields
    row = {
        "record_type": fields["warc-type"],
        "record_id": fields.get("warc-record-id"),
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "refers_to": fields.get("warc-refers-to"),
    }
    if row["record_type"] == "revisit":
        return row
    is_http = fields.get("content-type", "").startswith("application/http")
    payload = record.block.partition(_HEADER_TERMINATOR)[2] if is_http else record.block
    return row | {"payload": payload, "payload_digest": digest(payload)}


def _read_ranges(
    range_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for split in (split for batch in batches for split in batch.to_pylist()):
        file_system, path = resolve_filesystem(split["path"])
        with file_system.open_input_file(path) as file:
            for row in ArchiveScanner(file).records(
                split["start"], split["start"] + range_bytes
            ):
                rows.append(row | {"path": split["path"]})
                buffered_bytes += row["stored_bytes"] + len(row.get("payload", b""))
                if buffered_bytes >= _BATCH_BYTES:
                    yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
                    rows, buffered_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, RECORD_SCHEMA)
