"""Write web pages as WARC 1.1 files (ISO 28500), with one gzip member per record."""

import gzip
from base64 import b32encode
from collections.abc import Iterator, Mapping
from datetime import datetime
from functools import partial
from hashlib import sha1
from itertools import chain
from string import punctuation
from typing import Any
from urllib.parse import quote
from uuid import uuid4

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    length,
    regexp_extract,
    sha2,
    unhex,
    when,
)

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import scratch_table
from leaselens.functions.columns import ColumnOrName
from leaselens.llm.arrays import blocks
from leaselens.llm.columns import text_bytes
from leaselens.llm.memory import use_small_batches
from leaselens.sources.files import matching_paths, qualified
from leaselens.sources.listing import resolve_filesystem

SUFFIX = ".warc.gz"

# The standard WARC profile for a revisit record, whose payload is stored in another record.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_COMPRESSION_LEVEL = 4


def write_archives(
    pages: DataFrame, folder: str, captured_at: datetime, min_revisit_bytes: int = 0
) -> int:
    """Write one record per row (``page_id``, ``url``, ``html``), dated ``captured_at`` in UTC, and return the count.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the smallest ``page_id`` gets a response
    record and the others get revisit records that refer to it. Null HTML becomes an empty payload and a null URL
    becomes ``about:blank``. Duplicate rows are each written. A page with a null id is always a response with a
    random record id. Empty input writes no files, and extra columns of any name are ignored.

    Each task writes one hidden temporary file and renames it on completion, so a retried task overwrites
    its own output and a failed task leaves nothing visible to readers. Raises FileExistsError if the
    folder already contains archives.
    """
    folder = qualified(pages.sparkSession, folder)
    if matching_paths(pages.sparkSession, f"{folder}/*{SUFFIX}"):
        raise FileExistsError(f"{folder} already holds archives")
    use_small_batches(pages.sparkSession)
    payloads = pages.select("page_id", "url", text_bytes("html").alias("payload"))
    # Deduplicate on SHA-256, because the SHA-1 digest stored in the records has known collisions.
    content_hash = unhex(sha2("payload", 256))
    hashed = payloads.withColumn("content", content_hash)

    eligible = hashed.filter(
        isnotnull("page_id") & (length("payload") >= min_revisit_bytes)
    )
    content_groups = eligible.groupBy("content").agg(
        F.min("page_id").alias("first_id"), F.max("page_id").alias("last_id")
    )
    originals = scratch_table(
        content_groups.filter("first_id < last_id").drop("last_id")
    )
    refers_to = when(col("page_id") > col("first_id"), col("first_id")).alias(
        "refers_to"
    )
    records = lookup_join(hashed, originals, "content", "left").select(
        "page_id", "url", "payload", refers_to
    )

    write_partition = partial(
        _write_partition, folder, captured_at.strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    return (
        records.mapInArrow(write_partition, "records bigint")
        .agg(F.sum("records"))
        .first()[0]
        or 0
    )


def extract_page_id(record_id: ColumnOrName) -> Column:
    """Extract the page id from a record id written by ``write_archives``. Null for any other id."""
    return regexp_extract(record_id, r"^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")


def digest(data: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest, the conventional format in WARC files."""
    return b32encode(sha1(data).digest()).decode()


def _write_partition(
    folder: str, date: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pages = (
        page
        for batch in batches
        for row_slice in blocks(batch["payload"])
        for page in batch[row_slice].to_pylist()
    )
    first_page = next(pages, None)
    if first_page is None:
        return
    file_system, path = resolve_filesystem(folder)
    file_system.create_dir(path)
    temp_path = f"{path}/.{uuid4().hex}.open"
    num_written = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as archive:
        for num_written, page in enumerate(chain([first_page], pages), 1):
            archive.write(
                gzip.compress(
                    _serialize_record(page, date), _COMPRESSION_LEVEL, mtime=0
                )
            )
    file_system.move(
        temp_path, f"{path}/pages-{TaskContext.get().partitionId():06d}{SUFFIX}"
    )
    yield pa.record_batch({"records": [num_written]})


def _serialize_record(page: Mapping[str, Any], date: str) -> bytes:
    """Serialize a page as a WARC record. A revisit record keeps the HTTP headers and omits the payload."""
    payload = page["payload"]
    is_revisit = page["refers_to"] is not None
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(payload)},
    )
    block = http_header if is_revisit else http_header + payload
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": (
            f"<{uuid4().urn}>"
            if page["page_id"] is None
            else f"<urn:page:{page['page_id']}>"
        ),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=punctuation),
        "WARC-Payload-Digest": f"sha1:{digest(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<urn:page:{page['refers_to']}>",
        }
    return _serialize_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _serialize_header(start_line: str, fields: Mapping[str, object]) -> bytes:
    return "\r\n".join(
        [start_line, *(f"{name}: {value}" for name, value in fields.items()), "", ""]
    ).encode()
