"""Parse the XML responses landed by a poller into rows.

A *documents* DataFrame has ``doc_id`` (arrival order), ``xml`` and any other columns, which are passed
through. Rows that share a ``doc_id`` are duplicates of one delivery. A file listing can be used wherever
documents are expected; its files are read lazily, at parse time.

Spark's XML reader is unsuitable here. ``from_xml`` needs a fixed path to the elements, but they can
appear at any depth, and their order across depths is used to break ties. The XML file source returns
partial results for a truncated document. Instead, each task runs a strict parser over Arrow batches.
"""

from collections.abc import Mapping
from datetime import datetime, timedelta, timezone
from typing import NamedTuple
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    concat_ws,
    get,
    isnull,
    lit,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    replace,
    translate,
    try_url_decode,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from leaselens.distributed.batches import map_texts, use_small_batches
from leaselens.distributed.scratch import scratch_table
from leaselens.functions.columns import ColumnOrName
from leaselens.functions.text import strip_whitespace
from leaselens.schemas import STATUS_FIELDS
from leaselens.sources.listing import list_files, with_file_content


class XmlLayout(NamedTuple):
    """An XML-to-row mapping: ``element`` is the row tag, and ``children`` maps column names to child tags."""

    element: str
    children: Mapping[str, str]


LEASE_ENTRY_LAYOUT = XmlLayout(
    "entry", {name: name for name in ("ip", "mac", "hostname", "leasetime")}
)
SYSTEM_INFO_LAYOUT = XmlLayout(
    "system",
    {
        name: name.replace("_date", "_release_date").replace("_", "-")
        for name in STATUS_FIELDS
    },
)

_FILE_NAME_PATTERN = r"/(-?[0-9]+)(?:_([0-9-]+)T([0-9.-]+))?\.xml\z"


def list_response_files(
    spark: SparkSession, folder: str, min_age: timedelta | None = None
) -> DataFrame:
    """List a folder of XML files as documents with ``file_path`` and ``file_size`` columns instead of ``xml``.

    File names look like ``17.xml`` or ``17_2024-01-30T10-00-00.xml``: the ``doc_id``, then an optional
    ``polled_at``, which defaults to the file's modification time. ``interface`` is parsed from a parent
    folder like ``interface=ethernet1%2F2``. A zero-byte file is an empty document. Files modified
    within the last ``min_age`` are skipped until a later listing.
    """
    listing = list_files(spark, folder, ".xml")
    if min_age:
        listing = listing.filter(
            col("modified_at") <= datetime.now(timezone.utc) - min_age
        )
    # Materialize the result: finding new documents takes several passes, and each would reparse every file name.
    return scratch_table(
        listing.select(
            *_file_metadata_columns("file_path", "modified_at"),
            "file_path",
            "file_size",
        )
    )


def with_xml_content(documents: DataFrame) -> DataFrame:
    """Return the documents with an ``xml`` column, reading it from the files if the input is a listing."""
    if "xml" in documents.columns:
        return documents
    return (
        with_file_content(documents, "xml")
        .withColumn("xml", col("xml").cast("string"))
        .drop("file_path", "file_size")
    )


def stream_response_files(reader: DataStreamReader, folder: str) -> DataFrame:
    """Stream the documents of ``list_response_files`` as they land. Spark's file streams skip zero-byte files."""
    stream_df = reader.text(
        folder, wholetext=True, pathGlobFilter="*.xml", recursiveFileLookup=True
    )
    # The path is a URI, so percent-encoded folder names are double-encoded.
    path = _percent_decode(col("_metadata.file_path"))
    return stream_df.select(
        *_file_metadata_columns(path, "_metadata.file_modification_time"),
        col("value").alias("xml"),
    )


def _file_metadata_columns(path: ColumnOrName, modified_at_col: str) -> list[Column]:
    doc_id, date_part, time_part = (
        regexp_extract(path, _FILE_NAME_PATTERN, group) for group in (1, 2, 3)
    )
    filename_timestamp = concat_ws(
        " ", date_part, translate(time_part, "-", ":")
    ).try_cast("timestamp_ntz")
    interface = get(regexp_extract_all(path, lit("/interface=([^/]*)/")), 0)
    return [
        doc_id.try_cast("long").alias("doc_id"),
        _percent_decode(interface).alias("interface"),
        coalesce(filename_timestamp, col(modified_at_col).cast("timestamp_ntz")).alias(
            "polled_at"
        ),
    ]


def _percent_decode(text: Column) -> Column:
    return try_url_decode(replace(text, lit("+"), lit("%2B")))


def deduplicate_documents(documents: DataFrame) -> DataFrame:
    """Deduplicate by ``doc_id``. Duplicates are detected from the IDs alone, so only their documents are shuffled."""
    duplicate_ids_df = scratch_table(
        documents.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    duplicates_df = documents.join(duplicate_ids_df, "doc_id", "left_semi")
    return documents.join(duplicate_ids_df, "doc_id", "left_anti").unionByName(
        duplicates_df.dropDuplicates(["doc_id"])
    )


def _local_name(node: ElementTree.Element) -> str:
    return node.tag.rpartition("}")[2]


def _get_direct_text(node: ElementTree.Element | None) -> str | None:
    if node is None:
        return None
    text = node.text or ""
    return "".join([text, *(child.tail or "" for child in node)]) if len(node) else text


def _parse_document(
    document: bytes | None, layout: XmlLayout
) -> tuple[list[tuple], str | None]:
    if not document or document.isspace():
        return [], "empty_document"
    try:
        root = ElementTree.fromstring(document, ElementTree.XMLParser(encoding="utf-8"))
    except ElementTree.ParseError:
        return [], "malformed_xml"
    if b"xmlns" in document:
        for node in root.iter():
            node.tag = _local_name(node)
    tags = layout.children.values()
    records = [
        tuple(map(_get_direct_text, map(node.find, tags)))
        for node in root.iter(layout.element)
    ]
    return records, (
        "error_response" if not records and root.get("status") == "error" else None
    )


def _parse_xml_column(xml: Column, layout: XmlLayout) -> Column:
    """Parse XML into a struct of ``elements`` (the child text values of each) and ``defect`` (the error, if any)."""
    fields_ddl = ", ".join(f"{name}: string" for name in layout.children)
    element_type = pa.struct([(name, pa.string()) for name in layout.children])
    result_type = pa.struct(
        [("elements", pa.list_(element_type)), ("defect", pa.string())]
    )

    @arrow_udf(f"elements array<struct<{fields_ddl}>>, defect string")
    def parse_documents(documents: pa.Array) -> pa.Array:
        return map_texts(
            documents, lambda document: _parse_document(document, layout), result_type
        )

    # Marked as nondeterministic only to stop the optimizer from duplicating the UDF into filters.
    return parse_documents.asNondeterministic()(xml.cast("binary"))


def explode_responses(documents: DataFrame, layout: XmlLayout) -> DataFrame:
    """Return one row per element, numbered by ``entry_no``, and one per invalid document, with a ``reject_reason``.

    Elements are matched by local name, ignoring namespaces. Each column holds all text directly inside
    its child element, or null if that child is missing. Only invalid documents keep their ``xml``.
    """
    use_small_batches(documents.sparkSession)
    documents = with_xml_content(documents)
    passthrough_cols = documents.drop("doc_id", "xml").columns
    reject_reason = when(isnull("doc_id"), "missing_doc_id").otherwise(
        col("parsed.defect")
    )
    parsed_df = documents.withColumn(
        "parsed", _parse_xml_column(col("xml"), layout)
    ).select(
        "doc_id",
        *passthrough_cols,
        when(reject_reason.isNull(), col("parsed.elements")).alias("elements"),
        when(reject_reason.isNotNull(), col("xml")).alias("xml"),
        reject_reason.alias("reject_reason"),
    )
    exploded_df = parsed_df.select(
        "*", posexplode_outer("elements").alias("index", "element")
    )
    value_cols = [
        strip_whitespace(col("element")[name]).alias(name) for name in layout.children
    ]
    return exploded_df.dropna(how="all", subset=["index", "reject_reason"]).select(
        "doc_id",
        (col("index") + 1).alias("entry_no"),
        *passthrough_cols,
        *value_cols,
        "xml",
        "reject_reason",
    )


def filter_parsed_rows(exploded_df: DataFrame) -> DataFrame:
    """Return the element rows from ``explode_responses``, dropping rejected documents."""
    return exploded_df.filter(isnull("reject_reason")).drop("xml", "reject_reason")


def read_leases(documents: DataFrame, keep_copies: bool = False) -> DataFrame:
    """Return one row of raw, unvalidated strings per lease entry in each well-formed document.

    Set ``keep_copies`` to skip deduplication when duplicate rows can't affect the result.
    """
    return filter_parsed_rows(
        explode_responses(
            documents if keep_copies else deduplicate_documents(documents),
            LEASE_ENTRY_LAYOUT,
        )
    )


def read_system_info(documents: DataFrame, keep_copies: bool = False) -> DataFrame:
    """Return one status snapshot of 13 string fields per ``system`` element. Otherwise behaves like ``read_leases``."""
    return filter_parsed_rows(
        explode_responses(
            documents if keep_copies else deduplicate_documents(documents),
            SYSTEM_INFO_LAYOUT,
        )
    )
