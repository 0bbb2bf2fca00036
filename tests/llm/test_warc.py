"""Tests for WARC round trips and reads over arbitrary byte-range splits. The pages and corrupt data are synthetic."""

import gzip
import tracemalloc
from base64 import b32encode
from hashlib import sha1
from random import Random

import pyarrow as pa
import pytest

from leaselens.llm import queries
from leaselens.llm.warc_reader import ArchiveScanner, read_archives, resolve_revisits
from leaselens.llm.warc_writer import extract_page_id, write_archives
from tests.helpers import to_multiset
from tests.llm.corpus import fail_first_task_attempt, make_jvm_df, with_extra_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_gzip_member(block, level=6):
    return gzip.compress(
        b"WARC/1.0\r\nwarc-type: resource\r\nContent-Length: %d\r\n\r\n%b\r\n\r\n"
        % (len(block), block),
        level,
    )


def scan_archive(archive, split_size):
    splits = (
        ArchiveScanner(pa.BufferReader(archive)).records(start, start + split_size)
        for start in range(0, len(archive), split_size)
    )
    return [row for rows in splits for row in rows]


def payload_size_and_digest(html):
    payload = (html or "").encode()
    return len(payload), b32encode(sha1(payload).digest()).decode()


@pytest.mark.parametrize("step", [1, 2, 61, 10_000])
def test_reads_each_record_exactly_once_for_any_split_size(step):
    blocks = [
        b"",
        b"one",
        b"\x1f\x8b\x08" * 20,
        b"WARC/1.1\r\n\r\n",
        gzip.compress(b"no record"),
        b"last",
    ]
    assert [
        row["payload"]
        for row in scan_archive(
            b"".join(make_gzip_member(block, 0) for block in blocks), step
        )
    ] == blocks


@pytest.mark.parametrize("step", [4_999, 65_536, 1_500_000])
def test_nested_archives_and_large_records_are_not_split(step):
    rng = Random(1)
    nested_archive = b"".join(make_gzip_member(rng.randbytes(3000)) for _ in range(60))
    blocks = [
        b"first",
        nested_archive,
        make_gzip_member(b"nested"),
        rng.randbytes(2_500_000),
        nested_archive[:7000],
        b"last",
    ]
    assert [
        row["payload"]
        for row in scan_archive(
            b"".join(make_gzip_member(block, 0) for block in blocks), step
        )
    ] == blocks


@pytest.mark.parametrize("step", [997, 50_000, 10**7])
def test_reports_corrupt_records_without_affecting_others(step):
    blocks = [Random(seed).randbytes(9000) for seed in range(30)]
    members = [make_gzip_member(block) for block in blocks]
    members[0], members[12], members[-1] = (
        b"junk",
        members[12][:500] + b"flipped" + members[12][507:],
        members[-1][:-9],
    )
    rows = scan_archive(b"".join(members), step)
    assert [row.get("payload") for row in rows] == [
        None,
        *blocks[1:12],
        None,
        *blocks[13:-1],
        None,
    ]
    assert [row["stored_bytes"] for row in rows] == list(map(len, members))


def test_edge_case_pages_round_trip_with_task_retries(spark, tmp_path, scattered):
    long_html = Random(2).randbytes(400_000).hex()
    pages = [
        (7, "http://a.example/", "<p>é</p>\r\n\r\nWARC/1.1\r\n\r\n"),
        (
            -3,
            "http://a.example/ x\r\nWARC-Type: forged",
            "<p>é</p>\r\n\r\nWARC/1.1\r\n\r\n",
        ),
        (1, None, None),
        (2, "", ""),
        (None, "http://b.example/", ""),
        (4, "http://long.example/", long_html),
        (4, "http://long.example/", long_html),
    ]
    output_dir = str(tmp_path / "with space")
    pages_df = fail_first_task_attempt(
        with_extra_columns(make_jvm_df(spark, pages, PAGE_SCHEMA), "payload", "content")
    )
    assert write_archives(pages_df, output_dir, queries.CAPTURED_AT) == 7

    records_df = read_archives(spark, output_dir, range_bytes=50_000)
    resolved_df = resolve_revisits(records_df).select(
        extract_page_id("record_id"),
        "payload_bytes",
        "payload_digest",
        extract_page_id("refers_to"),
    )
    assert to_multiset(resolved_df.collect()) == to_multiset(
        (page_id, *payload_size_and_digest(html), {7: -3, 2: 1}.get(page_id))
        for page_id, _, html in pages
    )
    [record] = records_df.filter("record_id = '<urn:page:-3>'").collect()
    assert (record.url, record.payload.decode()) == (
        "http://a.example/%20x%0D%0AWARC-Type:%20forged",
        pages[1][2],
    )
    with pytest.raises(FileExistsError):
        write_archives(pages_df, output_dir, queries.CAPTURED_AT)


def test_small_payloads_are_not_deduplicated_and_output_is_standard_gzip(
    spark, tmp_path
):
    pages_df = make_jvm_df(
        spark,
        [(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abc"), (4, "u", "abc")],
        PAGE_SCHEMA,
    )
    write_archives(pages_df, str(tmp_path), queries.CAPTURED_AT, min_revisit_bytes=3)
    content = b"".join(
        gzip.decompress(path.read_bytes()) for path in tmp_path.iterdir()
    )
    assert (
        content.count(b"WARC/1.1\r\nWARC-Type: response\r\n"),
        content.count(b"WARC-Refers-To: <urn:page:3>\r\n"),
    ) == (3, 1)


def test_empty_input_produces_no_records(spark, tmp_path):
    assert (
        write_archives(
            make_jvm_df(spark, [], PAGE_SCHEMA), str(tmp_path), queries.CAPTURED_AT
        )
        == 0
    )
    assert resolve_revisits(read_archives(spark, str(tmp_path))).collect() == []


def test_archived_sample_pages_match_reference(spark, sample_dir):
    expected, first_id_by_html = [], {}
    for page_id, _, html in sorted(
        queries.read_table(spark, sample_dir, "pages").collect()
    ):
        first_id = first_id_by_html.setdefault(html or "", page_id)
        expected.append(
            (
                page_id,
                *payload_size_and_digest(html),
                *(("response", None) if first_id == page_id else ("revisit", first_id)),
            )
        )
    assert to_multiset(
        queries.archived_pages(spark, sample_dir).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize(
    "head",
    [b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\n", b"WARC/1.1\r\n"],
)
def test_oversized_member_is_marked_damaged_with_bounded_memory(head):
    # Both records are synthetic; the first is deliberately oversized.
    oversized_member = gzip.compress(head + bytes(100 << 20))
    valid_member = gzip.compress(
        b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 2\r\n\r\nok\r\n\r\n"
    )
    tracemalloc.start()
    try:
        rows = list(
            ArchiveScanner(pa.BufferReader(oversized_member + valid_member)).records(
                0, len(oversized_member + valid_member)
            )
        )
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [(row["record_type"], row.get("payload")) for row in rows] == [
        ("damaged", None),
        ("resource", b"ok"),
    ]
    assert peak_bytes < 40 << 20
