"""Test reading XML responses. The malformed and malicious documents are synthetic."""

from urllib.parse import quote

import pytest

from leaselens.jobs.collect import collect_new_responses
from leaselens.jobs.intake import extract_rows
from leaselens.sources import listing
from leaselens.sources.quarantine import read_quarantine
from leaselens.sources.responses import (
    deduplicate_documents,
    list_response_files,
    with_xml_content,
    read_leases,
    read_system_info,
    stream_response_files,
)
from leaselens.sources.tables import read_table
from leaselens.streaming.runner import Schedule
from tests.helpers import (
    AS_OF,
    to_multiset,
    populate_registry,
    load_tables,
    table,
    values,
)


def documents(spark, *xml_docs):
    return table(
        spark,
        "lease_docs",
        [{"doc_id": doc_id, "xml": xml} for doc_id, xml in enumerate(xml_docs)],
    )


def write_input_files(folder, rows):
    for row in rows:
        interface = row.get("interface")
        parent = (
            folder
            if interface is None
            else folder / f"interface={quote(interface, safe='')}"
        )
        parent.mkdir(exist_ok=True)
        timestamp = row["polled_at"].isoformat().replace(":", "-")
        (parent / f"{row['doc_id']}_{timestamp}.xml").write_bytes(
            (row["xml"] or "").encode()
        )
    return str(folder)


def test_nested_entries_are_parsed_in_document_order(spark):
    xml = """<r>
        <a><b><entry><ip> 1 </ip><ip>second</ip><mac/></entry></b></a>
        <entry><x><ip>not a child</ip></x><entry><hostname><![CDATA[<a>]]> &amp; &#233;</hostname></entry></entry>
    </r>"""
    rows = (
        read_leases(documents(spark, xml))
        .orderBy("entry_no")
        .select("ip", "mac", "hostname")
        .collect()
    )
    assert rows == [("1", "", None), (None, None, None), (None, None, "<a> & é")]


def test_parses_namespaces_and_mixed_content(spark):
    xml_docs = [
        '<r xmlns="urn:x"><entry><hostname>a<b/>c</hostname></entry></r>',
        '<x:entry xmlns:x="urn:x"><x:ip>1</x:ip></x:entry>',
    ]
    assert read_leases(documents(spark, *xml_docs)).orderBy("doc_id").select(
        "ip", "hostname"
    ).collect() == [(None, "ac"), ("1", None)]


def test_invalid_documents_are_quarantined_in_full(spark, store):
    billion_laughs = "".join(
        f'<!ENTITY e{level + 1} "{f"&e{level};" * 10}">' for level in range(9)
    )
    reject_reasons = {
        None: "empty_document",
        " ": "empty_document",
        "<r><entry><ip>1</ip></entry><entry>": "malformed_xml",
        f'<!DOCTYPE r [<!ENTITY e0 "ha">{billion_laughs}]><r><entry><ip>&e9;</ip></entry></r>': "malformed_xml",
        '<!DOCTYPE r [<!ENTITY x SYSTEM "file:///etc/hostname">]><r><entry><ip>&x;</ip></entry></r>': "malformed_xml",
        '<response status="error"/>': "error_response",
    }
    assert (
        extract_rows(
            store, "lease_docs", documents(spark, *reject_reasons, "<r/>", "<entry/>")
        ).count()
        == 1
    )
    assert (
        dict(
            read_quarantine(store, "lease_docs")
            .select("xml", "reject_reason")
            .collect()
        )
        == reject_reasons
    )


def test_file_and_table_sources_return_same_rows(spark, odd_dir, tmp_path):
    for feed, reader in (
        ("lease_docs", read_leases),
        ("system_docs", read_system_info),
    ):
        (tmp_path / feed).mkdir()
        table_df = reader(read_table(spark, odd_dir, feed))
        files_df = reader(
            list_response_files(
                spark, write_input_files(tmp_path / feed, load_tables(odd_dir)[feed])
            )
        )
        assert to_multiset(files_df.select(table_df.columns).collect()) == to_multiset(
            table_df.collect()
        )


def test_misnamed_empty_or_undecodable_files_do_not_affect_valid_files(
    spark, store, tmp_path
):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    files = {
        "1.xml": b"\xef\xbb\xbf<entry/>",
        "2.xml": b"<entry>\xff</entry>",
        "x.xml": b"<entry/>",
        "y.xml": b"<r/>",
    }
    for name, content in (files | {"3.xml": b""}).items():
        (landing_dir / name).write_bytes(content)

    parsed_df = extract_rows(
        store,
        "lease_docs",
        deduplicate_documents(list_response_files(spark, str(landing_dir))),
    )
    assert [(row.doc_id, row.polled_at is None) for row in parsed_df.collect()] == [
        (1, False)
    ]
    assert to_multiset(
        read_quarantine(store, "lease_docs").select("doc_id", "reject_reason").collect()
    ) == to_multiset(
        [
            (2, "malformed_xml"),
            (3, "empty_document"),
            (None, "missing_doc_id"),
            (None, "missing_doc_id"),
        ]
    )


def test_distributed_listing_is_recursive_and_skips_hidden_files(
    spark, tmp_path, monkeypatch
):
    visible_files = [
        "1.xml",
        "a b/2.xml",
        "a b/c%20/d/3.xml",
        *(f"wide/{i}/4.xml" for i in range(40)),
    ]
    for name in (*visible_files, "5.xml.tmp", ".6.xml", "_unfinished/7.xml"):
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(name)
    for driver_method in ("inputFiles", "toArrow", "toLocalIterator"):
        monkeypatch.setattr(type(spark.range(0)), driver_method, None)
    monkeypatch.setattr(listing, "_BYTES_PER_BATCH", 50)

    files_df = listing.with_file_content(
        listing.list_files(spark, str(tmp_path), ".xml"), "content"
    )
    expected = [(f"file:{tmp_path}/{name}", len(name), name) for name in visible_files]
    assert to_multiset(
        files_df.selectExpr("file_path", "file_size", "string(content)").collect()
    ) == to_multiset(expected)


def test_empty_folder_returns_no_rows_and_missing_folder_raises(spark, tmp_path):
    assert read_leases(list_response_files(spark, str(tmp_path))).collect() == []
    with pytest.raises(FileNotFoundError):
        list_response_files(spark, str(tmp_path / "mistyped"))


def test_already_ingested_and_other_interface_files_are_not_opened(
    spark, store, tmp_path
):
    def write_and_list(doc_id, interface):
        xml = f"<entry><ip>10.0.0.{doc_id}</ip><mac>m{doc_id}</mac></entry>"
        write_input_files(
            landing_dir,
            [
                {
                    "doc_id": doc_id,
                    "interface": interface,
                    "polled_at": AS_OF,
                    "xml": xml,
                }
            ],
        )
        return list_response_files(spark, str(landing_dir))

    landing_dir = tmp_path / "landing"
    vendors_df = table(spark, "mac_vendors")
    landing_dir.mkdir()
    collect_new_responses(
        populate_registry(store), write_and_list(1, "ours"), vendors_df, "ours"
    )
    write_and_list(2, "theirs")
    skipped_paths = list(landing_dir.rglob("*.xml"))
    files_df = write_and_list(3, "ours")
    for path in skipped_paths:
        path.unlink()
    collect_new_responses(store, files_df, vendors_df, "ours")
    assert sorted(values(store.read("devices"), "mac")) == ["m1", "m3"]


def test_stream_parses_file_paths_like_batch_listing(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    row = {"doc_id": -7, "interface": "eth 1/2+%", "polled_at": AS_OF, "xml": "<r/>"}
    folder = write_input_files(tmp_path / "landing", [row])
    streamed_rows = []
    stream_df = stream_response_files(spark.readStream, folder)
    schedule = Schedule(str(tmp_path / "checkpoint"))
    schedule.start(
        stream_df, lambda batch_df, _: streamed_rows.extend(batch_df.collect())
    ).awaitTermination()
    assert (
        streamed_rows
        == with_xml_content(list_response_files(spark, folder)).collect()
        == [tuple(row.values())]
    )
