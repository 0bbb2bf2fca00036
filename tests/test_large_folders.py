"""Tests that stat calls and reads for a folder of many small files are spread over a few balanced tasks."""

import pyarrow as pa

from leaselens.sources import listing
from tests.helpers import to_multiset


def test_large_folder_listing_defers_stats_and_reads_to_parallel_tasks(spark, tmp_path):
    expected = [
        (f"file:{tmp_path}/{i}.xml", i % 3, "x" * (i % 3)) for i in range(12_000)
    ]
    expected += [(f"file:{tmp_path}/{i}/1.xml", 1, "y") for i in range(40)]
    for path, _, content in expected:
        file = tmp_path / path.removeprefix("file:")
        file.parent.mkdir(exist_ok=True)
        file.write_text(content)

    batches = list(
        listing._list_folders(
            ".xml", [pa.record_batch({"folder": [f"file:{tmp_path}"]})]
        )
    )
    assert max(map(len, batches)) <= 10_000
    assert sum(len(batch["file_size"].drop_null()) for batch in batches) <= 10_000

    files_df = listing.with_file_content(
        listing.list_files(spark, str(tmp_path), ".xml"), "content"
    )
    assert (
        1 < files_df.rdd.getNumPartitions() <= 2 * spark.sparkContext.defaultParallelism
    )
    assert to_multiset(
        files_df.dropna()
        .selectExpr("file_path", "file_size", "string(content)")
        .collect()
    ) == to_multiset(expected)


def test_file_deleted_after_listing_is_skipped(tmp_path):
    (tmp_path / "1.xml").write_text("<r/>")
    paths_batch = pa.record_batch(
        {"file_path": [f"file:{tmp_path}/{i}.xml" for i in (1, 2)]}
    )
    [stats_batch] = listing._stat_files([paths_batch])
    assert stats_batch.select(["file_path", "file_size"]).to_pylist() == [
        {"file_path": f"file:{tmp_path}/1.xml", "file_size": 4}
    ]
