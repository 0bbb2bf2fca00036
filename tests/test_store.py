"""Test that multi-table commits are atomic and written data files are immutable."""

from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import raise_error

from leaselens.sources.quarantine import quarantine, read_quarantine
from leaselens.sources.store import Store, WriteConflict
from tests.helpers import values


def numbers(store, table_name):
    return sorted(values(store.read(table_name), "id"))


def test_append_and_replace(spark, store):
    store.append("a", spark.range(2))
    store.append("a", spark.range(1))
    snapshot_df = store.read("a")
    store.replace("a", spark.range(7, 8))

    assert numbers(Store(spark, store.location), "a") == [7]
    assert sorted(values(snapshot_df, "id")) == [0, 0, 1]


def test_failed_write_rolls_back_transaction(spark, store):
    store.replace("a", spark.range(2))
    with pytest.raises(
        SparkRuntimeException, match="disk on fire"
    ), store.transaction():
        store.replace("a", spark.range(5))
        store.note("progress", 1)
        store.replace(
            "b",
            spark.range(1).select(raise_error("disk on fire").cast("long").alias("id")),
        )

    assert (store.tables(), numbers(store, "a"), store.recall("progress")) == (
        ["a"],
        [0, 1],
        None,
    )


def test_nested_transactions_commit_as_one_version(spark, store):
    with store.transaction():
        store.replace("a", spark.range(1))
        with store.transaction():
            store.replace("b", spark.range(1))
        assert Store(spark, store.location).tables() == []
    assert (store.version, store.tables()) == (1, ["a", "b"])


def test_later_concurrent_commit_raises_write_conflict(spark, store):
    with pytest.raises(WriteConflict), store.transaction():
        store.replace("a", spark.range(1))
        Store(spark, store.location).replace("a", spark.range(5, 6))
    assert numbers(store, "a") == [5]


def test_linked_files_are_not_modified(spark, store, tmp_path):
    source_path = str(tmp_path / "source")
    spark.range(3).write.parquet(source_path)
    store.create("a", spark.range(0).schema)
    assert numbers(store, "a") == []

    store.link("a", source_path)
    store.replace("a", store.read("a").filter("id > 0"))
    assert (numbers(store, "a"), spark.read.parquet(source_path).count()) == ([1, 2], 3)


def test_superseded_folders_are_reported_unused_but_not_deleted(spark, store):
    store.replace("a", spark.range(1))
    [old_path] = store.paths("a")
    store.replace("a", spark.range(2))
    assert store.unused_folders() == [f"file:{old_path}"]
    assert Path(old_path).exists()


def test_log_compacts_only_recent_parts_and_preserves_rows(spark, store, monkeypatch):
    monkeypatch.setattr("leaselens.sources.store.MAX_LOG_PARTS", 2)
    path_history = []
    for start in range(0, 12, 2):
        with store.transaction():
            store.log("a", spark.range(start, start + 1))
            store.log("a", spark.range(start + 1, start + 2))
        path_history.append(store.paths("a"))
    assert (numbers(store, "a"), [len(paths) for paths in path_history]) == (
        list(range(12)),
        [1, 2, 1, 2, 3, 2],
    )
    assert path_history[2][0] == path_history[-1][0]


def test_latest_version_is_resolved_without_directory_listing(
    spark, store, monkeypatch
):
    monkeypatch.delattr("leaselens.sources.files.matching_paths")
    for version in range(1, 14):
        Store(spark, store.location).note("number", version)
        assert (store.version, Store(spark, store.location).recall("number")) == (
            version,
            version,
        )


def test_reading_unknown_table_raises_lookup_error(store):
    with pytest.raises(LookupError, match="devices"):
        store.read("devices")


def test_quarantine_deduplicates_rows(spark, store):
    for rows in (
        [(1, None), (1, None), (None, "y")],
        [(1, None), (2, "x"), (None, "y")],
    ):
        quarantine(store, "feed", spark.createDataFrame(rows, "seq long, text string"))
    assert sorted(values(read_quarantine(store, "feed"), "seq"), key=str) == [
        1,
        2,
        None,
    ]


def test_quarantine_pushes_down_batch_key_range_filter(spark, store, capsys):
    quarantine(store, "feed", spark.range(100).toDF("seq"))
    with store.transaction() as txn:
        quarantine(store, "feed", spark.range(500, 510).toDF("seq"))
        txn.writes["quarantine_feed"][0].explain("formatted")
    assert (
        "And(GreaterThanOrEqual(seq,500),LessThanOrEqual(seq,509))"
        in capsys.readouterr().out
    )
