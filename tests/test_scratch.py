"""Test that scratch data is on storage shared by all executors and is cleaned up after each batch."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path
from types import SimpleNamespace

import pytest

from leaselens.distributed.scratch import (
    materialize,
    compute_to_scratch,
    scratch_scope,
    scratch_table,
    get_shared_folder,
)
from leaselens.jobs.intake import read_archive
from leaselens.operators.messages import message_entries
from leaselens.schemas import TABLE_SCHEMAS
from leaselens.session import run_concurrently
from leaselens.sources import files
from leaselens.sources.outbox import read_outbox
from leaselens.sources.store import Store
from leaselens.streaming.registry import stream_refresh
from leaselens.streaming.responses import stream_lease_ingest
from tests.helpers import AS_OF, populate_registry, table, values
from tests.landings import LandingZone, run_with_restart


@pytest.fixture
def new_scratch(spark):
    """Return a function that lists the scratch tables and checkpoints created since the test started."""

    def list_scratch_paths():
        return {*shared_dir.glob("leaselens-*"), *shared_dir.glob("*/rdd-*")}

    shared_dir = Path(get_shared_folder(spark))
    initial_paths = list_scratch_paths()
    return lambda: list_scratch_paths() - initial_paths


def response(spark, doc_id):
    xml = f"<entry><ip>10.0.0.{doc_id}</ip><mac>m{doc_id}</mac><hostname>host-{doc_id}</hostname></entry>"
    return table(
        spark, "lease_docs", [{"doc_id": doc_id, "polled_at": AS_OF, "xml": xml}]
    ).coalesce(1)


def test_scope_cleans_up_only_its_own_data(spark, new_scratch):
    source_df = spark.range(3)
    unscoped_df = scratch_table(source_df)
    with scratch_scope(spark):
        outer_df = materialize(source_df)
        with scratch_scope(spark), ThreadPoolExecutor() as pool:
            inner_dfs = run_concurrently(
                spark, lambda: materialize(source_df), lambda: scratch_table(source_df)
            )
            unrelated_df = pool.submit(scratch_table, source_df).result()
            assert ([df.count() for df in inner_dfs], len(new_scratch())) == ([3, 3], 5)
        assert (outer_df.count(), len(new_scratch())) == (3, 3)
    assert (unscoped_df.count(), unrelated_df.count(), len(new_scratch())) == (3, 3, 2)


def test_scope_cleans_up_on_failure(spark, new_scratch):
    with pytest.raises(ZeroDivisionError), scratch_scope(spark):
        empty_df = materialize(scratch_table(spark.range(3)).limit(0))
        1 / empty_df.count()
    assert not new_scratch()


def test_result_is_readable_after_intermediate_data_is_deleted(spark, new_scratch):
    result_df = compute_to_scratch(
        spark, lambda: materialize(scratch_table(spark.range(3)))
    )
    assert (sorted(values(result_df, "id")), len(new_scratch())) == ([0, 1, 2], 1)


@pytest.mark.parametrize("batches", [5, pytest.param(20, marks=pytest.mark.thorough)])
def test_stream_refresh_cleans_up_scratch_data_between_batches(
    spark, store, tmp_path, new_scratch, batches
):
    def start_query(schedule):
        feeds = {
            feed: landing_zone.stream for feed, landing_zone in landing_zones.items()
        }
        return stream_refresh(
            store, outbox, schedule, **feeds, vendors=table(spark, "mac_vendors")
        )

    landing_zones = {
        feed: LandingZone(spark, tmp_path / feed, TABLE_SCHEMAS[feed], 1)
        for feed in ("lease_docs", "system_docs")
    }
    outbox = Store(spark, tmp_path / "outbox")
    populate_registry(store)
    for doc_ids in (range(1, 3), range(3, batches + 1)):
        for doc_id in doc_ids:
            landing_zones["lease_docs"].land(response(spark, doc_id))
        run_with_restart(start_query, tmp_path / "checkpoint")
        assert (outbox.version, new_scratch()) == (doc_ids[-1], set())

    expected = {uid: f"host-{uid}" for uid in range(1, batches + 1)}
    assert dict(store.read("devices").select("uid", "hostname").collect()) == expected
    assert sorted(values(message_entries(read_outbox(outbox)), "name")) == sorted(
        expected.values()
    )


def test_stream_lease_ingest_cleans_up_scratch_data_between_batches(
    spark, store, tmp_path, new_scratch
):
    landing_zone = LandingZone(
        spark, tmp_path / "landing", TABLE_SCHEMAS["lease_docs"], 1
    )
    for doc_id in range(3):
        landing_zone.land(response(spark, doc_id))
    run_with_restart(
        lambda schedule: stream_lease_ingest(landing_zone.stream, store, schedule),
        tmp_path / "checkpoint",
    )
    assert (sorted(values(read_archive(store), "doc_id")), new_scratch()) == (
        [0, 1, 2],
        set(),
    )


def test_shared_folder_uses_configured_checkpoint_dir(spark):
    assert get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")


@pytest.mark.parametrize(
    ("master", "warehouse", "is_shared"),
    [
        ("yarn", "hdfs://cluster/tables", True),
        ("local[2]", "file:/tables", True),
        ("yarn", "file:/tables", False),
    ],
)
def test_falls_back_to_warehouse_dir_only_when_shared(
    monkeypatch, master, warehouse, is_shared
):
    checkpoint_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    session = SimpleNamespace(
        sparkContext=context, conf={"spark.sql.warehouse.dir": warehouse}
    )
    monkeypatch.setattr(files, "qualified", lambda _, path: path)
    monkeypatch.setattr(files, "new_folder", lambda _, parent: f"{parent}/new")
    monkeypatch.setattr(files, "remove_at_exit", lambda *_: None)
    if is_shared:
        assert [get_shared_folder(session)] == checkpoint_dirs == [f"{warehouse}/new"]
    else:
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            get_shared_folder(session)
