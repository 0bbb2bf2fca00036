"""Test that the timed outbox is partitioned by tick and senders read only the latest partition."""

from pathlib import Path

import pytest

from leaselens.jobs.export import EXPORT_INTERVAL, export_on_timer
from leaselens.sources.outbox import read_latest_export, read_timed_outbox
from leaselens.sources.store import Store
from tests.helpers import (
    AS_OF,
    count_files_read,
    populate_registry,
    physical_plan,
    values,
)

# These local times do not exist in New York: they fall in the spring DST gap.
POLL_TIMESTAMPS = [
    AS_OF.replace(month=3, day=10, hour=2, microsecond=250) + i * EXPORT_INTERVAL / 2
    for i in range(4)
]


@pytest.fixture
def registry(spark, tmp_path):
    return populate_registry(
        Store(spark, tmp_path / "registry"),
        device_groups=[{"uid": 1, "group_name": "lab"}],
    )


def test_old_partitions_are_not_rewritten_or_scanned(registry, store, monkeypatch):
    monkeypatch.setattr("leaselens.sources.store.MAX_LOG_PARTS", 2)
    export_on_timer(registry, store, POLL_TIMESTAMPS)

    latest_df = read_latest_export(store)
    assert "PartitionFilters: [isnotnull(tick" in physical_plan(latest_df)
    assert (values(latest_df, "tick"), count_files_read(latest_df)) == (
        POLL_TIMESTAMPS[-1:],
        1,
    )
    assert len(latest_df.inputFiles()) == 1
    assert sorted(values(read_timed_outbox(store), "tick")) == POLL_TIMESTAMPS
    assert (
        len(list(Path(store.location).rglob("*.parquet"))),
        store.unused_folders(),
    ) == (len(POLL_TIMESTAMPS), [])


def test_empty_export_supersedes_previous_export(registry, store):
    export_on_timer(registry, store, POLL_TIMESTAMPS[:1])
    export_on_timer(
        populate_registry(registry, device_groups=[]), store, POLL_TIMESTAMPS[:2]
    )
    assert (
        read_latest_export(store).collect(),
        values(read_timed_outbox(store), "tick"),
    ) == ([], POLL_TIMESTAMPS[:1])


def test_partitions_beyond_retention_limit_become_unused(registry, store):
    export_on_timer(registry, store, POLL_TIMESTAMPS[:3], keep=1)
    assert (
        sorted(values(read_timed_outbox(store), "tick")),
        len(store.unused_folders()),
    ) == (POLL_TIMESTAMPS[1:3], 1)
