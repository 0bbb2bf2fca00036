"""Test bucketing of devices by normalized MAC, which avoids shuffles and unnecessary rewrites on each poll."""

import re
from datetime import timedelta
from pathlib import Path

import pytest

from leaselens.jobs import admin, collect
from leaselens.operators.form_batches import EDITED_TABLES
from leaselens.sources.device_buckets import compute_bucket_count, save_bucketed_devices
from leaselens.sources.store import Store
from leaselens.sources.tables import read_forms
from tests.helpers import (
    AS_OF,
    to_multiset,
    entry,
    populate_registry,
    load_tables,
    table,
    values,
)

LATER = AS_OF + timedelta(hours=1)
DEVICES = [
    {"uid": n, "mac": f"M{n} ", "lease_time": AS_OF, "source": "FW", "vendor": "Acme"}
    for n in range(1, 21)
]


def operators_after_scan(plan):
    """Return the physical plan operators from the bucketed scan up to the root."""
    lines = plan.splitlines()
    [scan_index] = [
        index for index, line in enumerate(lines) if "Bucketed: true" in line
    ]
    operators, depth = [], len(lines[scan_index])
    for match in (
        re.search("[A-Za-z]+", line) for line in reversed(lines[: scan_index + 1])
    ):
        if match.start() < depth:
            operators = [*operators, match[0]]
            depth = match.start()
    return operators


def test_forms_give_same_result_on_bucketed_and_unbucketed_tables(
    spark, tmp_path, data_dir
):
    tables, results = load_tables(data_dir), []
    for num_buckets in (0, 4):
        store = populate_registry(
            Store(spark, tmp_path / str(num_buckets)),
            **{name: tables[name] for name in EDITED_TABLES},
        )
        if num_buckets:
            save_bucketed_devices(store, store.read("devices"), num_buckets)
        admin.apply_admin_changes(store, read_forms(spark, data_dir), AS_OF)
        results.append(
            {name: to_multiset(store.read(name).collect()) for name in store.tables()}
        )
    assert results[0] == results[1]


def test_bucket_count_scales_in_powers_of_two():
    assert [
        compute_bucket_count(millions * 10**6) for millions in (0, 3, 5, 9, 1000, 10**6)
    ] == [2, 8, 16, 32, 2048, 65536]
