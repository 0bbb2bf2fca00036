"""Tests that new rows get the lowest unreferenced keys above the high-water mark."""

from itertools import count, islice
from random import Random

import pytest

from leaselens.jobs import admin, collect
from leaselens.operators.forms import union_forms
from leaselens.operators.keys import AvailableKeys, allocate_keys
from leaselens.sources.registry import get_key_high_water_marks
from tests.helpers import AS_OF, entry, populate_registry, table, values


def numbers(spark, column_name, column_values):
    return table(
        spark, "memberships", [{"uid": number} for number in column_values]
    ).selectExpr(f"uid AS {column_name}")


@pytest.mark.parametrize("seed", range(2))
def test_allocates_sequential_keys_skipping_blocked_keys(spark, scattered, seed):
    rng = Random(seed)
    cases = {
        "scattered": (40, 7, [None, -5, 2**63 - 1, *rng.choices(range(70), k=50)]),
        "solid": (3, 0, range(1, 200)),
        "next": (2, 5, [8, 9]),
        "unblocked": (5, 2**40, None),
        "unused": (0, 3, [4, 5]),
    }
    new_rows = {
        name: numbers(spark, "seq", rng.sample(range(99), row_count))
        for name, (row_count, _, _) in cases.items()
    }
    available_keys = {
        name: AvailableKeys(high_water_mark, keys and numbers(spark, "key", keys))
        for name, (_, high_water_mark, keys) in cases.items()
    }

    for name, (keyed_df, max_key) in allocate_keys(
        new_rows, ["seq"], available_keys
    ).items():
        row_count, high_water_mark, blocked_keys = cases[name]
        expected = list(
            islice(
                (
                    key
                    for key in count(high_water_mark + 1)
                    if key not in (blocked_keys or [])
                ),
                row_count,
            )
        )
        assert (values(keyed_df.orderBy("seq"), "uid"), max_key) == (
            expected,
            max(expected, default=high_water_mark),
        )


def test_dangling_group_reference_blocks_only_the_referenced_key(spark, store):
    def apply(**forms):
        changes = union_forms(
            {name: table(spark, name, rows) for name, rows in forms.items()}
        )
        admin.apply_admin_changes(store, changes, AS_OF)

    populate_registry(
        store,
        devices=[{"uid": 1, "mac": "aa"}],
        device_groups=[{"uid": 5, "group_name": "lab"}],
    )
    dangling_members = [
        {"seq": uid, "action": "add_member", "device_uid": 1, "group_uid": uid}
        for uid in (8, 9_999_999_999)
    ]
    apply(
        member_changes=dangling_members,
        group_changes=[{"seq": 1, "action": "add_group", "group_name": "first"}],
    )
    apply(
        group_changes=[
            {"seq": seq, "action": "add_group", "group_name": "later"} for seq in (2, 3)
        ]
    )

    assert sorted(values(store.read("device_groups"), "uid")) == [5, 6, 7, 9]
    assert get_key_high_water_marks(store, "device_groups") == {"device_groups": 9}


def test_skipped_key_stays_unused_after_its_reference_is_deleted(spark, store):
    populate_registry(
        store,
        memberships=[{"uid": 1, "device_uid": 2}, {"uid": 2, "device_uid": 10**12}],
    )
    for macs in ("ab", "c"):
        entries = [entry(seq, mac, "10.0.0.1", AS_OF) for seq, mac in enumerate(macs)]
        collect.merge_history(store, table(spark, "raw_leases", entries))
        populate_registry(store, memberships=[])
    assert dict(store.read("devices").select("mac", "uid").collect()) == {
        "a": 1,
        "b": 3,
        "c": 4,
    }
