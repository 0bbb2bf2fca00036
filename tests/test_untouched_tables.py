"""Test that a batch of admin forms rewrites only the tables its actions can modify."""

from leaselens.jobs.admin import apply_admin_changes
from leaselens.operators.form_batches import EDITED_TABLES
from leaselens.sources.tables import read_forms
from tests.helpers import AS_OF, populate_registry, write_tables


def test_group_delete_cascades_to_memberships_without_rewriting_devices(
    spark, store, tmp_path
):
    populate_registry(
        store,
        devices=[{"uid": 1, "mac": "a"}],
        device_groups=[{"uid": 1, "group_name": "lab"}],
        memberships=[{"uid": 1, "device_uid": 1, "group_uid": 1}],
    )
    device_paths = store.paths("devices")
    form = {"seq": 1, "action": "delete_group", "uid": 1, "group_name": "lab"}
    apply_admin_changes(
        store,
        read_forms(spark, write_tables(tmp_path, {"group_changes": [form]})),
        AS_OF,
    )

    assert store.paths("devices") == device_paths
    assert [store.read(name).count() for name in EDITED_TABLES] == [1, 0, 0]
