"""Test that installation edits are merged into the registry exactly once and preserved by the next write-back."""

from datetime import timedelta
from random import Random

import pytest

from leaselens.jobs.installation_edits import CONFLICTS, import_installation_edits
from leaselens.jobs.migration import import_installation, write_back
from leaselens.operators.form_batches import EDITED_TABLES
from leaselens.operators.installation import build_baseline
from leaselens.plans.registry import resume_after_installation_edits
from leaselens.schemas import INSTALLATION_LAYOUTS, REGISTRY_SCHEMAS
from leaselens.sources.baseline import load_baselines, save_baselines, writing_baselines
from leaselens.sources.database import embedded_database
from leaselens.sources.installation import InstallationDumpFolder, InstalledDatabase
from leaselens.sources.quarantine import read_quarantine
from tests.helpers import (
    AS_OF,
    assert_rows,
    to_multiset,
    execute,
    populate_registry,
    load_tables,
    table,
    values,
    write_tables,
)
from tests.row_model import Registry, normalize_key

LEASE_FIELDS = ("ip_num", "hostname", "lease_time")
FIELD_GROUPS = [
    LEASE_FIELDS,
    ("vendor",),
    ("display_name",),
    ("source",),
    ("group_name",),
    ("description",),
]
FOREIGN_KEYS = {"devices": "device_uid", "device_groups": "group_uid"}
OUTPUT_COLUMNS = "table_name origin origin_id mac vendor ip_num hostname display_name lease_time source group_name description"
HOUR = timedelta(hours=1)


def to_dump(table_name, rows):
    column_map = dict(
        zip(
            REGISTRY_SCHEMAS[table_name].names,
            INSTALLATION_LAYOUTS[table_name].schema.names,
            strict=True,
        )
    )
    return {
        INSTALLATION_LAYOUTS[table_name].dump: [
            {column_map[key]: value for key, value in row.items()} for row in rows
        ]
    }


def to_the_second(row):
    return {
        key: value and value.replace(microsecond=0) if key == "lease_time" else value
        for key, value in row.items()
    }


def fits_column_limits(table_name, row):
    text_limits = [
        (row[column] or "", width)
        for column, width in INSTALLATION_LAYOUTS[table_name].widths.items()
    ]
    text_fits = all(
        len(text) <= width and max(text, default="") <= "ÿ"
        for text, width in text_limits
    )
    return text_fits and abs(row.get("ip_num") or 0) < 10**11


def reference_merge(tables):
    model = Registry(tables | {"member_changes": []}).apply_forms()
    registry_tables = dict(
        zip(EDITED_TABLES, (model.devices, model.groups, model.links), strict=True)
    )
    uid_map = {}
    for name, rows in registry_tables.items():
        column_map = dict(
            zip(
                INSTALLATION_LAYOUTS[name].schema.names,
                REGISTRY_SCHEMAS[name].names,
                strict=True,
            )
        )
        dump = [
            to_the_second({column_map[key]: row[key] for key in row})
            for row in tables[INSTALLATION_LAYOUTS[name].dump]
        ]
        installed, baseline = {row["uid"]: row for row in dump}, {
            row["uid"]: to_the_second(row) for row in tables[name]
        }
        for uid, base_row in baseline.items():
            if fits_column_limits(name, base_row) and uid not in installed:
                rows.pop(uid, None)
                for link in [
                    link
                    for link in model.links.values()
                    if name in FOREIGN_KEYS and link[FOREIGN_KEYS[name]] == uid
                ]:
                    del model.links[link["uid"]]
            elif fits_column_limits(name, base_row) and uid in rows:
                merge_fields(rows[uid], base_row, installed[uid])

        uid_map[name] = {
            uid: uid for uid in installed if uid in baseline and uid in rows
        }
        by_mac = {
            normalize_key(row["mac"]): row for row in rows.values() if "mac" in row
        }
        for uid in sorted(installed.keys() - baseline.keys()):
            row = {key: value for key, value in installed[uid].items() if key != "uid"}
            if name == "memberships":
                row = {
                    foreign_key: uid_map[parent].get(row[foreign_key])
                    for parent, foreign_key in FOREIGN_KEYS.items()
                }
            if existing := by_mac.get(normalize_key(row.get("mac"))):
                existing.update(
                    {}
                    if row["display_name"] is None
                    else {"display_name": row["display_name"]}
                )
                uid_map[name][uid] = existing["uid"]
            elif name != "memberships" or None not in row.values():
                uid_map[name][uid] = model.insert(rows, **row, installed_uid=uid)["uid"]

    for row in model.rows_with_origin():
        if "installed_uid" in row:
            row |= {"origin": "installation", "origin_id": row["installed_uid"]}
        if row["table_name"] == "memberships":
            row["mac"] = model.devices.get(row["device_uid"], {}).get("mac")
            row["group_name"] = model.groups.get(row["group_uid"], {}).get("group_name")
        yield row


def merge_fields(row, base_row, installed_row):
    for fields in FIELD_GROUPS:
        base, ours, theirs = (
            [side.get(key) for key in fields]
            for side in (base_row, to_the_second(row), installed_row)
        )
        is_later = (
            fields == LEASE_FIELDS and ours[-1] and theirs[-1] and theirs[-1] > ours[-1]
        )
        if theirs != base and (fields != LEASE_FIELDS or ours == base or is_later):
            row.update(zip(fields, theirs, strict=True))


def make_drifted_dumps(tables):
    """Return the tables plus dumps with random deletes, updates and inserts, using values sampled from other rows."""
    rng, dumps = Random(3), {}
    for name in EDITED_TABLES:
        rows = []
        for index, row in enumerate(map(to_the_second, tables[name])):
            edit = {
                key: value
                for key, value in rng.choice(tables[name]).items()
                if rng.random() < 0.3
            }
            edit |= {
                "uid": rng.choice(
                    [row["uid"]] * 4
                    + [max(other["uid"] for other in tables[name]) + 1 + index]
                )
            }
            if name == "devices":
                edit["mac"] = rng.choice([row["mac"]] * 4 + [f"edited-{index}"])
                rows += [row | {"uid": 500 + index}] * (edit["mac"] != row["mac"])
            rows += [to_the_second(row | edit)] * (rng.random() < 0.9)
        dumps |= to_dump(name, rows)
    return tables | dumps


def test_merge_matches_row_by_row_reference(spark, data_dir, odd_dir, tmp_path):
    input_dir = (
        write_tables(tmp_path, make_drifted_dumps(load_tables(odd_dir)))
        if data_dir == odd_dir
        else data_dir
    )
    result = resume_after_installation_edits(spark, input_dir).cache()
    expected = list(reference_merge(load_tables(input_dir)))

    assert {
        row["table_name"] for row in expected if row["origin"] == "installation"
    } == set(EDITED_TABLES)
    assert_rows(result.drop("uid", "device_uid", "group_uid"), OUTPUT_COLUMNS, expected)
    assert result.select("table_name", "uid").distinct().count() == len(expected)
    result.unpersist()


def test_import_records_conflicts_quarantines_rejected_edits_and_is_idempotent(
    spark, store, tmp_path
):
    def make_installation(folder, devices, memberships=()):
        (tmp_path / folder).mkdir()
        tables = (
            to_dump("devices", devices)
            | to_dump("memberships", memberships)
            | {"old_groups": [{"UID": 1}]}
        )
        return InstallationDumpFolder(spark, write_tables(tmp_path / folder, tables))

    def make_device(uid, mac, name=None, hours=0):
        return {
            "uid": uid,
            "mac": mac,
            "display_name": name,
            "lease_time": AS_OF + hours * HOUR,
        }

    import_installation(
        store,
        make_installation(
            "before", [make_device(1, "aa"), make_device(2, "bb"), make_device(3, "cc")]
        ),
    )
    populate_registry(
        store,
        devices=[
            make_device(1, "aa", "ours", 2),
            make_device(2, "bb"),
            make_device(4, "dd"),
        ],
    )
    changed = [
        make_device(1, "aa", "theirs", 1),
        make_device(2, "moved"),
        make_device(3, "cc", "late"),
    ]
    memberships = [{"uid": uid, "device_uid": uid, "group_uid": 1} for uid in (3, 4, 5)]
    edited = make_installation(
        "after",
        [*changed, make_device(4, "ee"), make_device(5, "DD", "d")],
        memberships,
    )
    import_installation_edits(store, edited)

    expected = [
        make_device(1, "aa", "theirs", 2),
        make_device(2, "bb"),
        make_device(4, "dd", "d"),
        make_device(5, "ee"),
    ]
    assert_rows(
        store.read("devices").select(*expected[0]), " ".join(expected[0]), expected
    )
    assert sorted(store.read("memberships").collect()) == [(1, 5, 1), (2, 4, 1)]

    populate_registry(
        store,
        devices=[make_device(1, "aa", "renamed again"), make_device(4, "dd")],
        memberships=[],
    )
    import_installation_edits(store, edited)
    assert dict(store.read("devices").select("uid", "display_name").collect()) == {
        1: "renamed again",
        4: None,
    }
    assert store.read("memberships").collect() == []
    conflicts = {row.field: row for row in store.read(CONFLICTS).collect()}
    assert (store.read(CONFLICTS).count(), conflicts["lease"].taken) == (2, False)
    assert conflicts["display_name"] == (
        "devices",
        1,
        1,
        "display_name",
        "ours",
        "theirs",
        True,
    )
    assert to_multiset(
        read_quarantine(store, "installation_edits")
        .select("installed_uid", "reject_reason")
        .collect()
    ) == to_multiset(
        [
            (1, "lease_not_later"),
            (2, "mac_changed"),
            (3, "not_in_registry"),
            (3, "unknown_device"),
        ]
    )


def test_write_back_preserves_rows_inserted_on_both_sides_with_same_key(spark, store):
    groups = [{"uid": 1, "group_name": "lab"}, {"uid": 2, "group_name": "ours"}]
    with embedded_database(spark) as database:
        installation = InstalledDatabase(spark, database)
        write_back(populate_registry(store, device_groups=groups[:1]), installation)
        execute(spark, database, """INSERT INTO "GROUPS" ("GName") VALUES ('theirs')""")
        import_installation_edits(
            populate_registry(store, device_groups=groups), installation
        )
        write_back(store, installation, overwrite=True)
        assert values(
            installation.read()["device_groups"].orderBy("uid"), "group_name"
        ) == ["lab", "ours", "theirs"]


def test_loads_baseline_matching_installation_after_interrupted_write(spark, store):
    def make_tables(*uids):
        return {
            name: table(spark, name, [{"uid": uid} for uid in uids])
            for name in EDITED_TABLES
        }

    def make_baselines(*uids):
        return {name: build_baseline(df) for name, df in make_tables(*uids).items()}

    with pytest.raises(LookupError):
        load_baselines(store, make_tables())
    save_baselines(store, make_baselines(1, 2))
    with pytest.raises(ConnectionError), writing_baselines(store, make_baselines(2, 3)):
        raise ConnectionError
    for installed_uids, expected in (((1, 2, 9), [1, 2]), ((2, 3, 9), [2, 3])):
        assert (
            sorted(
                values(
                    load_baselines(store, make_tables(*installed_uids))["devices"],
                    "uid",
                )
            )
            == expected
        )
