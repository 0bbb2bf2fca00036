"""Fixed schemas for the registry tables and their input feeds."""

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql.types import (
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_LONG = LongType()
_INT = IntegerType()
_STRING = StringType()
_TIMESTAMP = TimestampNTZType()


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


CONTENT_TYPES = ("app", "av", "threat", "wildfire")
VERSION_FIELDS = (
    "sw_version",
    *(f"{content_type}_version" for content_type in CONTENT_TYPES),
)
DATE_FIELDS = tuple(f"{content_type}_date" for content_type in CONTENT_TYPES)
STATUS_FIELDS = ("hostname", "uptime", "model", "serial", *VERSION_FIELDS, *DATE_FIELDS)

REGISTRY_SCHEMAS = {
    "devices": _build_schema(
        uid=_LONG,
        mac=_STRING,
        vendor=_STRING,
        ip_num=_LONG,
        hostname=_STRING,
        display_name=_STRING,
        lease_time=_TIMESTAMP,
        source=_STRING,
    ),
    "device_groups": _build_schema(uid=_LONG, group_name=_STRING, description=_STRING),
    "memberships": _build_schema(uid=_LONG, device_uid=_LONG, group_uid=_LONG),
    "firewall_status": _build_schema(
        uid=_LONG, **dict.fromkeys(STATUS_FIELDS, _STRING)
    ),
}

# Maps each parent table to the foreign key column in memberships that references it.
FOREIGN_KEYS = {"devices": "device_uid", "device_groups": "group_uid"}

FEED_SCHEMAS = {
    "raw_leases": _build_schema(
        seq=_LONG,
        interface=_STRING,
        polled_at=_TIMESTAMP,
        ip=_STRING,
        mac=_STRING,
        hostname=_STRING,
        leasetime=_STRING,
    ),
    "lease_docs": _build_schema(
        doc_id=_LONG, interface=_STRING, polled_at=_TIMESTAMP, xml=_STRING
    ),
    "system_docs": _build_schema(doc_id=_LONG, polled_at=_TIMESTAMP, xml=_STRING),
    "mac_vendors": _build_schema(prefix=_STRING, vendor=_STRING),
    "traffic": _build_schema(
        record_id=_LONG, seen_at=_TIMESTAMP, src_ip=_STRING, bytes=_LONG
    ),
}

_FORM_COMMON_COLUMNS = {
    "seq": _LONG,
    "submitted_at": _TIMESTAMP,
    "action": _STRING,
    "uid": _LONG,
}
_DEVICE_FORM_COLUMNS = {"display_name": _STRING, "hostname": _STRING, "ip": _STRING}
_GROUP_FORM_COLUMNS = {"group_name": _STRING, "description": _STRING}
_MEMBER_FORM_COLUMNS = {"group_uid": _LONG, "device_uid": _LONG}

FORM_SCHEMAS = {
    "device_changes": _build_schema(**_FORM_COMMON_COLUMNS, **_DEVICE_FORM_COLUMNS),
    "group_changes": _build_schema(**_FORM_COMMON_COLUMNS, **_GROUP_FORM_COLUMNS),
    "member_changes": _build_schema(**_FORM_COMMON_COLUMNS, **_MEMBER_FORM_COLUMNS),
}

# Union of the three form schemas; form_table identifies each row's source table.
COMBINED_FORM_SCHEMA = _build_schema(
    form_table=_STRING,
    **_FORM_COMMON_COLUMNS,
    **_DEVICE_FORM_COLUMNS,
    **_GROUP_FORM_COLUMNS,
    **_MEMBER_FORM_COLUMNS,
)


class TableLayout(NamedTuple):
    """The database table name and schema for a registry table, with columns in registry order.

    ``widths`` maps registry column names to maximum character lengths. ``dump`` is the name of the Parquet dump.
    If ``own_keys`` is true, the table auto-increments the primary key for rows inserted without one.
    """

    table: str
    schema: StructType
    widths: Mapping[str, int] = {}
    dump: str | None = None
    own_keys: bool = True


# The names, types and widths that existing single-server MySQL installations use.
IP_DECIMAL_PRECISION = 11
INSTALLATION_LAYOUTS = {
    "devices": TableLayout(
        "DHCP",
        _build_schema(
            UID=_LONG,
            MacAddr=_STRING,
            Vendor=_STRING,
            IPaddr=DecimalType(IP_DECIMAL_PRECISION, 0),
            Hostname=_STRING,
            DisplayName=_STRING,
            LeaseTime=_TIMESTAMP,
            Source=_STRING,
        ),
        {"mac": 20, "vendor": 50, "hostname": 50, "display_name": 50, "source": 20},
        "old_dhcp",
    ),
    "device_groups": TableLayout(
        "GROUPS",
        _build_schema(UID=_LONG, GName=_STRING, Desc=_STRING),
        {"group_name": 50, "description": 100},
        "old_groups",
    ),
    "memberships": TableLayout(
        "Group_User_Map",
        _build_schema(UID=_LONG, DHCP_UID=_LONG, Group_UID=_LONG),
        {},
        "old_group_user_map",
    ),
    "firewall_status": TableLayout(
        "FWdata",
        _build_schema(
            UID=_LONG, **{name.replace("_", ""): _STRING for name in STATUS_FIELDS}
        ),
        dict.fromkeys(STATUS_FIELDS, 50) | {"hostname": 40, "uptime": 20},
        "old_fwdata",
    ),
}

# The same layouts with 32-bit keys, matching the tables that an installation's own application creates.
NEW_INSTALLATION_LAYOUTS = {
    name: layout._replace(
        schema=_build_schema(
            **{
                field.name: _INT if field.dataType == _LONG else field.dataType
                for field in layout.schema
            }
        )
    )
    for name, layout in INSTALLATION_LAYOUTS.items()
}

TABLE_SCHEMAS = {
    **REGISTRY_SCHEMAS,
    **FEED_SCHEMAS,
    **FORM_SCHEMAS,
    **{layout.dump: layout.schema for layout in INSTALLATION_LAYOUTS.values()},
}
