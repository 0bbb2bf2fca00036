"""Reports on upcoming changes and anomalies in the exported login mapping."""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    isnull,
    lit,
    max_by,
    size,
    sort_array,
    struct,
    when,
)

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import materialize
from leaselens.functions.addresses import format_address, is_valid_address
from leaselens.functions.columns import descending
from leaselens.functions.devices import (
    FRESH_DAYS,
    SOURCE_MANUAL,
    device_name,
    has_source,
    is_active,
    is_named,
    name_and_ip,
)
from leaselens.functions.text import folded
from leaselens.functions.times import is_reserved
from leaselens.operators.groups import get_roster_memberships
from leaselens.operators.identity import (
    get_exported_devices,
    with_ip_latest_time,
    with_export_flags,
)
from leaselens.operators.leases import (
    has_mac,
    aggregate_leases_by_mac,
    join_latest_leases,
    apply_lease_renewals,
    build_new_devices,
)


def login_mapping_diff(
    devices: DataFrame, leases: DataFrame, as_of: datetime
) -> DataFrame:
    """Return the addresses whose effective login would be ``added``, ``removed`` or ``changed`` by merging the leases.

    The holders before and after the merge are computed in a single aggregation. New devices don't need
    surrogate keys for this: they only have to rank after stored devices, in order of their first lease.
    """

    def build_claims(
        df: DataFrame, is_after: bool, is_stored: bool, tiebreak_col: str
    ) -> DataFrame:
        login = when(is_named() & is_active(as_of), device_name())
        sort_keys = [
            col("lease_time"),
            lit(is_stored).alias("is_stored"),
            descending(tiebreak_col).alias("precedence"),
        ]
        claim = struct(*sort_keys, login.alias("name"))
        return df.select("ip_num", lit(is_after).alias("after"), claim.alias("claim"))

    def get_holder_name(condition: Column) -> Column:
        return F.max(when(condition, col("claim")))["name"]

    matched = materialize(join_latest_leases(devices, aggregate_leases_by_mac(leases)))
    all_claims = (
        build_claims(devices, is_after=False, is_stored=True, tiebreak_col="uid")
        .union(
            build_claims(
                apply_lease_renewals(matched),
                is_after=True,
                is_stored=True,
                tiebreak_col="uid",
            )
        )
        .union(
            build_claims(
                build_new_devices(matched),
                is_after=True,
                is_stored=False,
                tiebreak_col="first.seq",
            )
        )
    )
    by_address = all_claims.filter(is_valid_address()).groupBy("ip_num")
    holders = by_address.agg(
        get_holder_name(~col("after")).alias("old_name"),
        get_holder_name(col("after")).alias("new_name"),
    )
    change_type = (
        when(isnull("old_name"), "added")
        .when(isnull("new_name"), "removed")
        .otherwise("changed")
    )
    changed = holders.filter(~folded("old_name").eqNullSafe(folded("new_name")))
    return changed.select(
        format_address().alias("ip"),
        "old_name",
        "new_name",
        change_type.alias("change"),
    )


def expiring_logins(
    devices: DataFrame, as_of: datetime, horizon: timedelta = timedelta(days=1)
) -> DataFrame:
    """Return the logins that will expire from the export within ``horizon`` unless renewed.

    A ``manual`` device receives no leases, so it loses access until someone edits it.
    """
    expiring = get_exported_devices(devices, as_of).filter(
        is_valid_address() & ~is_active(as_of + horizon)
    )
    expires_at = col("lease_time") + lit(timedelta(days=FRESH_DAYS))
    return expiring.select(
        "uid",
        *name_and_ip(),
        has_source(SOURCE_MANUAL).alias("manual"),
        expires_at.alias("lapses_at")
    )


def ip_conflicts(devices: DataFrame, as_of: datetime) -> DataFrame:
    """Return the addresses that the export maps to multiple names, with their count of superseded logins."""
    logins = with_ip_latest_time(
        get_exported_devices(devices, as_of).filter(is_valid_address()), devices
    )
    per_name = logins.groupBy("ip_num", folded(device_name()).alias("name")).agg(
        count("*").alias("logins"),
        count_if(col("lease_time") < col("ip_latest_time")).alias("superseded"),
    )
    per_address = per_name.groupBy("ip_num").agg(
        F.sum("logins").alias("logins"),
        sort_array(collect_list("name")).alias("names"),
        F.sum("superseded").alias("superseded"),
    )
    return per_address.filter(size("names") > 1).select(
        format_address().alias("ip"), "logins", "names", "superseded"
    )


def inherited_group_access(
    devices: DataFrame, groups: DataFrame, memberships: DataFrame, as_of: datetime
) -> DataFrame:
    """Count, per roster and member name, the logins that inherit the group's permissions only by sharing that name.

    The firewall grants permissions by name. The count is the name's total logins minus its member logins,
    which avoids a device-level join between a common name and each of its groups.
    """
    is_login = col("exported") & is_valid_address()
    device_names = with_export_flags(devices, as_of).select(
        col("uid").alias("device_uid"),
        folded(device_name()).alias("name_key"),
        is_login.alias("is_login"),
    )
    device_names = materialize(device_names.dropna())
    login_counts = (
        device_names.filter("is_login")
        .groupBy("name_key")
        .agg(count("*").alias("logins"))
    )
    members = lookup_join(
        get_roster_memberships(groups, memberships).distinct(),
        device_names,
        "device_uid",
    )
    per_roster = members.groupBy("group_key", "name_key").agg(
        count_if("is_login").alias("member_logins")
    )
    inherited_logins = (col("logins") - col("member_logins")).alias("inherited_logins")
    access_counts = lookup_join(per_roster, login_counts, "name_key").select(
        "group_key", "name_key", "member_logins", inherited_logins
    )
    return access_counts.filter(col("inherited_logins") > 0)


def unapplied_reservations(leases: DataFrame, devices: DataFrame) -> DataFrame:
    """Return the devices that don't match their latest reported reservation.

    These mismatches arise because a reservation never overwrites an existing device.
    """
    by_mac = leases.filter(is_reserved() & has_mac()).groupBy("mac_key")
    latest_reservations = by_mac.agg(
        F.max("seq").alias("seq"), max_by("ip_num", "seq").alias("reserved_num")
    )
    compared = devices.join(
        latest_reservations, folded("mac") == col("mac_key")
    ).select(
        "uid",
        "mac",
        "seq",
        format_address().alias("stored_ip"),
        format_address("reserved_num").alias("reserved_ip"),
        (~col("ip_num").eqNullSafe(col("reserved_num"))).alias("wrong_address"),
        (~is_reserved()).alias("not_reserved"),
    )
    return compared.filter(col("wrong_address") | col("not_reserved"))
