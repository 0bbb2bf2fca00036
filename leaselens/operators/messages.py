"""Build and parse the XML messages that send login and group updates to a firewall.

A login message holds ``payload/login/entry`` elements with a ``name`` and an ``ip``. A group message
holds ``payload/groups/entry`` with the group's ``name`` and one ``members/entry`` per member. There
are no logout messages: the firewall expires a mapping unless it is resent.

The firewall overwrites a group with the member list it receives, so a group is never split across messages.
Each message is one row. A message over Spark's 2 GB row limit fails the job; it is never truncated.
"""

from collections.abc import Iterator
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    col,
    collect_list,
    concat,
    expr,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    url_encode,
)

from leaselens.functions.addresses import (
    format_address,
    is_valid_address,
    network_address,
)
from leaselens.functions.devices import device_name
from leaselens.functions.text import fill_template, escape_xml_attribute

DEFAULT_MAX_LOGINS = 1000

# XML message templates; %s is a value placeholder.
_MESSAGE_PREFIX = "<uid-message><type>update</type><payload>"
_MESSAGE_SUFFIX = "</payload></uid-message>"
_LOGIN_MESSAGE_TEMPLATE = f"{_MESSAGE_PREFIX}<login>%s</login>{_MESSAGE_SUFFIX}"
_LOGIN_ENTRY_TEMPLATE = '<entry name="%s" ip="%s"/>'
_GROUP_PREFIX_TEMPLATE = f'{_MESSAGE_PREFIX}<groups><entry name="%s"><members>'
_MEMBER_ENTRY_TEMPLATE = '<entry name="%s"/>'
_GROUP_SUFFIX = f"</members></entry></groups>{_MESSAGE_SUFFIX}"

_ENTRY_COLUMNS = ("kind", "group_name", "name", "ip")


def build_login_messages(
    exported_devices: DataFrame, max_logins: int | None = DEFAULT_MAX_LOGINS
) -> DataFrame:
    """Build login messages for the exported devices with a valid IP address, sorting each message's entries by address.

    Devices are batched into ranges of ``max_logins`` keys, and ``chunk`` is the range's index. Keys are
    unique, so the limit holds however many devices share an address. If ``max_logins`` is None, there
    is one message per /24 subnet instead, and ``chunk`` is its network address.
    """
    if max_logins is None:
        batch_key = network_address()
        chunk = format_address("span")
    elif max_logins > 0:
        batch_key = expr(f"uid DIV {max_logins} - int(uid % {max_logins} < 0)")
        chunk = col("span").cast("string")
    else:
        raise ValueError("a message must be allowed at least one login")
    login = fill_template(
        _LOGIN_ENTRY_TEMPLATE, escape_xml_attribute(device_name()), format_address()
    )
    sorted_logins = sort_array(
        collect_list(struct("ip_num", "uid", login.alias("login")))
    )
    batches = (
        exported_devices.filter(is_valid_address())
        .groupBy(batch_key.alias("span"))
        .agg(sorted_logins["login"].alias("logins"))
    )
    return batches.select(
        lit("login").alias("kind"),
        chunk.alias("chunk"),
        size("logins").cast("long").alias("entries"),
        fill_template(_LOGIN_MESSAGE_TEMPLATE, array_join("logins", "")).alias("xml"),
    )


def build_group_messages(rosters: DataFrame) -> DataFrame:
    """Build one message per group from ``build_group_rosters``, including empty groups. ``chunk`` is the group name."""

    def format_member_entry(name: Column) -> Column:
        return fill_template(_MEMBER_ENTRY_TEMPLATE, escape_xml_attribute(name))

    prefix = fill_template(_GROUP_PREFIX_TEMPLATE, escape_xml_attribute("group_name"))
    xml = concat(
        prefix,
        array_join(transform("members", format_member_entry), ""),
        lit(_GROUP_SUFFIX),
    )
    return rosters.select(
        lit("group").alias("kind"),
        col("group_name").alias("chunk"),
        size("members").cast("long").alias("entries"),
        xml.alias("xml"),
    )


def build_update_messages(
    exported_devices: DataFrame,
    rosters: DataFrame,
    max_logins: int | None = DEFAULT_MAX_LOGINS,
) -> DataFrame:
    """Build all messages for an export, with columns ``kind``, ``chunk``, ``entries`` (a count) and single-line ``xml``."""
    return build_login_messages(exported_devices, max_logins).unionByName(
        build_group_messages(rosters)
    )


def with_url_encoded_xml(messages: DataFrame) -> DataFrame:
    """Add ``encoded``, the form-URL-encoded XML that the firewall's API expects."""
    return messages.withColumn("encoded", url_encode("xml"))


def message_entries(messages: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse messages into one row per ``login``, ``group`` and ``member`` entry, with ``passthrough_cols`` first.

    This shows what a firewall would receive, and fails on malformed XML. It avoids ``from_xml``,
    whose runtime is quadratic in the number of group members.
    """

    @arrow_udf(
        f"array<struct<{', '.join(f'{name}: string' for name in _ENTRY_COLUMNS)}>>"
    )
    def parse_messages(xml_batch: pa.Array) -> pa.Array:
        entry_type = pa.struct([(name, pa.string()) for name in _ENTRY_COLUMNS])
        return pa.array(
            [list(_parse_entries(xml)) for xml in xml_batch.to_pylist()],
            pa.list_(entry_type),
        )

    # Marked nondeterministic only to stop the optimizer from duplicating the UDF into filters.
    parsed = messages.select(
        *passthrough_cols, parse_messages.asNondeterministic()("xml").alias("parsed")
    )
    return parsed.select(*passthrough_cols, inline("parsed"))


def _parse_entries(xml: str) -> Iterator[tuple[str | None, ...]]:
    root = ElementTree.fromstring(xml)
    for login in root.iterfind("payload/login/entry"):
        yield "login", None, login.get("name"), login.get("ip")
    for group in root.iterfind("payload/groups/entry"):
        yield "group", group.get("name"), None, None
        for member in group.iterfind("members/entry"):
            yield "member", group.get("name"), member.get("name"), None
