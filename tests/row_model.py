"""Row-by-row Python reference implementation of the registry rules, used to verify jobs that SQL can't express."""

import re
from collections import defaultdict
from datetime import datetime, timedelta
from ipaddress import IPv4Address
from itertools import count
from xml.dom import minidom
from xml.parsers.expat import ExpatError

from leaselens.functions.times import RESERVATION_TIMESTAMP
from leaselens.operators.forms import ACTIONS
from tests.helpers import AS_OF, LEASE_TAGS, SYSTEM_TAGS

WHITESPACE = " \t\r\n"
FORM_TABLES = ("device_changes", "group_changes", "member_changes")


def normalize_key(text):
    return None if text is None else text.rstrip(" ").lower()


def keys_match(left, right):
    return left is not None and normalize_key(left) == normalize_key(right)


def parse_ip(text):
    octets = (text or "").split(".")
    if len(octets) == 4 and all(
        re.fullmatch("[0-9]{1,3}", octet) and int(octet) < 256 for octet in octets
    ):
        return int.from_bytes(bytes(map(int, octets)), "big")
    return None


def format_ip(ip_num):
    return (
        str(IPv4Address(ip_num)) if ip_num is not None and 0 <= ip_num < 2**32 else None
    )


def lease_time(text):
    if not re.fullmatch(
        r"\w{3} +\w{3} +\d\d? +\d\d:\d\d:[0-5]\d +\d{4}", text, re.ASCII
    ):
        return None
    try:
        return datetime.strptime(text, "%a %b %d %H:%M:%S %Y")
    except ValueError:
        return None


def _parse_elements(documents, element_name, tags):
    for document in sorted(
        {row["doc_id"]: row for row in documents}.values(),
        key=lambda row: row["doc_id"],
    ):
        try:
            elements = minidom.parseString(document["xml"] or "").getElementsByTagName(
                element_name
            )
        except ExpatError:
            continue
        for entry_no, element in enumerate(elements, start=1):
            text_by_tag = {}
            for child in element.childNodes:
                text = "".join(
                    node.data
                    for node in child.childNodes
                    if isinstance(node, minidom.Text)
                )
                text_by_tag.setdefault(child.nodeName, text.strip(WHITESPACE))
            yield {
                **document,
                "entry_no": entry_no,
                **{name: text_by_tag.get(tag) for name, tag in tags.items()},
            }


def parse_lease_entries(documents):
    return list(_parse_elements(documents, "entry", LEASE_TAGS))


def parse_snapshots(documents):
    return list(_parse_elements(documents, "system", SYSTEM_TAGS))


def valid_snapshots(documents):
    return [
        row for row in parse_snapshots(documents) if row["serial"] and row["hostname"]
    ]


def valid_leases(entries):
    """Return the valid lease entries with parsed fields, preserving input order."""
    leases = []
    for row in entries:
        ip, mac, hostname = (
            (row[name] or "").strip(WHITESPACE) for name in ("ip", "mac", "hostname")
        )
        time = (
            RESERVATION_TIMESTAMP
            if row["leasetime"] is None
            else lease_time(row["leasetime"].strip(WHITESPACE))
        )
        if time is not None and parse_ip(ip) is not None:
            identifiers = {"mac": mac or "blank", "hostname": hostname or "blank"}
            leases.append(
                {
                    **row,
                    **identifiers,
                    "mac_key": normalize_key(identifiers["mac"]),
                    "ip_num": parse_ip(ip),
                    "lease_time": time,
                }
            )
    return leases


def traceable_leases(entries):
    return [
        row
        for row in valid_leases(entries)
        if row["mac_key"] != "blank" and row["lease_time"] != RESERVATION_TIMESTAMP
    ]


def get_device_name(device):
    return (
        device.get("hostname")
        if device.get("display_name") is None
        else device["display_name"]
    )


def is_named(device):
    return device.get("display_name") is not None or normalize_key(
        device["hostname"]
    ) not in (None, "blank")


def get_form_reject_reason(table, form):
    action = form["action"]
    if action not in ACTIONS[table]:
        return "unknown_action"
    required_keys = {
        "add_static": [],
        "add_group": [],
        "add_member": ["group_uid", "device_uid"],
    }.get(action, ["uid"])
    if any(form[key] is None for key in required_keys):
        return "missing_key"
    name_field = {
        "add_static": "display_name",
        "edit_static": "display_name",
        "add_group": "group_name",
    }.get(action)
    if name_field and not 1 <= len(form[name_field] or "") <= 50:
        return "bad_name"
    return (
        "bad_ip"
        if name_field == "display_name" and parse_ip(form["ip"]) is None
        else None
    )


class Registry:
    """In-memory devices, groups and memberships, keyed by uid.

    New rows get surrogate keys far above any uid that a form can reference.
    """

    def __init__(self, tables):
        self.tables = tables
        self.devices, self.groups, self.links = (
            {row["uid"]: dict(row) for row in tables[name]}
            for name in ("devices", "device_groups", "memberships")
        )
        self.keys = count(10**15)
        self.outcomes = []

    def insert(self, rows, **row):
        uid = next(self.keys)
        rows[uid] = {"uid": uid, **row}
        return rows[uid]

    def unlink(self, should_delete):
        self.links = {
            uid: link for uid, link in self.links.items() if not should_delete(link)
        }

    def collect_leases(self):
        devices_by_mac = {
            normalize_key(device["mac"]): device for device in self.devices.values()
        }
        for lease in valid_leases(parse_lease_entries(self.tables["lease_docs"])):
            lease_fields = {
                name: lease[name] for name in ("ip_num", "hostname", "lease_time")
            }
            device = devices_by_mac.get(lease["mac_key"])
            if device is None:
                devices_by_mac[lease["mac_key"]] = self.insert(
                    self.devices, mac=lease["mac"], source="FW", **lease_fields
                )
            elif (
                device["lease_time"] is not None
                and device["lease_time"] < lease["lease_time"]
            ):
                device.update(lease_fields)
        vendors_by_prefix = defaultdict(list)
        for row in self.tables["mac_vendors"]:
            if row["vendor"] is not None:
                vendors_by_prefix[normalize_key(row["prefix"])].append(
                    row["vendor"].replace("，", "")
                )
        for device in self.devices.values():
            if device.get("vendor") is None and keys_match(device["source"], "FW"):
                device["vendor"] = min(
                    vendors_by_prefix[normalize_key(device["mac"][:8])],
                    default="Unknown",
                )
        return self

    def apply_forms(self):
        forms = [
            (form["seq"], table_index, form)
            for table_index, name in enumerate(FORM_TABLES)
            for form in self.tables[name]
        ]
        initial_uids = [set(self.devices), set(self.groups), set(self.links)]
        for _, table_index, form in sorted(forms, key=lambda item: item[:2]):
            row = (self.devices, self.groups, self.links)[table_index].get(form["uid"])
            outcome = get_form_reject_reason(FORM_TABLES[table_index], form)
            if not outcome and not form["action"].startswith("add_") and row is None:
                outcome = (
                    "already_deleted"
                    if form["uid"] in initial_uids[table_index]
                    else "unknown_row"
                )
            outcome = outcome or getattr(self, form["action"])(form, row) or "applied"
            self.outcomes.append(
                {**form, "form_table": FORM_TABLES[table_index], "outcome": outcome}
            )
        return self

    def add_static(self, form, _):
        mac = "st" + form["display_name"]
        if any(keys_match(device["mac"], mac) for device in self.devices.values()):
            return "name_taken"
        return self.edit_static(
            form, self.insert(self.devices, seq=form["seq"], mac=mac, source="form")
        )

    def edit_static(self, form, device):
        device.update(
            display_name=form["display_name"],
            ip_num=parse_ip(form["ip"]),
            lease_time=AS_OF,
        )

    def set_display_name(self, form, device):
        device["display_name"] = form["display_name"]

    def delete_static(self, form, device):
        ip_num = parse_ip(form["ip"])
        if (
            ip_num is None
            or ip_num != device["ip_num"]
            or not keys_match(form["display_name"], device["display_name"])
        ):
            return "not_confirmed"
        del self.devices[form["uid"]]
        return self.unlink(lambda link: link["device_uid"] == form["uid"])

    def delete_dhcp(self, form, device):
        if not keys_match(form["hostname"], device["hostname"]):
            return "not_confirmed"
        del self.devices[form["uid"]]
        return self.unlink(
            lambda link: link["device_uid"] == form["uid"] and link["group_uid"]
        )

    def add_group(self, form, _):
        self.insert(
            self.groups,
            seq=form["seq"],
            group_name=form["group_name"],
            description=form["description"],
        )

    def edit_group(self, form, group):
        group["description"] = form["description"]

    def delete_group(self, form, group):
        if not keys_match(form["group_name"], group["group_name"]):
            return "not_confirmed"
        del self.groups[form["uid"]]
        return self.unlink(
            lambda link: link["group_uid"] == form["uid"] and link["device_uid"]
        )

    def add_member(self, form, _):
        if form["device_uid"] not in self.devices:
            return "unknown_device"
        self.insert(
            self.links,
            seq=form["seq"],
            device_uid=form["device_uid"],
            group_uid=form["group_uid"],
        )
        return None

    def remove_member(self, form, link):
        if not link["device_uid"]:
            return "not_confirmed"
        del self.links[form["uid"]]
        return None

    def sweep(self):
        def is_expired(device):
            cutoff = (
                datetime(2023, 12, 31)
                if device.get("display_name") is None
                else datetime(2023, 7, 31)
            )
            return (
                device["lease_time"] not in (None, RESERVATION_TIMESTAMP)
                and device["lease_time"] < cutoff
            )

        expired_uids = {
            uid for uid, device in self.devices.items() if is_expired(device)
        }
        self.unlink(lambda link: link["device_uid"] in expired_uids)
        for uid in expired_uids:
            if self.devices[uid].get("display_name") is None:
                del self.devices[uid]
        return self

    def rows_with_origin(self):
        for table, rows in (
            ("devices", self.devices),
            ("device_groups", self.groups),
            ("memberships", self.links),
        ):
            for row in rows.values():
                origin = {
                    "origin": "added" if "seq" in row else "stored",
                    "origin_id": row.get("seq", row["uid"]),
                }
                yield {
                    **row,
                    **origin,
                    "table_name": table,
                    "name": row.get("display_name", row.get("group_name")),
                }

    def current_times(self, as_of):
        latest_by_ip = {}
        for device in self.devices.values():
            if device["lease_time"] is not None:
                latest_by_ip[device["ip_num"]] = max(
                    device["lease_time"],
                    latest_by_ip.get(device["ip_num"], datetime.min),
                )
        return {
            time
            for time in latest_by_ip.values()
            if time == RESERVATION_TIMESTAMP or time > as_of - timedelta(days=7)
        }

    def logins(self, as_of=AS_OF):
        current_lease_times = self.current_times(as_of)
        for device in self.devices.values():
            if (
                is_named(device)
                and device["lease_time"] in current_lease_times
                and format_ip(device["ip_num"])
            ):
                yield get_device_name(device), format_ip(device["ip_num"])

    def listings(self, group_name):
        def in_firewall_list(row):
            is_active = (
                is_named(row)
                and row["lease_time"] in current_lease_times
                and keys_match(row["source"], "FW")
            )
            return (
                is_active
                or keys_match(row["source"], "form")
                or row["lease_time"] == RESERVATION_TIMESTAMP
            )

        current_lease_times = self.current_times(AS_OF)
        display_rows = {
            uid: {**row, "name": get_device_name(row), "ip": format_ip(row["ip_num"])}
            for uid, row in self.devices.items()
        }
        sorted_rows = sorted(
            display_rows.values(),
            key=lambda row: (row["ip_num"] is not None, row["ip_num"], row["uid"]),
        )
        group_uid = min(
            uid
            for uid, row in self.groups.items()
            if keys_match(row["group_name"], group_name)
        )
        member_uids = [
            link["device_uid"]
            for _, link in sorted(self.links.items())
            if link["group_uid"] == group_uid
        ]
        return {
            "firewall_list": list(filter(in_firewall_list, sorted_rows)),
            "static_devices": [
                row for row in sorted_rows if keys_match(row["source"], "form")
            ],
            "dhcp_devices": [
                row for row in sorted_rows if keys_match(row["source"], "FW")
            ],
            "list_groups": [
                {**row, "name": row["group_name"]}
                for uid, row in sorted(self.groups.items())
                if uid > 0
            ],
            "group_members": [
                display_rows[uid] for uid in member_uids if uid in display_rows
            ],
            "group_candidates": [
                row
                for row in sorted_rows
                if is_named(row) and row["uid"] not in member_uids
            ],
        }

    def rosters(self):
        group_names = defaultdict(list)
        members = defaultdict(lambda: defaultdict(list))
        for group in self.groups.values():
            group_names[normalize_key(group["group_name"])].append(group["group_name"])
        for link in self.links.values():
            name = get_device_name(self.devices.get(link["device_uid"], {}))
            group = self.groups.get(link["group_uid"])
            if group and name is not None:
                members[normalize_key(group["group_name"])][normalize_key(name)].append(
                    name
                )
        group_names.pop(None, None)
        return {
            min(names): [min(variants) for variants in members[key].values()]
            for key, names in group_names.items()
        }

    def message_entries(self, as_of=AS_OF):
        def strip_invalid_xml_chars(text):
            return re.sub("[\x00-\x08\x0b\x0c\x0e-\x1f\ufffe\uffff]", "", text)

        entries = [
            {"kind": "login", "name": strip_invalid_xml_chars(name), "ip": ip}
            for name, ip in self.logins(as_of)
        ]
        for group_name, members in self.rosters().items():
            entries.append(
                {"kind": "group", "group_name": strip_invalid_xml_chars(group_name)}
            )
            entries += [
                {
                    "kind": "member",
                    "group_name": strip_invalid_xml_chars(group_name),
                    "name": strip_invalid_xml_chars(name),
                }
                for name in members
            ]
        return entries
