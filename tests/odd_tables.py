"""Generate small random tables in which nearly every row is an edge case.

All data is synthetic, including the malformed strings. Values are drawn from small pools
so that keys, names, addresses and timestamps collide frequently.
"""

from datetime import datetime, timedelta
from random import Random
from xml.sax.saxutils import escape

from leaselens.functions.times import RESERVATION_TIMESTAMP
from leaselens.operators.forms import ACTIONS
from tests.helpers import AS_OF, SYSTEM_TAGS, ip_to_int

MACS = [
    f"02:00:{vendor:02x}:00:00:{unit:02x}"
    for vendor in (10, 11, 12, 13)
    for unit in range(10, 22)
]
EDGE_CASE_MACS = [
    None,
    "",
    " ",
    "blank",
    "BLANK",
    MACS[0].upper(),
    f" {MACS[1]}\t",
    MACS[2].replace(":", "-"),
    "stnas",
]
IPS = [
    "10.0.0.1",
    "10.0.0.2",
    "10.0.0.10",
    "10.0.0.254",
    "10.0.1.0",
    "10.0.1.7",
    "10.9.0.255",
    "192.168.1.8",
]
EDGE_CASE_IPS = ["0.0.0.0", "255.255.255.255", "010.000.000.002", " 10.0.0.2\t"]
INVALID_IPS = [
    None,
    "",
    "10.0.0.256",
    "10.0.0",
    "1.2.3.4.5",
    "a.b.c.d",
    "10.0.0.0001",
    "１.2.3.4",
    "10.0.0.1\u2028",
]
NAMES = [
    "nas",
    "NAS ",
    "Nas",
    " nas",
    "phone",
    "Phone",
    "café",
    "CAFÉ",
    "cafe",
    "a<b>&\"'",
    "📶",
    "\uff21",
    "tv",
]
EDGE_CASE_NAMES = [
    None,
    None,
    "",
    " ",
    "blank",
    "Blank ",
    "two\nlines\t\r",
    "📶" * 50,
    "x" * 51,
    "~*+% ",
    MACS[3],
]
CONTROL_CHAR_NAMES = ["bell\x07", "bell"]
GROUP_NAMES = [
    "staff",
    "Staff ",
    "guests",
    "quarantine",
    "iot",
    "r&d <lab>",
    "lab\x01",
    "",
    " ",
    None,
    "g" * 51,
]
INTERFACES = [
    "ethernet1/2",
    "ethernet1/2",
    "ethernet1/2 ",
    "Ethernet1/2",
    "ethernet1/20",
    "",
    None,
]

SECOND = timedelta(seconds=1)
# Age cutoffs, a midnight, and local times that are nonexistent or ambiguous in New York due to DST.
BOUNDARY_TIMES = [
    AS_OF,
    datetime(2024, 1, 24),
    datetime(2024, 1, 24),
    datetime(2024, 1, 17),
    datetime(2024, 1, 27, 20),
    datetime(2024, 1, 1),
    datetime(2023, 12, 31),
    datetime(2023, 7, 31),
    datetime(2024, 3, 10, 2, 30),
    datetime(2023, 11, 5, 1, 58),
]
OFFSET_SECONDS = [0, 0, 1, -1, 150, -150, 300, -301, 86_400, -86_399]
EDGE_CASE_LEASE_TIMES = [
    None,
    None,
    None,
    "",
    "never\n",
    "Fri Feb 30 10:00:00 2024",
    "Thu Feb 29 10:00:00 2024",
    "Fri Jan  5 24:00:00 2024",
    "Fri Jan  5 10:00:60 2024",
    "Fri Jan  0 10:00:00 2024",
    "Fri Jan  5 1:00:00 2024",
    "Fri Jan\t5 10:00:00 2024",
    "Xyz Jan  5 10:00:00 2024",
    "Fri Jan  5 10:00:00 0000",
    " mon   JAN 05  10:00:00   2024\r\n",
    "Thu Jan  1 00:00:01 1970",
    "Wed Dec 31 23:59:59 1969",
]
INVALID_XML = [
    None,
    "",
    " \n",
    "no answer",
    "<a/><b/>",
    "<a>&nbsp;</a>",
    '<response status="error"><msg/></response>',
]
KEYS = [None, 0, -3, 999, *range(1, 31)]


def build(seed):
    """Return all generated tables as lists of row dicts, keyed by table name."""
    return _TableGenerator(seed).build()


class _TableGenerator(Random):
    def mostly(self, common_values, rare_values, common_probability=0.8):
        return self.choice(
            common_values if self.random() < common_probability else rare_values
        )

    def time(self):
        return self.choice(BOUNDARY_TIMES) + self.choice(OFFSET_SECONDS) * SECOND

    def name(self):
        return self.mostly(NAMES, EDGE_CASE_NAMES, 0.7)

    def ip(self):
        return self.mostly(IPS, EDGE_CASE_IPS + INVALID_IPS)

    def entry(self):
        return {
            "ip": self.ip(),
            "mac": self.mostly(MACS + MACS[:1] * 20, EDGE_CASE_MACS),
            "hostname": self.mostly([self.name()], [f"host-{self.randrange(40)}"]),
            "leasetime": self.mostly(
                [self.time().ctime() + "\n"], EDGE_CASE_LEASE_TIMES
            ),
        }

    def device(self, uid, mac):
        return {
            "uid": uid,
            "mac": self.choice([mac, mac, mac.upper(), mac + " "]),
            "vendor": self.choice([None, None, None, "Unknown", "", "Acme", "ACME "]),
            "ip_num": self.mostly(
                [ip_to_int(ip) for ip in IPS], [None, -1, 2**32, 0, 2**32 - 1]
            ),
            "hostname": self.name(),
            "display_name": self.choice(
                [None, None, self.name(), self.name(), self.choice(CONTROL_CHAR_NAMES)]
            ),
            "lease_time": self.mostly(
                [self.time()],
                [
                    None,
                    RESERVATION_TIMESTAMP,
                    RESERVATION_TIMESTAMP,
                    AS_OF - SECOND / 1000,
                ],
                0.7,
            ),
            "source": self.mostly(
                ["FW", "FW", "form"], [None, "fw ", "FORM", " FW", "import"]
            ),
        }

    def memberships(self):
        pairs = [(self.choice(KEYS), self.choice(KEYS[:12])) for _ in range(90)]
        for group_uid in range(13, 25):
            start = 1 + (group_uid - 13) // 2
            pairs += [
                (device_uid, group_uid)
                for device_uid in range(start, start + self.choice([9, 10, 10]))
            ]
        keyed_pairs = zip(self.sample(range(-2, 230), len(pairs)), pairs, strict=True)
        return [
            {"uid": uid, "device_uid": device_uid, "group_uid": group_uid}
            for uid, (device_uid, group_uid) in keyed_pairs
        ]

    def status(self):
        dates = [
            "2024/01/23 13:00:00 UTC",
            "2024/02/02",
            "2023/02/30 01:00:00 UTC",
            "2024/1/3",
            "unknown",
            None,
            "",
        ]
        fields = {
            name: self.mostly(["1.0"], ["2.0", "", None], 0.93) for name in SYSTEM_TAGS
        }
        fields.update(
            {name: self.choice(dates) for name in fields if name.endswith("_date")}
        )
        fields["serial"] = self.mostly(
            ["007", "007", "7", "0a", "0A"], [None, "", " 007 ", "42"]
        )
        fields["hostname"] = self.mostly(["gate", "r&d"], [None, "", "Gate"], 0.9)
        return fields

    def element(self, tag, children):
        child_elements = [
            f"<{name}>{escape(text)}</{name}>"
            for name, text in children.items()
            if text is not None
        ]
        self.shuffle(child_elements)
        extras = [
            "<mode>x</mode>",
            "<hostname>second</hostname>",
            "<x><ip>9.9.9.9</ip></x>",
            "<!-- <entry/> -->",
        ]
        return f'<{tag} name="ignored">{"".join(child_elements)}{self.mostly([""], extras)}</{tag}>'

    def response(self, elements):
        nested = [
            self.mostly(
                [text], [f"<interface>{text}</interface>", f"<a><b>{text}</b></a>"]
            )
            for text in elements
        ]
        declaration = self.mostly([""], ['<?xml version="1.0" encoding="UTF-8"?>\n'])
        text = f"{declaration}<response><result>{''.join(nested)}</result></response>"
        return self.mostly([text], [text[:-5], text + "x", *INVALID_XML])

    def documents(self, count, row_factory):
        rows = [
            {"doc_id": doc_id, **row_factory()}
            for doc_id in self.sample(range(-5, 5 * count), count)
        ]
        return rows + self.choices(rows, k=count // 4)

    def lease_document(self):
        entries = [
            self.element("entry", self.entry()) for _ in range(self.randrange(7))
        ]
        return {
            "interface": self.choice(INTERFACES),
            "polled_at": self.time(),
            "xml": self.response(entries),
        }

    def system_document(self):
        snapshots = [self.status() for _ in range(self.choice([0, 1, 1, 1, 2]))]
        tagged_snapshots = [
            {tag: snapshot[name] for name, tag in SYSTEM_TAGS.items()}
            for snapshot in snapshots
        ]
        seconds = 1350 * self.randrange(40) + self.choice([0, 0, 0.5, 1])
        return {
            "polled_at": datetime(2024, 3, 9, 20) + seconds * SECOND,
            "xml": self.response(
                [self.element("system", snapshot) for snapshot in tagged_snapshots]
            ),
        }

    def forms(self, name, count, row_factory):
        """Generate form rows. Each table samples seq independently, so values can tie across tables."""
        return [
            {
                "seq": seq,
                "submitted_at": self.time() + self.choice([0, 0.5]) * SECOND,
                "action": self.mostly(
                    ACTIONS[name],
                    ["ADD_GROUP", "add_member ", "add_group", "delete_dhcp"],
                    0.95,
                ),
                **row_factory(),
            }
            for seq in self.sample(range(-10, 200), count)
        ]

    def device_form(self, devices):
        device = self.choice(devices[:20])
        stored_ip = next((ip for ip in IPS if ip_to_int(ip) == device["ip_num"]), None)
        return {
            "uid": self.mostly([device["uid"]], [*KEYS, 1000, 1001]),
            "display_name": self.mostly(
                [device["display_name"], "nas", "NAS "], NAMES + EDGE_CASE_NAMES, 0.6
            ),
            "hostname": self.choice(
                [device["hostname"], self.name(), self.name(), None]
            ),
            "ip": self.choice([stored_ip, "10.0.0.2", "010.0.0.2", self.ip()]),
        }

    def group_form(self, groups):
        group = self.choice(groups[:14])
        return {
            "uid": self.mostly([group["uid"]], [*KEYS, 1000, 1001]),
            "group_name": self.mostly([group["group_name"]], GROUP_NAMES, 0.5),
            "description": self.name(),
        }

    def member_form(self):
        return {
            "uid": self.mostly(range(-2, 240), KEYS),
            "group_uid": self.choice(KEYS[:16]),
            "device_uid": self.mostly(KEYS[:24], [1000, 1001], 0.95),
        }

    def build(self):
        macs = ["stnas", "stphone", *self.sample([*MACS, "blank"], 26)]
        devices = [
            self.device(uid, mac)
            for uid, mac in zip([*range(27), -3], macs, strict=True)
        ]
        # Two exported names share an IP: the older lease has the same timestamp as the latest lease on another IP.
        ip_conflicts = [
            ("nas", "10.5.0.1", AS_OF),
            ("TV ", "10.5.0.1", AS_OF - SECOND),
            ("tv", "10.5.0.2", AS_OF - SECOND),
        ]
        # One login reaches the seven-day cutoff exactly one day after AS_OF, and the other a second later.
        expiring_logins = [
            ("nas", "10.5.0.3", datetime(2024, 1, 25)),
            ("tv", "10.5.0.4", datetime(2024, 1, 25) + SECOND),
        ]
        for device, (name, ip, time) in zip(
            devices[-5:], ip_conflicts + expiring_logins, strict=True
        ):
            device.update(display_name=name, ip_num=ip_to_int(ip), lease_time=time)
        groups = [
            {
                "uid": uid,
                "group_name": self.choice(GROUP_NAMES),
                "description": self.name(),
            }
            for uid in range(26)
        ]
        prefixes = [
            "02:00:0a",
            "02:00:0A ",
            "02:00:0b",
            "02:00:0c",
            " 02:00:0d",
            "02-00-0a",
            "blank",
            None,
            "",
        ]
        vendors = ["Zeta，Ltd", "，Acme", "Beta ", "beta", "", None, None]
        return {
            "devices": devices,
            "device_groups": groups,
            "memberships": self.memberships(),
            "firewall_status": [
                {**self.status(), "uid": uid, "hostname": "old", "serial": serial}
                for uid, serial in enumerate(["007", "007", "55", "55", None, ""])
            ],
            "mac_vendors": [
                {"prefix": self.choice(prefixes), "vendor": self.choice(vendors)}
                for _ in range(12)
            ],
            "raw_leases": [
                {
                    "seq": seq * 2**53,
                    "interface": self.choice(INTERFACES),
                    "polled_at": self.time(),
                    **self.entry(),
                }
                for seq in self.sample(range(-1024, 1024), 500)
            ],
            "lease_docs": self.documents(50, self.lease_document),
            "system_docs": self.documents(120, self.system_document),
            "device_changes": self.forms(
                "device_changes", 150, lambda: self.device_form(devices)
            ),
            "group_changes": self.forms(
                "group_changes", 50, lambda: self.group_form(groups)
            ),
            "member_changes": self.forms("member_changes", 170, self.member_form),
            "traffic": [
                {
                    "record_id": record_id,
                    "seen_at": self.time(),
                    "src_ip": self.ip(),
                    "bytes": self.choice([None, 7, 2**40]),
                }
                for record_id in range(400)
            ],
            **self.installation(devices),
        }

    def installation(self, devices):
        legacy_columns = (
            "UID",
            "MacAddr",
            "Vendor",
            "IPaddr",
            "Hostname",
            "DisplayName",
            "LeaseTime",
            "Source",
        )
        status = {name.replace("_", ""): name for name in SYSTEM_TAGS}
        return {
            "old_dhcp": [
                dict(zip(legacy_columns, device.values(), strict=True))
                for device in devices[3:]
            ],
            "old_groups": [
                {"UID": uid, "GName": self.choice(GROUP_NAMES), "Desc": self.name()}
                for uid in range(9)
            ],
            "old_group_user_map": [
                {
                    "UID": uid,
                    "DHCP_UID": self.choice(KEYS),
                    "Group_UID": self.choice(KEYS),
                }
                for uid in range(30)
            ],
            "old_fwdata": [
                {"UID": 1, "hostname": "temp"},
                {"UID": 2, "hostname": "Temp"},
                {"UID": 3, **status},
            ],
        }
