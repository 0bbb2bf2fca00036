"""Export user logins and group memberships as firewall update messages."""

import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from leaselens.operators.groups import build_group_rosters
from leaselens.operators.identity import get_exported_devices
from leaselens.operators.messages import DEFAULT_MAX_LOGINS, build_update_messages
from leaselens.sources.outbox import (
    append_timed_export,
    get_latest_tick,
    write_outbox,
    write_xml_messages,
)
from leaselens.sources.registry import load_groups
from leaselens.sources.store import Store


@dataclass(frozen=True)
class ExportSettings:
    """Options for selecting logins and batching them into messages.

    ``per_ip`` allows only one login per IP address. ``max_logins`` limits the logins per message; None
    produces one message per /24 subnet.
    """

    per_ip: bool = False
    max_logins: int | None = DEFAULT_MAX_LOGINS


DEFAULT_EXPORT = ExportSettings()

# Half of the firewall's 45-minute mapping timeout.
EXPORT_INTERVAL = timedelta(seconds=1350)


def build_current_messages(
    registry: Store, as_of: datetime, settings: ExportSettings = DEFAULT_EXPORT
) -> DataFrame:
    """Build the update messages for the registry's full mapping."""
    devices, groups, memberships = load_groups(registry)
    logins = get_exported_devices(devices, as_of, settings.per_ip)
    rosters = build_group_rosters(devices, groups, memberships)
    return build_update_messages(logins, rosters, settings.max_logins)


def export_update_messages(
    registry: Store,
    folder: Store,
    as_of: datetime,
    settings: ExportSettings = DEFAULT_EXPORT,
) -> None:
    """Write the full mapping as XML text files, overwriting the previous export."""
    write_xml_messages(folder, build_current_messages(registry, as_of, settings))


def fill_outbox(
    registry: Store,
    outbox: Store,
    as_of: datetime,
    settings: ExportSettings = DEFAULT_EXPORT,
) -> None:
    """Overwrite the outbox with the full mapping, ready to be sent."""
    write_outbox(outbox, build_current_messages(registry, as_of, settings))


def export_on_timer(
    registry: Store,
    outbox: Store,
    ticks: Iterable[datetime],
    settings: ExportSettings = DEFAULT_EXPORT,
    keep: int | None = None,
) -> None:
    """Append the registry's current full mapping to the timed outbox at every tick, even if it is unchanged.

    This keeps firewall logins from timing out while the feed is idle, and still propagates edits and expirations.
    Each tick is committed with its export and is skipped unless it is later than the last one, so a restart
    creates no duplicates. Use a clock without daylight saving time, or exports pause during the repeated hour.
    ``keep`` limits how many previous ticks the outbox retains in addition to the latest.
    """
    for tick in ticks:
        with outbox.step():
            last_tick = get_latest_tick(outbox)
            if last_tick is None or tick > last_tick:
                append_timed_export(
                    outbox, tick, build_current_messages(registry, tick, settings), keep
                )


def clock_ticks(
    interval: timedelta = EXPORT_INTERVAL,
    now: Callable[[], datetime] = datetime.now,
    sleep: Callable[[float], None] = time.sleep,
) -> Iterator[datetime]:
    """Yield the start of the current interval, then of each new one. Ticks missed by a slow consumer are skipped."""
    last_tick = None
    while True:
        current_time = now()
        tick = current_time - (current_time - datetime.min) % interval
        if tick == last_tick:
            sleep((tick + interval - current_time).total_seconds())
        else:
            yield (last_tick := tick)
