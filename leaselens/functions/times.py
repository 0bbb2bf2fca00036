"""Expressions for lease timestamps. These are timezone-naive, and nothing here depends on the session time zone."""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    equal_null,
    expr,
    lit,
    make_dt_interval,
    regexp_substr,
    translate,
    weekday,
)

from leaselens.functions.columns import ColumnOrName, to_column

# Sentinel lease time for a reservation, which the firewall reports without a timestamp.
RESERVATION_TIMESTAMP = datetime(1970, 1, 1, 0, 0, 1)
SECONDS_PER_DAY = 86_400
SATURDAY = 5

# English day and month abbreviations, as used in lease times like "Fri Jan  5 10:00:00 2024".
_WEEKDAYS = "mon|tue|wed|thu|fri|sat|sun"
_MONTHS = "jan|feb|mar|apr|may|jun|jul|aug|sep|oct|nov|dec"
_TIME_OF_DAY_PATTERN = "[0-9]{2}:[0-9]{2}:[0-5][0-9]"
_LEASE_TIME_PATTERN = rf"(?i)\A(?:{_WEEKDAYS}) +(?:{_MONTHS}) +[0-9]{{1,2}} +{_TIME_OF_DAY_PATTERN} +(?!0000)[0-9]{{4}}\z"
_RELEASE_DATE_PATTERN = r"\A(?!0000)[0-9]{4}/[0-9]{2}/[0-9]{2}"


def timestamp_ntz_literal(value: datetime) -> Column:
    """Return a ``TIMESTAMP_NTZ`` literal with the wall-clock time of ``value``."""
    return expr(f"TIMESTAMP_NTZ '{value.replace(tzinfo=None).isoformat()}'")


def parse_lease_time(col_name: str) -> Column:
    """The time in the column ``text``, like ``Fri Jan  5 10:00:00 2024``; null unless it is a real date and time.

    Without spaces and colons, all that follows the month is a single number: ``5 10 00 00 2024``.
    Taking the fields from its digits is much cheaper than running a date formatter.
    """
    compact_text = f"CASE WHEN {col_name} RLIKE r'{_LEASE_TIME_PATTERN}' THEN replace({col_name}, ' ') END"
    month = f"find_in_set(lower(substr({compact_text}, 4, 3)), '{_MONTHS.replace('|', ',')}')"
    digits = f"bigint(replace(substr({compact_text}, 7), ':'))"
    day, hour, minute, second = (
        f"int({digits} DIV {10**exponent} % 100)" for exponent in (10, 8, 6, 4)
    )
    return expr(
        f"try_make_timestamp_ntz(int({digits} % 10000), {month}, {day}, {hour}, {minute}, {second})"
    )


def parse_release_date(col: ColumnOrName) -> Column:
    """The date with which a text like ``2024/01/23 13:00:00 UTC`` starts, or null."""
    return translate(regexp_substr(col, lit(_RELEASE_DATE_PATTERN)), "/", "-").try_cast(
        "date"
    )


def is_reserved(timestamp: ColumnOrName = "lease_time") -> Column:
    """Check whether the timestamp is the reservation sentinel. Never null."""
    return equal_null(timestamp, timestamp_ntz_literal(RESERVATION_TIMESTAMP))


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the wall-clock time from ``start`` to ``end`` in whole seconds."""
    return (to_column(end) - to_column(start)).cast("long")


def epoch_seconds(timestamp: ColumnOrName) -> Column:
    """Return the wall-clock time since 1970-01-01 in whole seconds."""
    return seconds_between(timestamp_ntz_literal(datetime(1970, 1, 1)), timestamp)


def truncate_to_day(timestamp: ColumnOrName) -> Column:
    """Return the date of a timestamp."""
    return to_column(timestamp).cast("date")


def truncate_to_hour(timestamp: ColumnOrName) -> Column:
    """Truncate a timestamp to the hour. Avoids ``date_trunc``, which would convert through the session time zone."""
    return truncate_to_day(timestamp).cast("timestamp_ntz") + make_dt_interval(
        hours=F.hour(timestamp)
    )


def is_weekend(timestamp: ColumnOrName) -> Column:
    """Check whether a timestamp or date falls on a Saturday or Sunday."""
    return weekday(truncate_to_day(timestamp)) >= SATURDAY
