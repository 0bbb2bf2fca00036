"""Expressions for IPv4 addresses, which are stored as unsigned 32-bit integers so they sort and group numerically.

All functions take a column name.
"""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, when

MAX_ADDRESS = 2**32 - 1
SUBNET_PREFIX_LENGTH = 24

# Four octets of one to three digits, each at most 255.
IPV4_PATTERN = (
    r"\A" + r"\.".join(["(?:[01]?[0-9]?[0-9]|2[0-4][0-9]|25[0-5])"] * 4) + r"\z"
)

_OCTET_SHIFTS = (24, 16, 8, 0)


def parse_address(col_name: str) -> Column:
    """Parse a dotted-decimal address to an integer, or null if invalid. Octets with leading zeros are read as decimal."""
    octets = [
        f"shiftleft(bigint(substring_index(substring_index({col_name}, '.', {position}), '.', -1)), {shift})"
        for position, shift in enumerate(_OCTET_SHIFTS, start=1)
    ]
    return expr(
        f"CASE WHEN {col_name} RLIKE r'{IPV4_PATTERN}' THEN {' + '.join(octets)} END"
    )


def is_valid_address(col_name: str = "ip_num") -> Column:
    """Check whether the integer is in the IPv4 range. Never null."""
    return expr(
        f"{col_name} IS NOT NULL AND {col_name} >= 0 AND {col_name} <= {MAX_ADDRESS}"
    )


def format_address(col_name: str = "ip_num") -> Column:
    """Format an integer address in dotted-decimal notation, or return null if it is invalid."""
    octets = [
        f"string(shiftright({col_name}, {shift}) & 255)" for shift in _OCTET_SHIFTS
    ]
    return when(
        is_valid_address(col_name), expr(f"concat_ws('.', {', '.join(octets)})")
    )


def network_address(
    col_name: str = "ip_num", prefix_length: int = SUBNET_PREFIX_LENGTH
) -> Column:
    """Return the network address for the given prefix length, as an integer."""
    return col(col_name).bitwiseAND(-(1 << (32 - prefix_length)))
