"""Expressions for cleaning, normalizing and comparing text."""

from itertools import chain

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_replace,
    replace,
    rtrim,
    when,
)

from leaselens.functions.columns import ColumnOrName, to_column

# Placeholder for a MAC or hostname that the firewall did not report.
BLANK = "blank"
WHITE_SPACE = " \t\r\n"

# Matches any character that XML 1.0 does not allow.
_FORBIDDEN_IN_XML = r"[^\t\n\r\x{20}-\x{D7FF}\x{E000}-\x{FFFD}\x{10000}-\x{10FFFF}]"
# Fast path: most names match this pattern and need no escaping.
_PLAIN_TEXT_PATTERN = r"\A[\w .-]*\z"
# Markup characters, plus the whitespace that a parser would normalize to spaces inside an attribute.
_XML_ESCAPES = {
    "&": "&amp;",
    "<": "&lt;",
    ">": "&gt;",
    '"': "&quot;",
    "\t": "&#9;",
    "\n": "&#10;",
    "\r": "&#13;",
}


def folded(col: ColumnOrName) -> Column:
    """Normalize a MAC, name or source for matching by lowercasing it and trimming trailing spaces."""
    return lower(rtrim(col))


def strip_whitespace(col: ColumnOrName) -> Column:
    """Strip leading and trailing spaces, tabs and line breaks."""
    return btrim(col, lit(WHITE_SPACE))


def strip_or_blank(col: ColumnOrName) -> Column:
    """Strip whitespace, and replace a null or empty result with the ``blank`` placeholder."""
    return coalesce(nullif(strip_whitespace(col), lit("")), lit(BLANK))


def null_as_empty(col: ColumnOrName) -> Column:
    """Replace null with the empty string."""
    return coalesce(col, lit(""))


def fill_template(template: str, *values: Column) -> Column:
    """Substitute a value for each ``%s`` in the template. Several times faster than ``format_string``."""
    first, *rest = map(lit, template.split("%s"))
    return concat(first, *chain.from_iterable(zip(values, rest, strict=True)))


def escape_xml_attribute(col: ColumnOrName) -> Column:
    """Escape text for a double-quoted XML attribute, dropping characters that XML forbids."""
    escaped = regexp_replace(col, _FORBIDDEN_IN_XML, "")
    for character, entity in _XML_ESCAPES.items():
        escaped = replace(escaped, lit(character), lit(entity))
    return when(to_column(col).rlike(_PLAIN_TEXT_PATTERN), to_column(col)).otherwise(
        escaped
    )
