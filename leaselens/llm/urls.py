"""Column expressions for parsing URLs and canonicalizing them for list lookups."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    lit,
    nullif,
    regexp_extract,
    regexp_replace,
    sort_array,
    split,
    translate,
)

from leaselens.functions.columns import ColumnOrName

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)(?:\?([^#]*))?"

# Tracking parameters, which only identify the traffic source.
_TRACKING_PARAM_PATTERN = r"(?i)^(utm_[a-z]+|gclid|fbclid|msclkid)(=|\z)"


def _extract_url_part(url: ColumnOrName, group_index: int) -> Column:
    return coalesce(regexp_extract(url, _URL_PARTS_PATTERN, group_index), lit(""))


def lower_ascii(text: ColumnOrName) -> Column:
    """Lowercase A-Z, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)


def url_host(url: ColumnOrName) -> Column:
    """Extract the ASCII-lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if absent."""
    return lower_ascii(_extract_url_part(url, 1))


def url_path(url: ColumnOrName) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if absent."""
    return _extract_url_part(url, 2)


def canonical_url(url: ColumnOrName) -> Column:
    """Normalize a URL to a canonical form such as ``example.org/a?x=1&y=2``. Null if it has no host.

    Strips the scheme, user info, ``www.``, a trailing dot in the host, a default port, tracking parameters
    and the fragment. The remaining query parameters are sorted, and an empty path becomes ``/``.
    """
    host = regexp_replace(url_host(url), r"\A(.*@)?(www\.)?|\.?(:80|:443)?\z", "")
    path = coalesce(nullif(url_path(url), lit("")), lit("/"))
    query_params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(query_params), "&"), lit(""))
    return concat(nullif(host, lit("")), concat_ws("?", path, query))
