"""Remove boilerplate: the lines that stand on a large share of one site's pages. Built-in functions only."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_remove,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    flatten,
    get,
    greatest,
    isnull,
    left,
    length,
    lit,
    md5,
    right,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import scratch_table
from leaselens.functions.columns import ColumnOrName, to_column
from leaselens.functions.text import null_as_empty
from leaselens.llm.columns import text_bytes, unique_column_name

_TRIM_CHARS = " \t\r"

# A line that was edited in a copy is still known by so many characters at one of its ends.
_END_CHARS = 32


def find_boilerplate(
    pages: DataFrame, host: ColumnOrName, max_ratio: float = 0.01, min_pages: int = 3
) -> DataFrame:
    """Each ``host`` and ``line_hash`` whose ``pages`` are more than ``max_ratio`` of the host's ``host_pages``.

    Lines of ``text`` are compared by a 64-bit hash, without the spaces, tabs and carriage returns
    around them, and count once per page. A line also has to stand on ``min_pages`` pages, or a
    site of one page would lose everything. A site's rows with the same text are one page, so copies
    don't turn their own lines into boilerplate; a null text counts as the empty one.
    Blank lines are never boilerplate, and pages without a host belong to no site.

    Only hashes are shuffled, and each task counts first, so neither a huge site, nor a text or a line
    that is everywhere, makes a hot key.
    """
    return _find_frequent_hashes(
        pages,
        host,
        lambda lines: transform(lines, lambda line: xxhash64(line)),
        max_ratio,
        min_pages,
    )


def drop_boilerplate(
    pages: DataFrame,
    host: ColumnOrName,
    max_ratio: float = 0.01,
    min_pages: int = 3,
    count_as: str | None = None,
    counted: DataFrame | None = None,
) -> DataFrame:
    """Every page, with the lines of ``find_boilerplate`` gone from its ``text`` and all else unchanged.

    Lines are counted on all pages, or else on those of ``counted``. A null text stays null, a text of
    nothing but boilerplate becomes empty, a repeated row is cleaned each time, and no pages give no rows.
    ``count_as`` names a column for the number of lines dropped, and replaces one of that name; all other
    columns stay, whatever their names.

    Pages of any length are never taken apart and put together again. Each is joined to its site's array
    of boilerplate, which can't be longer than the site's mean lines per page over ``max_ratio``.
    """
    banned, lines, kept = (
        unique_column_name(pages, stem) for stem in ("banned", "lines", "kept")
    )
    boilerplate = find_boilerplate(
        pages if counted is None else counted, host, max_ratio, min_pages
    )
    own_lines = F.filter(
        lines, lambda line: ~_sorted_contains(col(banned), xxhash64(_trim_line(line)))
    )
    split = _join_host_hashes(pages, host, boilerplate, banned).withColumn(
        lines, F.split("text", "\n")
    )
    cleaned = split.withColumn(kept, own_lines)
    if count_as:
        cleaned = cleaned.withColumn(
            count_as, coalesce(array_size(lines) - array_size(kept), lit(0))
        )
    return cleaned.withColumn("text", array_join(kept, "\n")).drop(banned, lines, kept)


def filter_original_pages(
    pages: DataFrame,
    host: ColumnOrName,
    max_ratio: float = 0.01,
    min_pages: int = 3,
    similarity: float = 0.8,
) -> DataFrame:
    """The pages, unchanged, that are no near copies of what is common on their site.

    By counts alone, the body of many near copies is boilerplate, and cutting it leaves stubs that no longer
    look alike. Where near duplicates are removed afterwards, count lines only on these pages.

    A line is common if its start or its end is, by the rule of ``find_boilerplate``. Two pages that each owe
    a share s of their characters to the same lines have a ``similarity`` of s / (2 - s).
    """

    def ends(line: Column) -> Column:
        return array(*(xxhash64(side(line, lit(_END_CHARS))) for side in (left, right)))

    def chars(some_lines: ColumnOrName) -> Column:
        return aggregate(some_lines, lit(0), lambda total, line: total + length(line))

    common, lines = (unique_column_name(pages, stem) for stem in ("common", "lines"))
    common_ends = _find_frequent_hashes(
        pages, host, lambda own: flatten(transform(own, ends)), max_ratio, min_pages
    )
    split = _join_host_hashes(pages, host, common_ends, common).withColumn(
        lines, _split_trimmed_lines("text")
    )
    shared = F.filter(
        lines,
        lambda line: exists(ends(line), lambda end: _sorted_contains(col(common), end)),
    )
    is_copy = chars(shared) >= greatest(chars(lines), lit(1)) * (
        2 * similarity / (1 + similarity)
    )
    return split.filter(~is_copy).drop(common, lines)


def _find_frequent_hashes(
    pages: DataFrame,
    host: ColumnOrName,
    hashes_of: Callable[[Column], Column],
    max_ratio: float,
    min_pages: int,
) -> DataFrame:
    """``find_boilerplate`` for any hashes of a page's lines."""
    if not 0 < max_ratio <= 1:
        raise ValueError("max_ratio must lie above 0 and at most at 1")
    hashes = array_distinct(hashes_of(_split_trimmed_lines("text"))).alias("hashes")
    different = (
        pages.select(to_column(host).alias("host"), md5(text_bytes("text")), hashes)
        .dropna()
        .distinct()
    )
    # Every page also has a null hash, whose count is that of the site's pages.
    line_hash = explode(array_append("hashes", lit(None).cast("bigint"))).alias(
        "line_hash"
    )
    by_hash = (
        different.select("host", line_hash)
        .groupBy("host", "line_hash")
        .agg(count("*").alias("pages"))
    )
    counts = scratch_table(by_hash.filter(col("pages") >= min_pages))
    totals = counts.filter(isnull("line_hash")).selectExpr(
        "host", "pages AS host_pages"
    )
    return lookup_join(counts.dropna(), totals, "host").filter(
        col("pages") / col("host_pages") > max_ratio
    )


def _join_host_hashes(
    pages: DataFrame, host: ColumnOrName, common: DataFrame, name: str
) -> DataFrame:
    site = unique_column_name(pages, "site")
    by_site = common.groupBy(col("host").alias(site)).agg(
        _build_search_index(collect_list("line_hash")).alias(name)
    )
    return lookup_join(
        pages.withColumn(site, to_column(host)), scratch_table(by_site), site, "left"
    ).drop(site)


def _trim_line(line: Column) -> Column:
    return btrim(line, lit(_TRIM_CHARS))


def _split_trimmed_lines(text: ColumnOrName) -> Column:
    return array_remove(transform(F.split(null_as_empty(text), "\n"), _trim_line), "")


def _build_search_index(values: Column) -> Column:
    """The ``values`` in order, with the falling powers of two by which a binary search ``steps`` through them."""
    exponents = sequence(length(F.bin(size(values))) - 1, lit(0), lit(-1))
    steps = transform(exponents, lambda exponent: F.pow(2, exponent).cast("int"))
    return struct(sort_array(values).alias("values"), steps.alias("steps"))


def _sorted_contains(searchable: Column, value: Column) -> Column:
    """A binary search, since ``array_contains`` would be quadratic on long pages. False if there is no array."""
    values = searchable["values"]

    def advance(index: Column, step: Column) -> Column:
        return when(get(values, index + step) <= value, index + step).otherwise(index)

    return get(values, aggregate(searchable["steps"], lit(0), advance)).eqNullSafe(
        value
    )
