"""Allow or block pages by their URL, against lists of any length. Built-in functions only.

Rules and blocked URLs become entries of one list, and each page's URL is spelt out into the few
entries that would fit it. A blocked Bloom filter of the list discards nearly all of those where they
are made. Only its possible hits go on to an exact hash join, which removes the false positives.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    left,
    lit,
    size,
    split,
    struct,
    transform,
    when,
)

from leaselens.distributed.joins import lookup_join
from leaselens.distributed.scratch import scratch_table
from leaselens.llm.bloom import build_filter
from leaselens.llm.urls import canonical_url, lower_ascii, url_host, url_path

ALLOW, BLOCK = "allow", "block"


def classify_urls(
    pages: DataFrame,
    rules: DataFrame,
    blocklist: DataFrame | None = None,
    bits_per_entry: int = 12,
) -> DataFrame:
    """For each row: ``page_id``, the ``host`` and ``path`` of its ``url``, ``rule``, ``verdict`` and ``listed``.

    A rule (``host``, ``path``, ``verdict``) fits its host and all subdomains if the page's path starts with
    its own. The longest rule that fits decides; of equally long ones a block wins, then the last by
    name. Without a rule, a page is blocked if it is ``listed``: its canonical URL is that of a ``url`` in
    the ``blocklist``. All other pages are allowed, also those whose URL is null or has no host.

    A rule without a path covers the whole host, and one without a host fits nothing. A verdict other
    than ``allow`` blocks. Repeated entries count once; a repeated page is answered each time. URLs of
    any length are compared whole, no pages give no rows, and other columns are ignored, whatever their names.
    """
    entries = scratch_table(_build_filter_entries(rules, blocklist))
    candidates = _candidates(pages.select("url"), entries)
    bloom_filter = build_filter(entries.select("is_rule", "entry"), bits_per_entry)
    possible = bloom_filter.possible_hits(candidates, "is_rule", "entry")
    hits = lookup_join(possible, entries.hint("shuffle_hash"), ["is_rule", "entry"])

    strength = struct(F.length("entry"), "verdict", "entry")
    findings = hits.groupBy("url").agg(
        F.max(when(col("is_rule"), strength)).alias("winner"),
        bool_or(~col("is_rule")).alias("listed"),
    )
    listed = coalesce("listed", lit(False))
    # The findings grow with the pages, so they are never broadcast.
    return lookup_join(
        pages.select("page_id", "url"), findings.hint("merge"), "url", "left"
    ).select(
        "page_id",
        url_host("url").alias("host"),
        url_path("url").alias("path"),
        col("winner.entry").alias("rule"),
        coalesce("winner.verdict", when(listed, BLOCK).otherwise(ALLOW)).alias(
            "verdict"
        ),
        listed.alias("listed"),
    )


def _build_filter_entries(rules: DataFrame, blocklist: DataFrame | None) -> DataFrame:
    """Each distinct ``entry`` with its ``verdict``; a rule also has its host's ``labels`` and its ``path_length``."""
    host = lower_ascii("host")
    path = coalesce("path", lit(""))
    # No URL has such a host or path, and joined together they could pass for another rule.
    can_fit = host.rlike(r"\A[^/]+\z") & path.rlike(r"\A(/|\z)")
    entries = rules.filter(can_fit).select(
        lit(True).alias("is_rule"),
        concat(host, path).alias("entry"),
        col("verdict").eqNullSafe(ALLOW).alias("allows"),
        size(split(host, r"\.")).alias("labels"),
        F.length(path).alias("path_length"),
    )
    if blocklist is not None:
        urls = blocklist.select(canonical_url("url").alias("entry")).dropna()
        blocked = urls.withColumns({"is_rule": lit(False), "allows": lit(False)})
        entries = entries.unionByName(blocked, allowMissingColumns=True)
    verdict = when(bool_and("allows"), ALLOW).otherwise(BLOCK).alias("verdict")
    return entries.groupBy("is_rule", "entry", "labels", "path_length").agg(verdict)


def _candidates(urls: DataFrame, entries: DataFrame) -> DataFrame:
    """The entries that would fit each URL: its canonical form, and each end of its host with each start of its path.

    Only sizes that some rule has are tried. There are no more of them than the longest rule has characters.
    """
    label_counts, path_lengths = (
        lit(sorted(sizes)).cast("array<int>")
        for sizes in entries.agg(
            collect_set("labels"), collect_set("path_length")
        ).first()
    )
    parts = urls.select(
        "url", url_host("url").alias("host"), url_path("url").alias("path")
    )
    domains = transform(
        label_counts,
        lambda n: call_function("substring_index", col("host"), lit("."), -n),
    )
    prefixes = transform(path_lengths, lambda length: left("path", length))
    spelt = parts.withColumn("domain", explode(array_distinct(domains)))
    spelt = spelt.withColumn("prefix", explode(array_distinct(prefixes)))
    as_rules = spelt.select(
        "url", lit(True).alias("is_rule"), concat("domain", "prefix").alias("entry")
    )
    return as_rules.union(urls.select("url", lit(False), canonical_url("url")))
