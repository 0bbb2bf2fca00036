"""Exact Jaccard similarity between sets, given as distinct ``(set_id, item)`` rows.

Sets are never collected into arrays. Identical sets are first deduplicated to one canonical set.
Candidate pairs then come from prefix and positional filtering (Xiao et al., "Efficient Similarity Joins
for Near Duplicate Detection", 2008): with items sorted rarest first, two similar sets must share an item
in their prefixes. Very frequent items sort last in each set and generate no candidates. A bitmap
per set prunes most of the remaining pairs (Sandes et al., "Bitmap Filter", 2017), and the
rest are verified against the full sets.

The input is read several times, so pass a stored or checkpointed table. Within this module a canonical
set (the ``original`` column) is a struct of its ``size``, its ``set_id`` and its number of ``copies``.
"""

from fractions import Fraction
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from leaselens.distributed.components import connected_components
from leaselens.distributed.joins import lookup_join
from leaselens.distributed.ordering import rank_within_key
from leaselens.distributed.scratch import materialize, scratch_table

# Sets that share an item or a canonical set are salted into buckets (tiles) of about this size, each its own join key.
_SETS_PER_TILE = 128

# An item is hot if at least this many unlinked sets share it. Those sets get new pivots in another round,
# as long as each round leaves at most this fraction of the prefix rows.
_HOT_ITEM_MIN_SETS = 32
_NEXT_ROUND_THRESHOLD = 0.9


def similar_pairs(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all pairs of sets at or above the threshold, as ``a`` < ``b``, ``size_a``, ``size_b`` and ``shared``."""
    canonical_map_df, members_df = _deduplicate_sets(members_df)
    prefixes_df = _prefix_items(members_df, threshold)
    cross_pairs_df = _verify_candidates(
        _candidates(prefixes_df.filter("leading"), prefixes_df, threshold),
        members_df,
        threshold,
    )
    duplicate_groups_df = canonical_map_df.filter(
        "set_id = original.set_id AND original.copies > 1"
    )
    self_pairs_df = duplicate_groups_df.selectExpr(
        "original AS small", "original AS large", "original.size AS shared"
    )
    return _expand_duplicate_pairs(
        cross_pairs_df.unionByName(self_pairs_df), canonical_map_df
    )


def similarity_components(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Label each ``set_id`` with its connected ``component`` in the similarity graph, identified by its smallest set ID.

    A large cluster of near duplicates has a quadratic number of similar pairs, so this avoids enumerating them.
    Each set is first linked to a few pivots, with extra rounds for clusters that got none. The exhaustive
    search then only looks for edges between the resulting components.
    """

    def verify_edges(candidates_df: DataFrame) -> DataFrame:
        return _verify_candidates(candidates_df, members_df, threshold).selectExpr(
            "small.set_id AS a", "large.set_id AS b"
        )

    canonical_map_df, members_df = _deduplicate_sets(members_df)
    prefixes_df = _prefix_items(members_df, threshold)
    edges_by_round = []
    unlinked_df = prefixes_df
    unlinked_count = prefixes_df.count()
    while True:
        edges_by_round.append(
            scratch_table(verify_edges(_pivot_candidates(unlinked_df, threshold)))
        )
        unlinked_df = scratch_table(
            _unlinked_hot_prefixes(unlinked_df, edges_by_round[-1])
        )
        previous_count = unlinked_count
        if (
            not 0
            < (unlinked_count := unlinked_df.count())
            <= previous_count * _NEXT_ROUND_THRESHOLD
        ):
            break
    pivot_edges_df = reduce(DataFrame.union, edges_by_round)
    cross_edges_df = verify_edges(
        _cross_component_candidates(
            prefixes_df, members_df, connected_components(pivot_edges_df), threshold
        )
    )
    components_df = connected_components(pivot_edges_df.unionByName(cross_edges_df))
    labelled_df = lookup_join(
        canonical_map_df.withColumn("node", col("original.set_id")),
        components_df,
        "node",
        "left",
    )
    return labelled_df.select(
        "set_id", coalesce("component", "node").alias("component")
    )


def _ratio_at_least(
    numerator: Column, min_ratio: Fraction, denominator: Column
) -> Column:
    return numerator * min_ratio.denominator >= denominator * min_ratio.numerator


def _meets_threshold(
    overlap: Column, combined_size: Column, threshold: Fraction
) -> Column:
    """Check whether two sets with the given overlap and combined size reach the Jaccard threshold."""
    return _ratio_at_least(overlap, threshold / (1 + threshold), combined_size)


def _tile_count(count_col: str) -> Column:
    return ceil(col(count_col) / _SETS_PER_TILE).alias("tiles")


def _salted_join(left_df: DataFrame, right_df: DataFrame, *key: str) -> DataFrame:
    """Join many-to-many, hashing each right row to one of the key's ``tiles`` and replicating left rows to all of them."""
    replicated_df = left_df.withColumn(
        "tile", explode(sequence(lit(0), col("tiles") - 1))
    )
    salted_df = right_df.withColumn("tile", pmod(xxhash64(*right_df.columns), "tiles"))
    # Force a sort-merge join: a broadcast would concentrate the fan-out in the few tasks that hold the other side.
    return replicated_df.drop("tiles").join(
        salted_df.drop("tiles").hint("merge"), [*key, "tile"]
    )


def _deduplicate_sets(members_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return a ``set_id`` to ``original`` mapping, and the canonical sets' members with ``copies`` and ``bitmap``.

    The canonical set has the smallest ID among the sets with the same size and 128-bit item fingerprint.
    """
    hash_sums = [
        F.sum(xxhash64(lit(seed), "item").cast("decimal(38, 0)")) for seed in (1, 2)
    ]
    # Each item flips one of 128 bits, so the bitmaps' Hamming distance is a lower bound on the number of differing items.
    bitmap = [
        expr(f"bit_xor(shiftleft(bigint((hash(item) & 64) = {word}), hash(item) & 63))")
        for word in (0, 64)
    ]
    sets_df = members_df.groupBy("set_id").agg(
        count("*").alias("size"),
        struct(*hash_sums).alias("fingerprint"),
        array(*bitmap).alias("bitmap"),
    )
    canonical_set = struct(
        "size", F.min("set_id").alias("set_id"), count("*").alias("copies")
    )
    groups_df = sets_df.groupBy("size", "fingerprint").agg(
        canonical_set.alias("original")
    )
    canonical_map_df = materialize(
        lookup_join(sets_df, groups_df, ["size", "fingerprint"]).select(
            "set_id", "original", "bitmap"
        )
    )
    canonical_sets_df = canonical_map_df.filter("set_id = original.set_id").select(
        "set_id", "original.copies", "bitmap"
    )
    return canonical_map_df.drop("bitmap"), materialize(
        lookup_join(members_df, canonical_sets_df, "set_id")
    )


def _expand_duplicate_pairs(
    pairs_df: DataFrame, canonical_map_df: DataFrame
) -> DataFrame:
    """Expand canonical pairs to all their duplicates. The larger duplicate group is expanded last, after all shuffles."""
    oriented_df = pairs_df.selectExpr(
        "IF(small.copies <= large.copies, small, large) AS few",
        "IF(small.copies <= large.copies, large, small) AS many",
        "shared",
    )
    left_df = oriented_df.join(canonical_map_df.toDF("one", "few"), "few").select(
        "*", _tile_count("many.copies")
    )
    expanded_df = _salted_join(
        left_df,
        canonical_map_df.toDF("other", "many").select("*", _tile_count("many.copies")),
        "many",
    )
    return expanded_df.filter("few != many OR one < other").selectExpr(
        "least(one, other) AS a",
        "greatest(one, other) AS b",
        "IF(one < other, few.size, many.size) AS size_a",
        "IF(one < other, many.size, few.size) AS size_b",
        "shared",
    )


def _prefix_items(members_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Return each set's prefix items that also occur in another set.

    ``owner`` holds the canonical set (``original``), its ``remaining`` item count and its ``bitmap``.
    ``leading`` flags the shorter prefix that is sufficient for the smaller set of a pair.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the similarity threshold must be above 0 and at most 1")
    frequencies_df = members_df.groupBy("item").agg(count("*").alias("frequency"))
    ranked_df = rank_within_key(
        lookup_join(members_df, frequencies_df, "item"), "set_id", ["frequency", "item"]
    )
    size = col("size")
    remaining = expr("size - position + 1")
    prefixes_df = ranked_df.filter(
        (col("frequency") > 1) & _ratio_at_least(remaining, threshold, size)
    )
    owner = struct(
        struct("size", "set_id", "copies").alias("original"),
        remaining.alias("remaining"),
        "bitmap",
    )
    is_leading = _ratio_at_least(remaining, 2 * threshold / (1 + threshold), size)
    return materialize(
        prefixes_df.select(
            "item",
            owner.alias("owner"),
            is_leading.alias("leading"),
            _tile_count("frequency"),
        )
    )


def _bitmap_hamming_distance() -> Column:
    return sum(
        bit_count(expr(f"owner.bitmap[{word}] ^ other.bitmap[{word}]"))
        for word in (0, 1)
    )


def _feasible(meetings: DataFrame, threshold: Fraction) -> DataFrame:
    """Apply the positional and bitmap filters to ``owner`` and ``other`` pairs that were joined on an item."""
    owner_set = col("owner.original")
    other_set = col("other.original")
    combined_size = owner_set["size"] + other_set["size"]
    max_overlap = least(
        "owner.remaining",
        "other.remaining",
        shiftright(combined_size - _bitmap_hamming_distance(), 1),
    )
    is_feasible = _meets_threshold(max_overlap, combined_size, threshold)
    pairs_df = meetings.filter((owner_set != other_set) & is_feasible)
    return pairs_df.select(
        least(owner_set, other_set).alias("small"),
        greatest(owner_set, other_set).alias("large"),
    )


def _candidates(
    left_df: DataFrame, right_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the feasible pairs of sets whose prefixes share an item."""
    others_df = right_df.select("item", "tiles", col("owner").alias("other"))
    return _feasible(
        _salted_join(left_df.select("item", "tiles", "owner"), others_df, "item"),
        threshold,
    )


def _pivot_candidates(prefixes_df: DataFrame, threshold: Fraction) -> DataFrame:
    """Pair each set with two pivots per prefix item: one sampled by hash, and the one farthest from it by bitmap distance.

    The first pivot usually comes from the item's largest cluster, and the second from another cluster, if there is one.
    """
    leading_df = prefixes_df.filter("leading")
    sampled_df = materialize(
        leading_df.groupBy("item").agg(
            min_by("owner", xxhash64("item", "owner")).alias("other")
        )
    )
    farthest_pivot = max_by("owner", struct(_bitmap_hamming_distance(), "owner")).alias(
        "other"
    )
    pivots_df = sampled_df.union(
        lookup_join(leading_df, sampled_df, "item").groupBy("item").agg(farthest_pivot)
    ).distinct()
    return _feasible(prefixes_df.join(pivots_df, "item"), threshold)


def _unlinked_hot_prefixes(prefixes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Return the prefix rows of sets with no edge, for items shared by at least ``_HOT_ITEM_MIN_SETS`` such sets."""
    linked_df = edges_df.select(explode(array("a", "b")).alias("node")).distinct()
    unlinked_df = lookup_join(
        prefixes_df.withColumn("node", col("owner.original.set_id")),
        linked_df,
        "node",
        "left_anti",
    ).drop("node")
    return lookup_join(
        unlinked_df,
        unlinked_df.groupBy("item").count().filter(col("count") >= _HOT_ITEM_MIN_SETS),
        "item",
        "left_semi",
    )


def _cross_component_candidates(
    prefixes_df: DataFrame,
    members_df: DataFrame,
    components_df: DataFrame,
    threshold: Fraction,
) -> DataFrame:
    """Return candidate pairs across known components, without ever joining two sets of the same component.

    ``home`` is a set's own component, and the set only probes ``target`` components that sort after it. Its
    overlap with any set in a target is bounded by its overlap with their union, which costs one check
    per target. Only sets that pass this check are joined to the target's individual sets.
    """
    set_components_df = materialize(
        components_df.selectExpr(
            "node AS set_id", "struct(component_size, component) AS home"
        )
    )

    def with_component(df: DataFrame) -> DataFrame:
        singleton = expr("struct(1L AS component_size, set_id AS component)")
        return lookup_join(df, set_components_df, "set_id", "left").withColumn(
            "home", coalesce("home", singleton)
        )

    labelled_df = with_component(
        prefixes_df.select(
            "item", "owner", "owner.original.set_id", "owner.original.size"
        )
    )
    target_aggs = (
        count("*").alias("sets"),
        F.min("size").alias("smallest"),
        F.max("owner.remaining").alias("room"),
    )
    targets_df = materialize(
        labelled_df.groupBy("item", col("home").alias("target")).agg(*target_aggs)
    )
    shared_items_df = (
        targets_df.groupBy("item")
        .count()
        .filter("count > 1")
        .select("item", _tile_count("count"))
    )
    joined_df = _salted_join(
        lookup_join(labelled_df, shared_items_df, "item"),
        lookup_join(targets_df, shared_items_df, "item"),
        "item",
    )
    is_feasible = _meets_threshold(
        least("owner.remaining", "room"), expr("size + smallest"), threshold
    )
    probes_df = materialize(
        joined_df.filter((col("home") < col("target")) & is_feasible)
    )

    left_df = lookup_join(
        probes_df,
        _prunable_targets(probes_df, with_component(members_df), threshold),
        ["set_id", "target"],
        "left_anti",
    )
    right_df = lookup_join(
        labelled_df.withColumnsRenamed({"home": "target", "owner": "other"}),
        targets_df,
        ["item", "target"],
    )
    join_cols = ["item", "target", _tile_count("sets")]
    return _feasible(
        _salted_join(
            left_df.select("owner", *join_cols),
            right_df.select("other", *join_cols),
            "item",
            "target",
        ),
        threshold,
    )


def _prunable_targets(
    probes_df: DataFrame, members_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return the ``set_id`` and ``target`` pairs where even the overlap with the union of the target's sets is too small."""
    grouped_probes = probes_df.filter("target.component_size > 1").groupBy(
        "set_id", "target"
    )
    probe_items_df = grouped_probes.agg(expr("min(size + smallest) AS sizes")).join(
        members_df.select("set_id", "item"), "set_id"
    )
    target_items_df = members_df.select(col("home").alias("target"), "item").distinct()
    overlap_df = (
        lookup_join(probe_items_df, target_items_df, ["target", "item"], "left_semi")
        .groupBy("set_id", "target", "sizes")
        .count()
    )
    return overlap_df.filter(
        ~_meets_threshold(col("count"), col("sizes"), threshold)
    ).select("set_id", "target")


def _verify_candidates(
    candidates_df: DataFrame, members_df: DataFrame, threshold: Fraction
) -> DataFrame:
    """Count the ``shared`` items of each ``small`` and ``large`` pair, and keep the pairs that meet the threshold."""
    items_df = members_df.select("set_id", "item")
    small_items_df = (
        candidates_df.distinct()
        .withColumn("set_id", col("small.set_id"))
        .join(items_df, "set_id")
    )
    shared_items_df = lookup_join(
        small_items_df.withColumn("set_id", col("large.set_id")),
        items_df,
        ["set_id", "item"],
        "left_semi",
    )
    overlap_df = shared_items_df.groupBy("small", "large").agg(
        count("*").alias("shared")
    )
    return overlap_df.filter(
        _ratio_at_least(
            col("shared"), threshold, expr("small.size + large.size - shared")
        )
    )
