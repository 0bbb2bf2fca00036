"""Group recommendations for devices, based on membership co-occurrence.

A device's *anchor* is its smallest, and therefore most informative, group. Two groups co-occur once
for each device that has one as its anchor and also belongs to the other. This yields one count per
membership rather than one per pair of a device's groups. Candidates are scored by co-occurrence with
the anchor; overall popularity breaks ties and serves as the fallback when there is no co-occurrence.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    min_by,
    row_number,
    struct,
    try_divide,
)

from leaselens.distributed.joins import lookup_join, repeat_rows
from leaselens.distributed.ordering import rank_within_key
from leaselens.distributed.scratch import materialize
from leaselens.operators.groups import get_valid_memberships

NUM_SUGGESTIONS = 3


def build_membership_pairs(
    devices: DataFrame,
    groups: DataFrame,
    memberships: DataFrame,
    holdout_modulus: int | None = None,
) -> DataFrame:
    """Return distinct valid ``(device_uid, group_uid)`` pairs, with one in ``holdout_modulus`` held out as ``hidden``."""
    is_holdout = (
        lit(False) if holdout_modulus is None else F.min("uid") % holdout_modulus == 0
    )
    pairs = get_valid_memberships(devices, groups, memberships).groupBy(
        "device_uid", "group_uid"
    )
    return materialize(pairs.agg(is_holdout.alias("hidden")))


def suggest_groups(pairs: DataFrame, top_k: int = NUM_SUGGESTIONS) -> DataFrame:
    """Return each device's ``top_k`` groups, excluding known memberships. ``hit`` flags a recovered holdout pair.

    For a device in n groups, the best candidates are within the first n + ``top_k`` entries of its anchor's
    ranking and of the popularity ranking, so the result is exact without scoring every device against every group.
    """
    train_pairs = pairs.filter(~col("hidden")).drop("hidden")
    group_sizes = materialize(
        train_pairs.groupBy("group_uid").agg(count("*").alias("members"))
    )
    profiles = (
        lookup_join(train_pairs, group_sizes, "group_uid")
        .groupBy("device_uid")
        .agg(
            min_by("group_uid", struct("members", "group_uid")).alias("anchor"),
            F.min("members").alias("peers"),
            count("*").alias("groups"),
        )
    )
    profiles = materialize(profiles)

    device_rankings = profiles.withColumn(
        "ranking", explode(array("anchor", lit(None)))
    ).drop("anchor")
    positions = repeat_rows(device_rankings, col("groups") + top_k, "position")
    candidates = lookup_join(
        positions,
        _rank_related_groups(train_pairs, profiles, group_sizes),
        ["ranking", "position"],
        match_nulls=True,
    )
    popularity = col("members") / (col("members") + 1)
    scored = candidates.groupBy("device_uid", "group_uid").agg(
        F.max((col("together") + popularity) / (col("peers") + 1)).alias("score")
    )
    eligible = scored.join(pairs, ["device_uid", "group_uid"], "left").filter(
        isnull("hidden") | col("hidden")
    )
    # Spark applies the top-k limit within each task before this window's shuffle.
    rank = row_number().over(
        Window.partitionBy("device_uid").orderBy(desc("score"), "group_uid")
    )
    top_groups = eligible.withColumn("place", rank).filter(col("place") <= top_k)
    return top_groups.select(
        "device_uid", "place", "group_uid", "score", isnotnull("hidden").alias("hit")
    )


def _rank_related_groups(
    train_pairs: DataFrame, profiles: DataFrame, group_sizes: DataFrame
) -> DataFrame:
    """Assign a ``position`` to the groups co-occurring with each ``ranking`` group. The null ranking lists all groups."""
    anchor_pairs = lookup_join(
        train_pairs, profiles.select("device_uid", "anchor"), "device_uid"
    ).filter("anchor != group_uid")
    symmetric_pairs = array(
        struct(col("anchor").alias("ranking"), col("group_uid")),
        struct(col("group_uid").alias("ranking"), col("anchor").alias("group_uid")),
    )
    cooccurrences = (
        anchor_pairs.select(inline(symmetric_pairs))
        .groupBy("ranking", "group_uid")
        .agg(count("*").alias("together"))
    )
    popularity_fallback = group_sizes.withColumn("together", lit(0))
    entries = lookup_join(cooccurrences, group_sizes, "group_uid").unionByName(
        popularity_fallback, allowMissingColumns=True
    )
    return rank_within_key(
        entries, "ranking", [desc("together"), desc("members"), "group_uid"]
    ).drop("size")


def compute_suggestion_recall(pairs: DataFrame, suggestions: DataFrame) -> DataFrame:
    """Return one row with the number of ``hidden_pairs``, the number ``found``, and the ``recall``."""
    outcomes = pairs.select("hidden").unionByName(
        suggestions.select("hit"), allowMissingColumns=True
    )
    holdout_count = count_if("hidden")
    hit_count = count_if("hit")
    return outcomes.agg(
        holdout_count.alias("hidden_pairs"),
        hit_count.alias("found"),
        try_divide(hit_count, holdout_count).alias("recall"),
    )
