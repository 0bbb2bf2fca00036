"""Test the skew-safe primitives against single-task reference implementations on multi-partition data."""

from collections import defaultdict
from fractions import Fraction
from itertools import combinations, groupby, pairwise
from operator import itemgetter
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    floor,
    lag,
    lit,
    row_number,
    sequence,
    struct,
    when,
    zeroifnull,
)

from leaselens.distributed import similarity
from leaselens.distributed.components import connected_components
from leaselens.distributed.joins import lookup_join, repeat_rows
from leaselens.distributed.ordering import (
    collapse_runs,
    with_range_blocks,
    with_row_number,
    rank_within_key,
    with_preceding_max,
    with_preceding_sum,
    with_lag,
)
from leaselens.distributed.ranges import compute_range_boundaries, range_conditions
from leaselens.distributed.similarity import similar_pairs, similarity_components
from tests.helpers import to_multiset, settings

pytestmark = pytest.mark.usefixtures("scattered")


@pytest.fixture
def many_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "11"}):
        yield


@pytest.fixture
def events(spark, many_partitions):
    """Return skewed events where half the rows share one key. Values rarely change and have long runs of nulls."""
    rng, rows, value = Random(5), [], None
    for time in range(600):
        value = rng.choice([None, None, 1, 2, 3]) if rng.random() < 0.06 else value
        rows.append(
            (
                rng.choice(["hot", "hot", "hot", "cold", None, f"rare{time % 40}"]),
                time,
                value,
            )
        )
    rng.shuffle(rows)
    return spark.createDataFrame(rows, "key string, time long, value long")


def window_by_key():
    return Window.partitionBy("key").orderBy("time")


def reference_connected_components(edges):
    """Map each node to the set of nodes in its connected component."""
    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    return components


def test_with_preceding_sum(events):
    window_sum = zeroifnull(
        F.sum("value").over(window_by_key().rowsBetween(Window.unboundedPreceding, -1))
    )
    result = with_preceding_sum(events, "key", ["time"], total=col("value"))
    assert to_multiset(result.collect()) == to_multiset(
        events.withColumn("total", window_sum).collect()
    )


def test_with_row_number(events):
    numbered = with_row_number(events, [desc("time")], "number", start=2**40)
    assert all(row.number == 2**40 + 599 - row.time for row in numbered.collect())
    assert with_row_number(events.filter("time < 0"), ["time"], "number").count() == 0


def test_rank_within_key(events):
    expected = events.select(
        "*",
        count("*").over(Window.partitionBy("key")),
        row_number().over(window_by_key()),
    )
    assert to_multiset(
        rank_within_key(events, "key", ["time"]).collect()
    ) == to_multiset(expected.collect())


def test_preceding_max_propagates_across_all_null_blocks(events):
    sparse_value = when(col("time") % 200 < 3, struct("time", "value"))
    preceding = window_by_key().rowsBetween(Window.unboundedPreceding, -1)
    expected = events.select(
        "*", F.max("value").over(preceding), F.max(sparse_value).over(preceding)
    )
    result = with_preceding_max(
        events, "key", ["time"], highest=col("value"), last_rare=sparse_value
    )
    assert to_multiset(result.collect()) == to_multiset(expected.collect())


@pytest.mark.parametrize("width", [1, 7, 90])
def test_with_lag_is_independent_of_block_width(events, width):
    result = with_lag(
        events, "key", "time", floor(col("time") / width), "value", "before"
    )
    assert to_multiset(result.collect()) == to_multiset(
        events.select("*", lag("value").over(window_by_key())).collect()
    )


@pytest.mark.parametrize("width", [1, 7, 90])
def test_collapse_runs_is_independent_of_block_width(events, width):
    expected = []
    for key, rows in groupby(
        events.orderBy("key", "time").collect(), itemgetter("key")
    ):
        runs = [list(run) for _, run in groupby(rows, itemgetter("value"))]
        for run, next_run in pairwise([*runs, None]):
            expected.append(
                (
                    key,
                    run[0].value,
                    run[0].time,
                    run[-1].time,
                    next_run and next_run[0].time,
                    len(run),
                )
            )

    runs = collapse_runs(events, "key", ["time"], floor(col("time") / width), ["value"])
    assert to_multiset(
        runs.select(
            "key", "value", "first.time", "last.time", "next.time", "length"
        ).collect()
    ) == to_multiset(expected)


@pytest.mark.parametrize("seconds_apart", [0, 1200])
def test_range_blocks_are_balanced_for_identical_and_sparse_timestamps(
    spark, many_partitions, seconds_apart
):
    polls = spark.range(5500).selectExpr(
        "'one serial' AS key", f"id * {seconds_apart} AS time", "id"
    )
    sizes = [
        row["count"]
        for row in with_range_blocks(polls, "key", ["time", "id"])
        .groupBy("_block")
        .count()
        .collect()
    ]
    assert (len(sizes), max(sizes) < 700) == (11, True)


def test_ranges_cover_every_row_once(events):
    counts = [
        events.filter(condition).count()
        for condition in range_conditions(
            "time", compute_range_boundaries(events, "time", 3)
        )
    ]
    assert sum(counts) == 600
    assert min(counts) > 180


def test_repeat_rows_across_pages(spark):
    repeated = repeat_rows(
        spark.createDataFrame([(1,), (4096,), (9000,)], "times long"),
        col("times"),
        "copy",
    )
    assert sorted(repeated.collect()) == [
        (times, copy + 1) for times in (1, 4096, 9000) for copy in range(times)
    ]


def test_lookup_join_matches_null_keys_only_when_enabled(events):
    key_counts = events.groupBy("key").count()
    assert (
        lookup_join(events, key_counts, "key").count()
        == events.dropna(subset="key").count()
    )
    assert lookup_join(events, key_counts, "key", match_nulls=True).count() == 600


def test_lookup_join_between_aggregations_uses_aqe_skew_join(spark, many_partitions):
    skew_config = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(60_000).withColumn(
        "key", when(col("id") % 3 > 0, 0).otherwise(col("id"))
    )
    with settings(spark, skew_config):
        result = (
            lookup_join(df, df.groupBy("key").count(), "key")
            .groupBy("key")
            .agg(F.max("count"), F.sum("id"))
        )
        assert len(result.collect()) == 20_000
    assert "skew=true" in result._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "kind", ["long", pytest.param("string", marks=pytest.mark.thorough)]
)
def test_connected_components_on_chain_star_and_random_edges(
    spark, many_partitions, kind
):
    rng = Random(2)
    node_type = {"long": int, "string": str}[kind]
    chain = list(pairwise(range(400)))
    star = [(1000, leaf) for leaf in range(1001, 1300)]
    random_edges = [
        (rng.randrange(2000, 2200), rng.randrange(2000, 2200)) for _ in range(110)
    ]
    edges = [
        (node_type(a), node_type(b))
        for a, b in [
            *chain,
            *star,
            *random_edges,
            *random_edges[:9],
            (2**62 + 1, 2**62 + 1),
        ]
    ]

    result = connected_components(
        spark.createDataFrame(edges, f"a {kind}, b {kind}"), links_per_task=70
    )
    expected = [
        (node, min(component), len(component))
        for node, component in reference_connected_components(edges).items()
    ]
    assert to_multiset(result.collect()) == to_multiset(expected)


@pytest.fixture(scope="module")
def sets():
    """Return clusters of duplicate and near-duplicate sets, with one item shared by most sets."""
    rng, item_sets = Random(3), []
    for _ in range(25):
        items = set(rng.sample(range(1, 70), rng.choice([1, 2, 4, 5, 9, 20])))
        for _ in range(rng.randrange(1, 9)):
            item_sets.append(items | {0} if rng.random() < 0.8 else items)
            items = (items ^ set(rng.sample(range(1, 70), rng.randrange(3)))) or items
    rng.shuffle(item_sets)
    return dict(enumerate(item_sets))


def make_set_members(spark, sets):
    rows = [(set_id, item) for set_id, items in sets.items() for item in items]
    return spark.createDataFrame(rows, "set_id long, item long").cache()


def brute_force_pairs(sets, threshold):
    return [
        (a, b, len(sets[a]), len(sets[b]), len(sets[a] & sets[b]))
        for a, b in combinations(sets, 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    ]


@pytest.mark.parametrize(
    "threshold", [Fraction(1, 5), Fraction(1, 2), Fraction(4, 5), Fraction(1)]
)
def test_similar_pairs(spark, sets, threshold):
    assert to_multiset(
        similar_pairs(make_set_members(spark, sets), threshold).collect()
    ) == to_multiset(brute_force_pairs(sets, threshold))


@pytest.mark.parametrize("threshold", [Fraction(3, 5), Fraction(4, 5)])
def test_similarity_components(spark, sets, threshold):
    components = reference_connected_components(
        pair[:2] for pair in brute_force_pairs(sets, threshold)
    )
    expected = [(set_id, min(components.get(set_id, {set_id}))) for set_id in sets]
    assert to_multiset(
        similarity_components(make_set_members(spark, sets), threshold).collect()
    ) == to_multiset(expected)


def test_similar_pairs_finds_matches_across_tiles_of_frequent_item(spark):
    overlapping_sets = {set_id: {0, set_id} for set_id in range(1, 3001)}
    result = similar_pairs(
        make_set_members(spark, {0: {0}, **overlapping_sets}), Fraction(1, 2)
    )
    assert sorted(result.collect()) == [
        (0, set_id, 1, 2, 1) for set_id in overlapping_sets
    ]


def test_large_clusters_are_connected_without_enumerating_pairs(spark):
    """The clusters contain about 400 million similar pairs, too many to enumerate within a test run."""
    id_col, item_col = col("id"), col("item")
    df = spark.range(40_000).select(
        "id", explode(sequence(lit(0), lit(9))).alias("item")
    )
    near_duplicate = when(item_col == 0, 100 + id_col).otherwise(item_col)
    exact_duplicate = 20 + item_col
    set_members = df.select(
        id_col, when(id_col % 2 == 0, near_duplicate).otherwise(exact_duplicate)
    ).toDF("set_id", "item")

    components = defaultdict(set)
    for set_id, component in similarity_components(
        set_members, Fraction(4, 5)
    ).collect():
        components[component].add(set_id)
    assert components == {0: set(range(0, 40_000, 2)), 1: set(range(1, 40_000, 2))}


def test_candidate_count_scales_linearly_for_ring_of_overlapping_clusters(
    spark, monkeypatch
):
    """Each set has its cluster's 20 items plus one unique item. Adjacent clusters share 10 items."""

    def count_candidates(candidates, threshold, original=similarity._feasible):
        counts[-1] += candidates.count()
        return original(candidates, threshold)

    counts = []
    monkeypatch.setattr(similarity, "_feasible", count_candidates)
    for size in (400, 800):
        ring = {
            set_id: {
                100 + set_id,
                *((10 * set_id + offset) % 40 for offset in range(20)),
            }
            for set_id in range(size)
        }
        counts.append(0)
        components = similarity_components(
            make_set_members(spark, ring), Fraction(4, 5)
        ).collect()
        assert dict(components) == {set_id: set_id % 4 for set_id in ring}
    assert counts[1] < 2.3 * counts[0]
