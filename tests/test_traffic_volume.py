"""Test that traffic attribution limits shuffles and scans, and that skewed IPs do not affect results."""

from datetime import timedelta

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, udf

from leaselens.analytics.traffic import (
    attribute_traffic,
    lease_claims,
    parse_traffic_records,
    with_best_claim,
)
from leaselens.distributed.crowds import best_per_subkey, find_hot_keys, running_max
from leaselens.distributed.ordering import best_per_key
from leaselens.operators.leases import accepted_leases
from leaselens.sources.quarantine import read_quarantine
from leaselens.streaming.traffic import LIVE_TRAFFIC, attribute_batch, read_live_traffic
from tests.helpers import (
    AS_OF,
    ip_to_int,
    to_multiset,
    entry,
    leases,
    physical_plan,
    table,
    tally,
    values,
)

ONE_HOUR = timedelta(hours=1)


def take(store, records=(), entries=(), devices=()):
    inputs = {"traffic": records, "raw_leases": entries, "devices": devices}
    attribute_batch(
        store, *(table(store.spark, name, rows) for name, rows in inputs.items())
    )


def test_unskewed_ips_need_one_shuffle_and_no_materialization(spark):
    lease_rows = [
        (f"m{i}", f"10.0.0.{i % 10}", AS_OF - i * ONE_HOUR) for i in range(100)
    ]
    records_df = parse_traffic_records(
        table(
            spark, "traffic", [{"record_id": 1, "seen_at": AS_OF, "src_ip": "10.0.0.3"}]
        )
    )
    matched_df = with_best_claim(records_df, lease_claims(leases(spark, lease_rows)))
    plan = physical_plan(matched_df)
    assert (
        plan.count("Exchange") == 1
        and "ExistingRDD" not in plan
        and "FileScan" not in plan
    )
    assert values(matched_df, "claim.mac_key") == ["m3"]


def test_attribution_preserves_duplicates_and_nulls_without_materializing_leases(spark):
    record = {"record_id": 1, "seen_at": AS_OF, "src_ip": "10.0.0.1"}
    records_df = table(
        spark, "traffic", [record, record, record | {"record_id": 2, "src_ip": None}]
    )
    lease_rows = [(None, "10.0.0.1", None)] * 2 + [("aa", None, AS_OF)]
    attributed_df = attribute_traffic(
        records_df, leases(spark, lease_rows), table(spark, "devices")
    )
    assert physical_plan(attributed_df).count("FileScan") == 1
    result_df = attributed_df.select("record_id", "status", "name")
    assert sorted(result_df.collect()) == [
        (1, "held", "blank"),
        (1, "held", "blank"),
        (2, "bad_ip", None),
    ]


def test_ip_with_skewed_leases_is_split_into_blocks(spark):
    raw_leases = [
        entry(seq, f"m{seq}", "10.0.0.1", AS_OF - seq * timedelta(seconds=1))
        for seq in range(20_000)
    ]
    records = [
        {"record_id": hours, "seen_at": AS_OF - hours * ONE_HOUR, "src_ip": "10.0.0.1"}
        for hours in (0, 5, 6)
    ]
    input_dfs = table(spark, "traffic", records), accepted_leases(
        table(spark, "raw_leases", raw_leases)
    )
    attributed_df = attribute_traffic(*input_dfs, table(spark, "devices"))
    plan = physical_plan(attributed_df)
    assert "_block" in plan and plan.count("FileScan") == 1
    assert values(attributed_df.orderBy("record_id"), "mac_key") == [
        "m0",
        "m18000",
        None,
    ]


def test_sampling_by_id_computes_keys_only_for_sampled_rows(spark):
    udf_calls = spark.sparkContext.accumulator(0)

    @udf("long")
    def compute_key(row_id):
        udf_calls.add(1)
        return None if row_id % 2 else row_id

    assert find_hot_keys(
        spark.range(60_000).withColumn("key", compute_key("id")), "key", drawn_by="id"
    ) == [None]
    assert udf_calls.value < 1_000


def test_record_is_reattributed_only_by_higher_priority_lease_on_its_latest_ip(store):
    def process_and_collect(**batch):
        take(store, **batch)
        return read_live_traffic(store).select("ip", "mac_key").collect()

    record = {"record_id": 1, "seen_at": AS_OF, "src_ip": "10.0.0.1"}
    device = {
        "uid": 1,
        "mac": "stored",
        "ip_num": ip_to_int("10.0.0.2"),
        "lease_time": AS_OF,
    }
    take(store, [record])
    assert process_and_collect(records=[record | {"src_ip": "10.0.0.2"}]) == [
        ("10.0.0.2", None)
    ]
    late_entries = [
        entry(1, "elsewhere", "10.0.0.1", AS_OF),
        entry(2, "strong", "10.0.0.2", AS_OF - ONE_HOUR),
    ]
    assert process_and_collect(entries=late_entries) == [("10.0.0.2", "strong")]
    assert process_and_collect(
        entries=[entry(3, "weak", "10.0.0.2", AS_OF - 2 * ONE_HOUR)], devices=[device]
    ) == [("10.0.0.2", "strong")]


def test_batch_reads_records_once_and_lease_entries_twice(spark, store):
    take(
        store,
        entries=[
            entry(seq, "aa", "10.0.0.1", AS_OF - seq * ONE_HOUR) for seq in range(3)
        ],
    )
    raw_leases = [
        entry(seq, "bb", "10.0.0.2", AS_OF - seq * ONE_HOUR) for seq in range(3, 2003)
    ]
    entries_df, entries_read = tally(table(spark, "raw_leases", raw_leases))
    records_df, records_read = tally(
        table(
            spark, "traffic", [{"record_id": 1, "seen_at": AS_OF, "src_ip": "10.0.0.1"}]
        )
    )
    attribute_batch(store, records_df, entries_df, table(spark, "devices"))
    assert (records_read.value, entries_read.value) == (1, 2 * len(raw_leases))
    assert values(read_live_traffic(store), "mac_key") == ["aa"]


def test_each_row_is_stored_once_despite_empty_batches_duplicates_and_nulls(store):
    records = [
        {"record_id": 1, "seen_at": AS_OF, "src_ip": "10.0.0.1"},
        {"record_id": 2, "seen_at": AS_OF},
    ]
    invalid_entries = [entry(1, "aa", None, AS_OF), entry(2, "bb", "10.0.0.256", AS_OF)]
    take(store)
    take(store, records * 2, invalid_entries * 2)
    take(store, records, [*invalid_entries, entry(3, None, "10.0.0.1", None)])
    result_df = read_live_traffic(store).select("record_id", "status", "mac_key")
    assert sorted(result_df.collect()) == [(1, "held", "blank"), (2, "bad_ip", None)]
    assert sorted(values(read_quarantine(store, "raw_leases"), "reject_reason")) == [
        "bad_ip",
        "missing_ip",
    ]


def test_live_traffic_with_skewed_and_null_ips_is_read_in_one_scan(spark, store):
    ip_expr = (
        "CASE WHEN id % 5 < 2 THEN NULL WHEN id % 5 < 4 THEN 7 ELSE id END AS ip_num"
    )
    records_df = spark.range(60_000).selectExpr(
        "id AS record_id", ip_expr, "'first' AS name"
    )
    LIVE_TRAFFIC.upsert(store, records_df)
    LIVE_TRAFFIC.upsert(
        store,
        records_df.filter("record_id % 3 = 0").withColumn("name", lit("corrected")),
    )
    current_df = read_live_traffic(store)
    assert physical_plan(current_df).count("FileScan") == 1
    assert to_multiset(current_df.collect()) == to_multiset(
        (i, "first" if i % 3 else "corrected") for i in range(60_000)
    )


def test_running_max_extracts_hot_key_rows_once(spark):
    df, rows_read = tally(
        spark.range(60_000).selectExpr("IF(id % 2 = 0, -1, id) AS key", "id")
    )
    assert (
        running_max(df, "key", ["id"], most=col("id")).agg(count("most")).first()[0]
        == 29_999
    )
    assert rows_read.value == 3 * 60_000


def test_hot_keys_are_detected_and_do_not_affect_results(spark, scattered):
    key_expr = "CASE WHEN id % 5 < 2 THEN NULL WHEN id % 5 < 4 THEN -1 ELSE id % 101 END AS key"
    df = spark.range(60_000).selectExpr(
        key_expr, "id", "hash(id) AS value", "id % 7 AS kind"
    )
    hot_keys = find_hot_keys(df, "key")
    assert set(hot_keys) == {None, -1}

    preceding_window = (
        Window.partitionBy("key")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = df.withColumn("most", F.max("value").over(preceding_window))
    assert to_multiset(
        running_max(df, "key", ["id"], most=col("value")).collect()
    ) == to_multiset(expected_df.collect())
    expected_df = best_per_key(df, ["key", "kind"], "id")
    assert to_multiset(
        best_per_subkey(df, "key", hot_keys, ["kind"], "id").collect()
    ) == to_multiset(expected_df.collect())
