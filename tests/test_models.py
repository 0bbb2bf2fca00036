"""Tests that validate the models against held-out data, synthetic cases and reference computations."""

from collections import Counter, defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest
from pyspark.ml.clustering import KMeansModel

from leaselens.jobs import learning
from leaselens.models import behaviour, vendor_names
from leaselens.plans import models
from leaselens.plans.workspace import read_lease_history
from leaselens.sources.tables import read_table, read_tables
from tests import row_model
from tests.helpers import (
    AS_OF,
    ip_to_int,
    to_multiset,
    leases,
    load_tables,
    run_sql,
    table,
)

MEMBERSHIP_PAIRS_SQL = """
    SELECT device_uid, group_uid, min(uid) % 10 = 0 FROM memberships
    WHERE device_uid IN (SELECT uid FROM devices) AND group_uid IN (SELECT uid FROM device_groups) GROUP BY ALL
"""


def test_vendor_model_beats_majority_class_baseline(spark, sample_dir, store):
    learning.learn_vendors(store, read_table(spark, sample_dir, "devices"))
    rows = store.read(learning.VENDOR_PREDICTIONS).collect()
    test_rows = [row for row in rows if row.split == "test"]
    [(majority_label, _)] = Counter(
        row.label for row in rows if row.split == "train"
    ).most_common(1)
    accuracy = np.mean([row.predicted == row.label for row in test_rows])

    assert accuracy > np.mean([majority_label == row.label for row in test_rows]) + 0.4
    assert store.recall(learning.VENDOR_ACCURACY) == {
        "test_rows": len(test_rows),
        "accuracy": pytest.approx(accuracy),
    }
    assert to_multiset(
        models.predict_missing_vendor(spark, sample_dir).collect()
    ) == to_multiset(rows)


def test_each_hostname_maps_to_one_vendor_from_training_labels(
    spark, odd_dir, scattered
):
    hostnames = {
        row["uid"]: row_model.normalize_key(row["hostname"])
        for row in load_tables(odd_dir)["devices"]
    }
    rows = models.predict_missing_vendor(spark, odd_dir).collect()

    assert sorted(row.uid for row in rows) == sorted(
        uid for uid, name in hostnames.items() if name and name != "blank"
    )
    assert {row.predicted for row in rows} <= {
        row.label for row in rows if row.split == "train"
    }
    assert all(0 <= row.confidence <= 1 for row in rows)
    assert len({(hostnames[row.uid], *row[3:]) for row in rows}) == len(
        {hostnames[row.uid] for row in rows}
    )


def test_vendor_rules_use_full_hostname_without_label_leakage(spark):
    def train_and_predict(rows):
        devices = table(
            spark,
            "devices",
            [
                dict(zip(("uid", "hostname", "vendor"), row, strict=True))
                for row in rows
            ],
        )
        examples = vendor_names.build_vendor_examples(devices)
        predictions_df = vendor_names.predict_vendors(
            examples, vendor_names.train_vendor_rules(examples)
        )
        return dict(predictions_df.select("uid", "predicted").collect())

    train_rows = [
        (1, "a-zetabook", "Zeta"),
        (2, "b-zetabook", "Zeta"),
        (3, "c-acmefon", "Acme"),
        (4, "d-acmefon", "Acme"),
    ]
    held_out = [
        (5, "x" * 5000 + "-ACMEFON", "Leak"),
        (10, "e-acmefon", "Leak"),
        (11, "e-zetabook", "Unknown"),
    ]
    assert (
        train_and_predict(train_rows + held_out).items()
        >= {5: "acme", 10: "acme", 11: "zeta"}.items()
    )
    assert train_and_predict(held_out) == {5: None, 10: None, 11: None}


def test_behaviour_features_match_reference_and_clusters_converge(spark, data_dir):
    observations_by_mac = defaultdict(set)
    for lease in row_model.traceable_leases(load_tables(data_dir)["raw_leases"]):
        observations_by_mac[lease["mac_key"]].add(
            (lease["ip_num"], lease["lease_time"])
        )
    rows = models.device_behaviour_clusters(spark, data_dir).collect()

    assert sorted(row.mac_key for row in rows) == sorted(
        mac
        for mac, observations in observations_by_mac.items()
        if len(observations) >= 5
    )
    for row in rows:
        observations = observations_by_mac[row.mac_key]
        night_ratio = np.mean([not 7 <= time.hour < 20 for _, time in observations])
        weekend_ratio = np.mean([time.weekday() >= 5 for _, time in observations])
        roaming_ratio = 1 - max(
            Counter(ip_num >> 8 for ip_num, _ in observations).values()
        ) / len(observations)
        assert row[1:4] == pytest.approx((night_ratio, weekend_ratio, roaming_ratio))

    points = np.array([row[1:4] for row in rows])
    clusters = np.array([row.cluster for row in rows])
    assert set(clusters) == {0, 1, 2, 3}
    centroids = np.array(
        [points[clusters == cluster].mean(axis=0) for cluster in range(4)]
    )
    assert (
        np.mean(
            np.linalg.norm(points[:, None] - centroids, axis=2).argmin(axis=1)
            == clusters
        )
        >= 0.99
    )


def test_saved_centroids_match_saved_cluster_assignments(spark, store, odd_dir):
    learning.learn_behaviour_classes(store, read_lease_history(spark, odd_dir))
    centroids = np.array(
        [row[1:] for row in sorted(store.read(learning.BEHAVIOUR_CENTRES).collect())]
    )
    assignments = store.read(learning.BEHAVIOUR_CLASSES).collect()
    assert len(centroids) == 4
    assert all(
        np.linalg.norm(centroids - row[1:4], axis=1).argmin() == row.cluster
        for row in assignments
    )


@pytest.mark.parametrize(
    "nights", [[0.5], [0.0, 0.5, 0.5, 1.0], [0.0, 1e-6, 2e-6, 3e-6, 0.01, 1.0]]
)
def test_cluster_count_is_min_of_k_and_distinct_points(spark, nights):
    rows = [(str(i), night_ratio, 0.0, 0.0) for i, night_ratio in enumerate(nights)]
    profiles = spark.createDataFrame(rows, ["mac_key", *behaviour.FEATURES])
    assignments = behaviour.assign_clusters(
        profiles, behaviour.fit_centroids(profiles)
    ).collect()
    assert {row.cluster for row in assignments} == set(range(min(4, len(set(nights)))))


def test_empty_cluster_centroid_is_reseeded(spark, monkeypatch):
    stub_centroids = [
        np.array([night_ratio, 0.0, 0.0]) for night_ratio in (0.0, 0.5, 9.0)
    ]
    monkeypatch.setattr(KMeansModel, "clusterCenters", lambda _: stub_centroids)
    rows = [
        (night_ratio, 0.0, 0.0)
        for night_ratio in (0.0, 0.02, 0.3, 0.32, 0.6, 0.62, 0.98, 1.0)
    ]
    centroids = behaviour.fit_centroids(spark.createDataFrame(rows, behaviour.FEATURES))
    assert [centroid[0] for centroid in centroids] == pytest.approx(
        [0.01, 0.31, 0.61, 0.99]
    )


def test_demand_forecast_matches_least_squares_fit(spark, data_dir):
    days = [AS_OF.date() + timedelta(days=offset) for offset in range(-30, 7)]
    design_matrix = np.array(
        [(1, i, day.weekday() >= 5) for i, day in enumerate(days)], float
    )
    demand = defaultdict(lambda: defaultdict(set))
    for lease in row_model.valid_leases(load_tables(data_dir)["raw_leases"]):
        if lease["lease_time"].date() in days[:30]:
            demand[lease["ip_num"] & ~255][lease["lease_time"].date()].add(
                lease["ip_num"]
            )

    expected = {}
    for subnet, ips_by_day in demand.items():
        coefficients = np.linalg.lstsq(
            design_matrix[:30], [len(ips_by_day[day]) for day in days[:30]]
        )[0]
        expected.update(
            {
                (subnet, day): max(value, 0)
                for day, value in zip(
                    days[30:], design_matrix[30:] @ coefficients, strict=True
                )
            }
        )
    rows = models.subnet_demand_forecast(spark, data_dir).collect()
    assert len(rows) == len(expected)
    assert {
        (ip_to_int(row.subnet), row.day): row.forecast for row in rows
    } == pytest.approx(expected, abs=1e-9)


def split_known_and_held_out(data_dir):
    known, held_out = defaultdict(set), set()
    for device, group, is_held_out in run_sql(data_dir, MEMBERSHIP_PAIRS_SQL)[1]:
        if is_held_out:
            held_out.add((device, group))
        else:
            known[device].add(group)
    return known, held_out


def test_suggestions_match_brute_force_ranking(spark, data_dir):
    known, held_out = split_known_and_held_out(data_dir)
    sizes = Counter(group for groups in known.values() for group in groups)
    cooccurrences = Counter()
    anchors = {
        device: min(groups, key=lambda group: (sizes[group], group))
        for device, groups in known.items()
    }
    for device, anchor in anchors.items():
        cooccurrences.update(
            frozenset((anchor, group)) for group in known[device] - {anchor}
        )

    expected = []
    for device, anchor in anchors.items():
        candidates = sizes.keys() - known[device]
        sort_keys = [
            (-cooccurrences[frozenset((anchor, group))], -sizes[group], group)
            for group in candidates
        ]
        for rank, (*_, group) in enumerate(sorted(sort_keys)[:3], start=1):
            expected.append((device, rank, group, (device, group) in held_out))

    suggestions = models.suggest_group_members(spark, data_dir)
    assert to_multiset(suggestions.drop("score").collect()) == to_multiset(expected)
    scores = {(row.device_uid, row.place): row.score for row in suggestions.collect()}
    assert all(
        score <= scores[device, rank - 1]
        for (device, rank), score in scores.items()
        if rank > 1
    )


def test_suggestions_beat_popularity_baseline(spark, sample_dir, store):
    known, held_out = split_known_and_held_out(sample_dir)
    sizes = Counter(group for groups in known.values() for group in groups)
    groups_by_size = sorted(sizes, key=lambda group: (-sizes[group], group))
    baseline = {
        (device, group)
        for device, groups in known.items()
        for group in [g for g in groups_by_size if g not in groups][:3]
    }

    tables = read_tables(spark, sample_dir, "devices", "device_groups", "memberships")
    learning.learn_group_suggestions(store, *tables, hide_every=10)
    report = store.recall(learning.SUGGESTION_RECALL)
    assert report["hidden_pairs"] == len(held_out)
    assert report["found"] > 1.5 * len(baseline & held_out)


def test_injected_anomalies_rank_highest_with_expected_reasons(spark, store):
    def weekday_morning(day):
        return datetime(2024, 1, 8 + day % 5, 9, day // 5)

    normal_leases = [
        (f"pc{n}", f"10.0.0.{n}", weekday_morning(day), f"pc{n}")
        for n in range(100)
        for day in range(6 + n % 5)
    ]
    anomalous_leases = [
        *(
            ("roamer", f"10.0.{day}.200", weekday_morning(day), "roamer")
            for day in range(8)
        ),
        *(
            ("mimic", "10.0.0.201", weekday_morning(day), f"alias{day}")
            for day in range(8)
        ),
        *(
            ("looper", "10.0.0.202", weekday_morning(day), "looper")
            for day in range(250)
        ),
    ]
    macs = sorted({row[0] for row in normal_leases + anomalous_leases})
    devices = table(
        spark,
        "devices",
        [{"uid": uid, "mac": mac, "hostname": mac} for uid, mac in enumerate(macs)],
    )
    unregistered_leases = [
        ("stranger", "10.0.0.203", weekday_morning(day)) for day in range(8)
    ]
    untraceable_leases = [
        (None, "10.0.0.204", weekday_morning(0)),
        ("printer", "10.0.0.205", None),
        ("broken", "x", None),
    ]

    learning.learn_unusual_devices(
        store,
        leases(
            spark,
            normal_leases + anomalous_leases + unregistered_leases + untraceable_leases,
        ),
        devices,
    )
    ranking = store.read(learning.UNUSUAL_DEVICES).orderBy("rank").collect()
    assert [row.rank for row in ranking] == list(range(1, 105))
    assert {row.mac_key: row.reason for row in ranking[:4]} == {
        "looper": "lease_rate",
        "roamer": "subnet_spread",
        "mimic": "hostname_churn",
        "stranger": "unregistered",
    }


def test_all_traceable_devices_are_scored_and_cloned_mac_ranks_first(spark, data_dir):
    lease_counts = Counter(
        lease["mac_key"]
        for lease in row_model.traceable_leases(load_tables(data_dir)["raw_leases"])
    )
    ranking = models.unusual_device_scores(spark, data_dir).orderBy("rank").collect()

    assert sorted(row.mac_key for row in ranking) == sorted(lease_counts)
    assert [row.score for row in ranking] == sorted(
        (row.score for row in ranking), reverse=True
    )
    assert ranking[0].mac_key == lease_counts.most_common(1)[0][0]
