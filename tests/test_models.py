"""Test approximate results against exact values, and trained models against brute force or held-out accuracy."""

import math
import random
from collections import defaultdict
from datetime import date, datetime, time, timedelta
from fractions import Fraction
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql.functions import col, lit, to_date

from rowproof.faults.generator import generate_valid_orders
from rowproof.models import anomalies, defects, estimates, matching
from rowproof.models.clipping import compute_clipped_limits
from rowproof.models.matching import FIELDS, match_records
from rowproof.models.volume import VolumeModel, detect_volume_anomalies
from rowproof.orders import BATCH_SCHEMA, FEED_SCHEMA, STANDARD_POLICY, to_clean_schema
from rowproof.queries import models, rules
from rowproof.queries.tables import (
    SCHEMAS,
    read_table,
    read_source_orders,
    validate_source_orders,
)
from rowproof.sources.scratch import materialize
from tests.helpers import (
    assert_same_rows,
    august_date,
    column,
    make_df,
    order_id,
    make_orders_df,
    rows,
    count_shuffled_rows,
    snapshots,
)

DEFECTS_MISSED_BY_RULES = ("AMOUNT_IN_CENTS", "STALE_DATE", "INVALID_CUSTOMER_ID")


def compute_auc(scores: dict[int, float], positives: set[int]) -> float:
    ranks = pd.Series(scores).rank()
    positive_ranks = ranks[ranks.index.isin(positives)]
    return (positive_ranks.mean() - (len(positive_ranks) + 1) / 2) / (
        len(ranks) - len(positive_ranks)
    )


def make_feed_amounts_df(spark, amounts: dict):
    invalid_records = [
        (feed, text)
        for feed in [*amounts, "no amounts"]
        for text in (None, "abc", "1e999")
    ]
    records = [
        (feed, str(amount)) for feed, values in amounts.items() for amount in values
    ]
    return make_df(spark, "feed STRING, amount STRING", records + invalid_records)


def sigma_clip_brute_force(amounts):
    values, iterations = [
        Fraction(amount) for amount in amounts if 0 < amount < 1e22
    ], 0
    total = len(values)
    while True:
        mean = sum(values) / len(values)
        variance = sum((amount - mean) ** 2 for amount in values) / len(values)
        inliers = [amount for amount in values if (amount - mean) ** 2 <= 9 * variance]
        if len(inliers) == len(values):
            return (
                len(values),
                total - len(values),
                iterations,
                float(mean),
                variance**0.5,
                mean + 3 * variance**0.5,
            )
        values, iterations = inliers, iterations + 1


def test_sigma_clipping_matches_exact_brute_force(spread_spark):
    rng = random.Random(2)
    amounts = {
        "long tail": [rng.lognormvariate(5, 1.5) for _ in range(1500)]
        + [1e21, 1e22, 0, -4],
        "doubling": [1.0] * 40 + [2.0**power for power in range(12)],
        "low outlier": [1e12 + rng.randrange(10**6) for _ in range(50)] + [0.01],
        "on the limit": [0.1] * 9 + [0.7],
        "equal": [0.1] * 70 + [9e9],
        None: [3.3],
    }
    expected = [
        (feed, *sigma_clip_brute_force(values)) for feed, values in amounts.items()
    ]
    assert_same_rows(
        rows(compute_clipped_limits(make_feed_amounts_df(spread_spark, amounts))),
        expected,
    )


def test_approx_quantiles_are_input_values_within_rank_tolerance(spread_spark):
    rng = random.Random(4)
    amounts = {
        "large": [round(rng.gauss(50, 90), 1) for _ in range(30_000)],
        "two": [-1.0, 0.0],
        None: [7.0],
    }
    estimated = rows(
        estimates.estimate_amount_quantiles(make_feed_amounts_df(spread_spark, amounts))
    )
    assert len(estimated) == len(amounts) * len(estimates.PERCENTILES)
    for feed, percentile, count, amount in estimated:
        values, target_rank, tolerance = (
            amounts[feed],
            count * percentile / 100,
            0.001 * count + 1,
        )
        assert count == len(values)
        assert amount in values
        assert sum(value < amount for value in values) <= target_rank + tolerance
        assert sum(value <= amount for value in values) >= target_rank - tolerance


def test_weekly_distinct_counts_deduplicate_keys_across_days(spark):
    records = [
        (day, day * 900 + i, {"customer_id": None})
        for day in (1, 7, 8)
        for i in range(8000)
    ]
    snapshots_df = snapshots(
        spark, *records, (20, 1, {"customer_id": ""}), (20, 1, {"customer_id": ""})
    )
    exact = [
        (8000, 8000, 0, 8000, 0),
        (8000, 8000, 0, 13_400, 0),
        (8000, 8000, 0, 8900, 0),
        (2, 1, 1, 1, 1),
    ]
    estimated = rows(
        estimates.estimate_distinct_keys(estimates.build_key_sketches(snapshots_df))
    )
    assert [day for day, *_ in estimated] == [august_date(day) for day in (1, 7, 8, 20)]
    assert [counts for _, *counts in estimated] == [
        pytest.approx(counts, rel=0.03) for counts in exact
    ]


def test_sampled_failure_rates_are_accurate_and_deterministic(spark, medium_data):
    failure_counts = dict(
        rows(rules.validation_summary(spark, medium_data), "rule_id", "failed_count")
    )
    estimated = rows(models.sampled_quality_estimate(spark, medium_data))
    assert len(estimated) == 9
    for rule_id, total, sample_size, _, rate in estimated:
        true_rate = failure_counts[rule_id] / total
        assert abs(sample_size - total / 10) <= 1.5 * total**0.5
        assert (
            abs(rate - true_rate)
            <= 5 * (true_rate * (1 - true_rate) / sample_size) ** 0.5
        )
    repartitioned_df = read_source_orders(spark, medium_data).repartition(5, "amount")
    assert (
        rows(estimates.estimate_failure_rates(repartitioned_df, STANDARD_POLICY.rules))
        == estimated
    )


def test_loaded_id_screen_has_no_false_negatives_and_few_false_positives(
    spark, medium_data
):
    loaded_ids = set(column(read_table(spark, medium_data, "loaded_clean"), "order_id"))
    results = dict(
        rows(
            models.approx_loaded_id_screen(spark, medium_data),
            "order_id",
            "maybe_loaded",
        )
    )
    candidate_ids = {
        order_id for order_id, maybe_loaded in results.items() if maybe_loaded
    }
    assert set() < loaded_ids & set(results) <= candidate_ids
    assert len(candidate_ids - loaded_ids) <= 0.01 * len(results)


def test_defect_scores_rank_held_out_rows_even_when_all_rules_pass(spark, medium_data):
    defective_rows = set(
        column(read_table(spark, medium_data, "planted_defects"), "row_num")
    )
    valid_rows = set(
        column(validate_source_orders(spark, medium_data).valid_rows(), "row_num")
    )
    scores = dict(
        rows(
            models.learned_defect_scores(spark, medium_data).where("held_out"),
            "row_num",
            "score",
        )
    )
    assert all(0 <= score <= 1 for score in scores.values())
    assert compute_auc(scores, defective_rows) > 0.93
    assert (
        compute_auc(
            {row_num: scores[row_num] for row_num in valid_rows & set(scores)},
            defective_rows,
        )
        > 0.88
    )


def test_defect_model_uses_only_training_labels_and_needs_both_classes(spark):
    features_df = materialize(
        defects.extract_defect_features(
            make_orders_df(spark, *[{}, {"amount": "90000"}] * 10, schema=FEED_SCHEMA)
        )
    )

    def train_and_score(*defective_rows):
        labels_df = make_df(
            spark,
            SCHEMAS["planted_defects"],
            [(row_num, "ANY") for row_num in defective_rows],
        )
        return dict(
            rows(
                defects.score(
                    defects.train(features_df.where("row_num < 10"), labels_df),
                    features_df,
                ),
                "row_num",
                "score",
            )
        )

    scores = train_and_score(3, 5, 7)
    assert scores[21] > scores[20]
    assert train_and_score(3, 5, 7, 7, 12, 14) == scores
    assert len(set(train_and_score(12).values())) == 1


def test_anomaly_scores_detect_defects_missed_by_rules(spark, medium_data):
    labels_df = read_table(spark, medium_data, "planted_defects")
    anomalous_rows = set(
        column(
            labels_df.where(col("defect_type").isin(*DEFECTS_MISSED_BY_RULES)),
            "row_num",
        )
    )
    assert (
        compute_auc(
            dict(rows(models.learned_anomaly_scores(spark, medium_data))),
            anomalous_rows,
        )
        > 0.95
    )


def test_each_anomalous_feature_increases_anomaly_score(spark):
    model = anomalies.fit_histograms(
        to_clean_schema(
            make_orders_df(spark, *[{}] * 30, {"amount": None, "order_date": "?"})
        )
    )
    test_df = make_orders_df(
        spark, {}, {"amount": "1e300"}, {"amount": "1e300", "customer_id": "guest"}
    )
    baseline, one_anomaly, two_anomalies = (
        score
        for _, score in rows(
            anomalies.score_anomalies(model, test_df), "row_num", "anomaly_score"
        )
    )
    assert 0 == baseline < one_anomaly < two_anomalies


def test_equally_frequent_values_score_equally_at_high_cardinality(spark):
    train_df = make_orders_df(
        spark, *[{"order_date": f"{year}-01-01"} for year in range(1000, 2027)]
    )
    model = anomalies.fit_histograms(to_clean_schema(train_df))
    test_df = make_orders_df(
        spark, *[{"order_date": f"{year}-01-01"} for year in (1000, 1500, 2026, 2027)]
    )
    scores = [
        score
        for _, score in rows(
            anomalies.score_anomalies(model, test_df), "row_num", "anomaly_score"
        )
    ]
    assert scores == [0, 0, 0, pytest.approx(math.log(2))]


def test_forecast_captures_trend_and_weekly_seasonality_despite_outages(spark):
    days = [date(2026, 1, 1) + timedelta(days=offset) for offset in range(98)]
    baseline = {
        day: (40 + offset // 4) * (1 if day.weekday() < 5 else 0.5)
        for offset, day in enumerate(days)
    }
    actual = baseline | {
        days[10]: 0,
        days[50]: 3,
        days[70]: 400,
        days[90]: 0,
        days[95]: 400,
    }
    records = [
        (datetime.combine(day, time.max),)
        for day, volume in actual.items()
        for _ in range(int(volume))
    ]
    batch_df = make_df(spark, "sent_at TIMESTAMP_NTZ", [*records, (None,)])
    model = VolumeModel.learn(batch_df, days[0], days[83])
    forecast = rows(detect_volume_anomalies(model, batch_df, days[84], days[97]))
    assert [expected for _, _, expected, _ in forecast] == pytest.approx(
        [baseline[day] for day in days[84:]], rel=0.05
    )
    assert [day for day, *_, alert in forecast if alert] == [days[90], days[95]]
    assert model == VolumeModel.learn(
        batch_df.where(to_date("sent_at") <= days[83]), days[0], days[83]
    )


def test_forecast_outperforms_mean_baseline_on_held_out_days(spark, medium_data):
    mean = (
        read_source_orders(spark, medium_data)
        .where(to_date("sent_at") < date(2026, 8, 1))
        .count()
        / 212
    )
    forecast = rows(
        models.learned_volume_forecast(spark, medium_data),
        "actual_records",
        "expected_records",
    )
    assert len(forecast) == 32
    error = sum(abs(actual - expected) for actual, expected in forecast)
    assert error < 0.5 * sum(abs(actual - mean) for actual, _ in forecast)


def find_matched_pairs(spark, records: list[dict]) -> set[tuple[int, int]]:
    clusters = defaultdict(list)
    for row_num, cluster_id in rows(
        match_records(make_df(spark, BATCH_SCHEMA, records)), "row_num", "cluster_id"
    ):
        clusters[cluster_id].append(row_num)
    return {pair for cluster in clusters.values() for pair in combinations(cluster, 2)}


def test_matching_finds_duplicates_with_typos_and_nulls_but_ignores_placeholder_ids(
    spark,
):
    originals = [
        order.asDict() for order in generate_valid_orders(spark, 4000).collect()
    ]
    for order in originals[3000:]:
        order["order_id"] = order_id(0)
    # Synthetic data entry errors that simulate an order being re-entered manually.
    mutations = [
        lambda order: {"order_id": order_id(order["row_num"] + 10**6)},
        lambda order: {"order_id": None, "amount": order["amount"].replace(".", ",")},
        lambda order: {
            "customer_id": order["customer_id"][:-1],
            "order_id": order["order_id"].lower(),
        },
        lambda order: {"order_date": "2062" + order["order_date"][4:]},
        lambda order: {
            "amount": None,
            "order_date": order["order_date"].replace("-", "/"),
        },
    ]
    duplicates = [
        {
            **order,
            **mutations[i % len(mutations)](order),
            "row_num": order["row_num"] + 10_000,
        }
        for i, order in enumerate(originals[:300])
    ]
    matched_pairs = find_matched_pairs(spark, originals + duplicates)
    expected_pairs = {
        (duplicate["row_num"] - 10_000, duplicate["row_num"])
        for duplicate in duplicates
    }
    assert len(matched_pairs & expected_pairs) >= 0.98 * max(
        len(expected_pairs), len(matched_pairs)
    )


def test_matching_handles_low_cardinality_amounts(spark):
    generated = generate_valid_orders(spark, 2000).collect()
    originals = [
        order.asDict() | {"amount": f"{order.row_num % 5}.99"} for order in generated
    ]
    duplicates = [
        order | {"row_num": order["row_num"] + 10_000} for order in originals[:150]
    ]
    for duplicate, field in zip(
        duplicates, ["customer_id", "order_date", "amount"] * 30
    ):
        duplicate[field] = None
    assert find_matched_pairs(spark, originals + duplicates) == {
        (duplicate["row_num"] - 10_000, duplicate["row_num"])
        for duplicate in duplicates
    }


def test_matching_finds_duplicates_with_typos_in_two_fields(spark, medium_data):
    rng = random.Random(3)

    def add_typo(text: str) -> str:
        """Simulate a typo by replacing, dropping or repeating one of the last four digits."""
        pos = rng.choice([pos for pos, char in enumerate(text) if char.isdigit()][-4:])
        new_digit = rng.choice("0123456789".replace(text[pos], ""))
        return (
            text[:pos]
            + rng.choice([new_digit, new_digit, "", text[pos] * 2])
            + text[pos + 1 :]
        )

    records = read_source_orders(spark, medium_data).toArrow().to_pylist()
    valid_df = (
        validate_source_orders(spark, medium_data)
        .valid_rows()
        .dropna(subset="order_id")
        .orderBy("row_num")
    )
    duplicates = [
        order
        | {field: add_typo(order[field]) for field in typo_fields}
        | {"row_num": order["row_num"] + 10**9}
        for order, typo_fields in zip(
            rng.sample(valid_df.toArrow().to_pylist(), 180),
            [*combinations(FIELDS, 2)] * 30,
        )
    ]
    matched_pairs = find_matched_pairs(spark, records + duplicates)
    true_positives = {
        duplicate["row_num"]
        for duplicate in duplicates
        if (duplicate["row_num"] - 10**9, duplicate["row_num"]) in matched_pairs
    }
    matched_duplicates = {row_num for _, row_num in matched_pairs if row_num > 10**9}
    assert len(true_positives) >= 0.9 * len(duplicates)
    assert len(true_positives) >= 0.98 * len(matched_duplicates)


def generate_near_duplicate_orders() -> list[dict]:
    """Generate synthetic orders that often share a date and amount, plus duplicates with up to two typos."""
    rng = random.Random(5)
    originals = [
        {
            "row_num": i + 2,
            "order_id": order_id(rng.randrange(10**9)),
            "customer_id": f"KÜND{rng.randrange(10**8):08}",
            "order_date": f"2026-03-{rng.randrange(10, 30)}",
            "amount": f"{rng.randrange(100, 130)}.50",
        }
        for i in range(1200)
    ]
    typo_fields = [(), ("order_id",), ("amount",), *combinations(FIELDS, 2)] * 10
    duplicates = [
        order
        | {field: order[field][:-1] for field in fields}
        | {"row_num": order["row_num"] + offset}
        for order, fields in zip(originals, typo_fields)
        for offset in (10_000, 20_000)
    ]
    return originals + duplicates


def test_matching_has_bounded_shuffle_and_is_independent_of_partitioning(
    spark, monkeypatch
):
    records = generate_near_duplicate_orders()
    matches = []
    batch_df = make_df(spark, BATCH_SCHEMA, records)
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: matches.extend(rows(match_records(batch_df)))
        )
        < 40 * len(records)
    )
    expected = [
        (row_num + offset, row_num, 3)
        for offset in (0, 10_000, 20_000)
        for row_num in range(2, 92)
    ]
    assert [row[:3] for row in matches] == expected
    assert "~order_id,~customer_id,order_date,amount" in {row[-1] for row in matches}

    for name, size in {
        "LARGEST_PAIRED_GROUP": 1,
        "ROWS_PER_SLICE": 1000,
        "LARGEST_UNDIVIDED_DAY": 5,
    }.items():
        monkeypatch.setattr(matching, name, size)
    assert_same_rows(rows(match_records(batch_df)), matches)


@pytest.mark.parametrize("tail", [0, 1, 3])
def test_near_match_rate_equals_brute_force_over_all_pairs(spark, tail):
    rng = random.Random(7)
    records = [
        (rng.choice([1, 2, None]), "".join(rng.choices("01é", k=rng.randint(1, 5))))
        for _ in range(150)
    ]

    def get_deletion_variants(text: str) -> set[str]:
        return {text[:pos] + text[pos + 1 :] for pos in range(len(text) + 1)}

    pairs = [
        (left, right)
        for left_day, left in records
        for right_day, right in records
        if left_day == right_day and left != right
    ]
    expected = (
        sum(
            len(get_deletion_variants(left) & get_deletion_variants(right))
            for left, right in pairs
        )
        + 1
    ) / (len(pairs) + 2)
    df = make_df(spark, "day INT, text STRING", records).withColumn("tail", lit(tail))
    assert matching._estimate_near_match_rate(df, 4) == pytest.approx(
        expected, rel=1e-12
    )
