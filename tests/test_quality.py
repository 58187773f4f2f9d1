import random
from collections import Counter

import pytest
from pyspark.sql.functions import least, lit

from orderlake.operators import constraints, monitoring, quality, skew
from orderlake.operators.order_inspection import checklist_model, inspect_orders
from orderlake.plans import quality as jobs
from orderlake.queries import quality as queries
from orderlake.queries.common import silver_orders
from tests.rows import (
    DAY,
    NOON,
    day,
    noon_plus,
    order,
    orders,
    collect_records,
    table,
    values,
)


def collect_check_results(checks):
    return {
        row[0]: row[1:]
        for row in values(checks, "check_name", "failed_count", "status")
    }


def test_thresholds_are_strict_and_nulls_fail_only_null_checks(spark):
    rows = [order(f"O{n}") for n in range(83)]
    rows += [order(f"R{n}", region=None) for n in range(5)]
    rows += [order(f"Q{n}", quantity=None, total_price=7.0) for n in range(4)]
    rows += [order(None, region="europe")] * 4 + [order("twice", product_name="")] * 3
    rows += [order("wrong", total_price=10.000000000000002)]
    results = collect_check_results(quality.run_checks(orders(spark, *rows)))
    assert len(results) == 14
    assert results["null_check_region"] == (5, "FAIL")
    assert results["null_check_quantity"] == (4, "PASS")
    assert results["null_check_product_name"] == (0, "PASS")
    assert results["duplicate_orders"] == (2, "FAIL")
    assert results["price_consistency"] == (1, "FAIL")
    assert results["valid_region"] == (4, "PASS")


def test_empty_table_passes_all_checks(spark):
    (summary,) = collect_records(quality.summarize_quality(orders(spark)))
    assert (summary["dq_score"], summary["alert"], summary["avg_price"]) == (
        100,
        False,
        None,
    )
    assert {(check["failed_pct"], check["status"]) for check in summary["checks"]} == {
        (0, "PASS")
    }


def test_flags_price_outliers_and_non_positive_values(spark):
    normal_rows = [order(f"O{n}") for n in range(30)]
    silver = orders(
        spark, *normal_rows, order("bulk", quantity=500), order("refund", quantity=-1)
    )
    columns = ("order_id", "price_outlier", "non_positive")
    assert values(quality.anomalies(silver), *columns) == [
        ("bulk", True, False),
        ("refund", True, True),
    ]
    single_order_df = orders(spark, order("refund", quantity=-1))
    assert values(quality.anomalies(single_order_df), *columns) == [
        ("refund", False, True)
    ]


def test_identical_totals_are_not_outliers(spark):
    assert quality.anomalies(orders(spark, *[order(unit_price=0.1)] * 3)).count() == 0


def test_sampled_report_computes_outlier_bounds_from_sample(spark):
    sample = orders(spark, order("A", quantity=1), order("B", quantity=2))
    population = sample.union(orders(spark, order("C", quantity=50, region="nowhere")))
    summary = quality.summarize_quality(population, sample=sample)
    assert values(
        summary, "total_records", "sample_size", "anomaly_count", "dq_score"
    ) == [(3, 2, 1, 100)]


def test_reports_accumulate_and_reruns_are_idempotent(spark, lake):
    lake.silver.overwrite(orders(spark, order()))
    jobs.run_quality_report(lake, NOON)
    lake.silver.merge(orders(spark, order("B", region="Unknown Region")))
    for _ in range(2):
        jobs.run_quality_report(lake, noon_plus(days=1))
    passing, failing = collect_records(lake.dq_reports.read(), "report_id")
    assert (passing["report_id"], passing["alert"]) == (
        "dq_report_20240301_120000",
        False,
    )
    assert (failing["failed_checks"], len(failing["checks"])) == (["valid_region"], 14)
    assert values(lake.dq_alerts.read(), "message") == [
        "Data quality alert for silver.orders: score 92.9%, 0 anomalies."
    ]


def test_daily_reports_cover_each_ingestion_date_and_alert_only_on_failure(spark, lake):
    invalid_order = order("B", event_date=None, ingestion_timestamp=noon_plus(hours=12))
    lake.silver.overwrite(orders(spark, order("A"), invalid_order))
    assert values(jobs.run_daily_reports(lake), "ingestion_date", "failed_checks") == [
        (DAY, []),
        (day(1), ["null_check_event_date"]),
    ]
    assert values(lake.daily_alerts.read(), "report_id") == ["dq_daily_20240302"]


def test_sample_is_deterministic_and_representative(spark, data_dir):
    silver = silver_orders(spark, data_dir)
    population = collect_records(silver)
    sample = collect_records(queries.quality_sample(spark, data_dir), "order_id")
    assert 9500 <= len(sample) <= 10_500
    assert (
        collect_records(
            quality.sample_orders(silver.repartition(5, "region")), "order_id"
        )
        == sample
    )
    for key_fn in (lambda row: row["region"], lambda row: str(row["event_date"])[:7]):
        sample_counts = Counter(map(key_fn, sample))
        for key, count in Counter(map(key_fn, population)).items():
            assert sample_counts[key] / len(sample) == pytest.approx(
                count / len(population), abs=0.025
            )

    estimated = collect_records(
        queries.sampled_quality_checks(spark, data_dir), "check_name"
    )
    for estimate, exact in zip(
        estimated,
        collect_records(quality.run_checks(silver), "check_name"),
        strict=True,
    ):
        assert estimate["sample_rows"] == len(sample)
        assert estimate["failed_pct"] == pytest.approx(exact["failed_pct"], abs=2)


def test_loads_are_accepted_or_rejected_atomically(spark, lake):
    lake.checked_orders.add_constraints(constraints.ORDER_CONSTRAINTS)
    invalid_load = [
        order(order_id, ingestion_timestamp=noon_plus(minutes=2), quantity=quantity)
        for order_id, quantity in (("B", 1), ("C", None))
    ]
    incoming_df = orders(spark, order("A"), order("A"), *invalid_load)
    results = jobs.append_valid_loads(
        lake.checked_orders, incoming_df, "ingestion_timestamp"
    )
    assert values(results, "accepted", "positive_quantity", "stored_rows") == [
        (False, 1, 0),
        (True, 0, 2),
    ]
    assert values(lake.checked_orders.read(), "order_id") == ["A", "A"]


def test_valid_and_quarantined_orders_reconcile_with_silver(spark, lake):
    lake.silver.overwrite(
        orders(spark, order("A"), order("B", quantity=0), order("C", unit_price=None))
    )
    assert values(jobs.quarantine_orders(lake), "order_id", "broken_rules") == [
        ("B", ["positive_price", "positive_quantity"]),
        ("C", ["positive_price"]),
    ]
    assert values(lake.valid_orders.read(), "order_id") == ["A"]


def test_model_responses_are_parsed_leniently_and_failures_yield_null(spark):
    # These model responses are synthetic test data.
    responses = {
        "A": 'Sure:\n```json\n["too cheap"]\n```',
        "B": "[]",
        "C": "No idea [really].",
    }

    def stub_model(prompt, max_tokens):
        return next(
            response
            for key, response in responses.items()
            if f'"order_id":"{key}"' in prompt
        )

    inspected = inspect_orders(orders(spark, *map(order, "ABCD")), stub_model)
    assert [row["issues"] for row in collect_records(inspected, "order_id")] == [
        ["too cheap"],
        [],
        None,
        None,
    ]


def test_model_inspection_stores_report_and_alerts_above_five_issues(spark, lake):
    lake.silver.overwrite(
        orders(spark, order("fine"), *(order(f"O{n}", quantity=0) for n in range(5)))
    )
    jobs.run_quality_report(lake, NOON)
    at_threshold_report = jobs.run_model_inspection(lake, checklist_model, NOON)
    assert values(at_threshold_report, "sample_size", "anomaly_count", "alert") == [
        (6, 5, False)
    ]
    lake.silver.merge(orders(spark, order("future", event_date=day(1))))
    above_threshold_report = jobs.run_model_inspection(
        lake, checklist_model, noon_plus(hours=1)
    )
    assert values(above_threshold_report, "flagged_orders", "alert") == [(6, True)]
    assert (lake.dq_reports.read().count(), lake.dq_alerts.read().count()) == (3, 1)


def test_model_inspection_samples_about_100_orders(spark, small_data_dir):
    report = queries.llm_order_quality_review(spark, small_data_dir).first()
    assert 60 < report.sample_size < 140 < report.total_records
    assert report.unanswered_orders == 0


def test_column_profiles_have_exact_distinct_counts(spark):
    df = table(
        spark,
        "period date, big long, real double, at timestamp, text string, tags array<string>",
        [
            (None, 2**60, 0.0, NOON, "", ["a"]),
            (None, 2**60 + 1, -0.0, noon_plus(microseconds=1), None, ["a"]),
            (None, None, 3.0, None, None, []),
        ],
    )
    profile = monitoring.profile_columns(df, "period")
    assert values(
        profile, "column_name", "null_count", "distinct_count", "mean_value"
    ) == [
        ("at", 1, 2, None),
        ("big", 1, 2, 2.0**60),
        ("real", 0, 2, 1.0),
        ("tags", 0, 2, None),
        ("text", 2, 1, None),
    ]


def test_daily_reports_can_be_profiled(spark, small_data_dir):
    profile = queries.quality_report_profile(spark, small_data_dir)
    months = collect_records(profile.filter("column_name = 'total_records'"))
    total = sum(month["row_count"] * month["mean_value"] for month in months)
    assert total == pytest.approx(silver_orders(spark, small_data_dir).count())


def test_drift_matches_brute_force(spark, many_partitions):
    rng = random.Random(3)
    baseline = [rng.choice([5.0, rng.randrange(-100, 900) / 100]) for _ in range(300)]
    current = [rng.choice([5.0, rng.randrange(1500) / 100]) for _ in range(200)]
    rows = [order(unit_price=price, event_date=day(-1)) for price in baseline]
    rows += [order(unit_price=price) for price in current] + [order(event_date=None)]
    silver = orders(spark, *rows)

    def compute_proportion_diff(predicate):
        return abs(
            sum(map(predicate, baseline)) / 300 - sum(map(predicate, current)) / 200
        )

    prices = {*baseline, *current}
    ks_statistic = max(compute_proportion_diff(price.__ge__) for price in prices)
    total_variation = sum(compute_proportion_diff(price.__eq__) for price in prices) / 2
    numeric = monitoring.numeric_drift(silver, ["unit_price", "quantity"], DAY)
    assert values(numeric, *numeric.columns) == [
        ("quantity", 300, 200, 0.0, False),
        ("unit_price", 300, 200, pytest.approx(ks_statistic), True),
    ]
    categorical = monitoring.categorical_drift(silver, ["unit_price"], DAY)
    assert values(categorical, "distance") == [pytest.approx(total_variation)]


@pytest.mark.parametrize(
    "drift", [monitoring.numeric_drift, monitoring.categorical_drift]
)
def test_drift_is_null_when_a_period_is_empty(spark, drift):
    for rows in ([], [order()]):
        report = drift(orders(spark, *rows), ["quantity"], DAY)
        assert values(report, *report.columns) == [
            ("quantity", 0, len(rows), None, False)
        ]


def test_skew_is_flagged_strictly_above_twice_the_mean(spark):
    def make_orders_df(hot_key_count):
        other_rows = [order(event_date=day(n), customer_id=f"other{n}") for n in (1, 2)]
        return orders(spark, *other_rows, *[order(event_date=None)] * hot_key_count)

    assert (
        values(skew.measure_partition_skew(make_orders_df(4), "event_date"), "skewed")
        == [False] * 3
    )
    skewed_keys = skew.find_skewed_keys(make_orders_df(5), ["customer_id", "region"])
    assert values(skewed_keys, "key_value", "row_count", "share") == [("C1", 5, 5 / 7)]
    skewed_df = spark.range(100).repartitionById(4, least("id", lit(3)).cast("int"))
    skewed_partitions = values(
        skew.measure_physical_skew(skewed_df).filter("skewed"),
        "partition_id",
        "row_count",
    )
    assert skewed_partitions == [(3, 97)]
