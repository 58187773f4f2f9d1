"""Property-based tests of pipeline invariants on small tables with many duplicate keys."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col

from orderlake.operators import gold
from orderlake.operators.cleaning import FILL_VALUES, clean_orders
from orderlake.operators.merge import upsert
from orderlake.schemas import ORDER
from tests.rows import DAY, NOON, day, noon_plus, orders, collect_records

texts = st.sampled_from([None, "", "a", "A", "é", "UNKNOWN"])
prices = st.sampled_from([None, 0.0, 0.1, -2.5, 19.99])
delivery = st.fixed_dictionaries(
    {
        **dict.fromkeys(
            ["order_id", "customer_id", "product_id", "product_name", "region"], texts
        ),
        "quantity": st.sampled_from([None, 0, -1, 3]),
        "unit_price": prices,
        "total_price": prices,
        "order_timestamp": st.sampled_from([None, NOON]),
        "event_date": st.sampled_from([None, DAY, day(1)]),
        "ingestion_timestamp": st.sampled_from([NOON, noon_plus(minutes=2)]),
    }
)

given_deliveries = given(deliveries=st.lists(delivery, min_size=8, max_size=30))
fast_settings = settings(
    max_examples=6,
    deadline=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)


@fast_settings
@given_deliveries
def test_cleaning_matches_brute_force_and_is_idempotent(spark, deliveries):
    filled = [
        {
            name: FILL_VALUES.get(name) if row[name] is None else row[name]
            for name in ORDER.names
        }
        for row in deliveries
    ]
    filled.sort(
        key=lambda row: [(value is None, value) for value in row.values()], reverse=True
    )
    filled.sort(key=lambda row: row["ingestion_timestamp"])
    latest_by_id = {
        r["order_id"]: {**r, "total_price": r["quantity"] * r["unit_price"]}
        for r in filled
    }
    expected = [latest_by_id[order_id] for order_id in sorted(latest_by_id)]

    silver = clean_orders(orders(spark, *deliveries))
    assert (
        collect_records(silver, "order_id")
        == collect_records(clean_orders(silver), "order_id")
        == expected
    )


@fast_settings
@given_deliveries
def test_out_of_order_upsert_matches_single_batch_cleaning(spark, deliveries):
    bronze = orders(spark, *deliveries)
    is_early = col("ingestion_timestamp") == NOON
    early = clean_orders(bronze.filter(is_early))
    late = clean_orders(bronze.filter(~is_early))
    merged = upsert(late, early, ["order_id"], newer_by="ingestion_timestamp")
    assert collect_records(merged, "order_id") == collect_records(
        clean_orders(bronze), "order_id"
    )


@fast_settings
@given_deliveries
def test_gold_revenue_reconciles_with_silver(spark, deliveries):
    silver = clean_orders(orders(spark, *deliveries))
    revenue = sum(row["total_price"] for row in collect_records(silver))
    for build, column in (
        (gold.daily_revenue, "revenue"),
        (gold.customer_ltv, "lifetime_value"),
        (gold.regional_performance, "total_revenue"),
    ):
        assert sum(
            row[column] for row in collect_records(build(silver))
        ) == pytest.approx(revenue)
