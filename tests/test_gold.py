from datetime import date

import pytest

from orderlake.operators import analysis, gold, serving
from orderlake.operators.configured import STANDARD_AGGREGATIONS, Aggregation
from orderlake.plans import dashboard
from orderlake.plans.gold import compute_gold_totals, refresh_gold, update_daily_revenue
from orderlake.queries.analysis import approx_distinct_customers
from orderlake.queries.silver import SILVER_SQL
from tests.compare import run_sql
from tests.rows import DAY, day, order, orders, collect_records, values


def test_offsetting_amounts_sum_to_zero_and_null_dates_form_one_group(spark):
    silver_df = orders(
        spark, *(order(unit_price=p, event_date=None) for p in (0.1, 0.2, -0.3))
    )
    daily_df = gold.daily_revenue(silver_df)
    assert values(daily_df, "event_date", "revenue", "avg_order_value") == [
        (None, 0.0, 0.0)
    ]


def test_products_with_equal_rounded_revenue_share_a_rank(spark):
    prices = [100.3, 100.1 + 0.2, *range(10, 20)]
    silver_df = orders(
        spark, *(order(product_id=f"P{n}", unit_price=p) for n, p in enumerate(prices))
    )
    assert values(gold.top_products(silver_df), "daily_rank") == [1, *range(1, 11)]


def test_order_frequency(spark):
    silver_df = orders(
        spark,
        order(),
        order(event_date=day(30)),
        order(customer_id="X", event_date=None),
    )
    metrics = values(
        gold.customer_ltv(silver_df),
        "customer_id",
        "days_as_customer",
        "orders_per_month",
    )
    assert metrics == [("C1", 30, 1.0), ("X", None, None)]


def test_per_order_and_distinct_customer_counts(spark):
    silver_df = orders(spark, order(), order(), order(region="Africa"))
    assert values(gold.regional_performance(silver_df), "unique_customers") == [1, 2]
    assert values(gold.regional_performance(silver_df, True), "unique_customers") == [
        1,
        1,
    ]
    distinct_counts = values(
        analysis.distinct_customers(silver_df),
        "region",
        "total_orders",
        "distinct_customers",
    )
    assert distinct_counts == [("Africa", 1, 1), ("Europe", 2, 1), (None, 3, 1)]
    assert analysis.distinct_customers(orders(spark)).count() == 0


def test_sketches_count_a_customer_once_per_month_even_with_an_empty_id(spark):
    silver_df = orders(spark, order(), order(event_date=day(1)), order(customer_id=""))
    estimate_df = analysis.estimate_distinct_customers(
        analysis.build_daily_customer_sketches(silver_df)
    )
    assert values(estimate_df, "order_month", "order_count", "approx_customers") == [
        (DAY, 3, 2)
    ]


def test_approx_distinct_customers_is_close_to_exact_count(spark, data_dir):
    exact_counts = run_sql(
        f"""SELECT region, CAST(date_trunc('month', event_date) AS DATE) AS order_month,
                   count(*) AS orders, count(DISTINCT customer_id) AS customers
            FROM ({SILVER_SQL}) GROUP BY ALL ORDER BY ALL""",
        data_dir,
    )
    estimates = collect_records(
        approx_distinct_customers(spark, data_dir), "region", "order_month"
    )
    for estimate, exact in zip(estimates, exact_counts.to_pylist(), strict=True):
        assert estimate["order_count"] == exact["orders"]
        assert estimate["approx_customers"] == pytest.approx(
            exact["customers"], rel=0.05, abs=2
        )


def test_configured_window_bounds_are_inclusive(spark):
    silver_df = orders(
        spark,
        *(order(event_date=day(n)) for n in (-90, -89, 0, 1)),
        order(event_date=None),
    )
    aggregation = Aggregation.from_config(STANDARD_AGGREGATIONS["customer_value"])
    assert tuple(aggregation.apply(silver_df, DAY).first()) == ("C1", 50.0, 5, 20.0, 2)
    assert tuple(aggregation.apply(silver_df, day(900)).first()) == (
        "C1",
        50.0,
        5,
        0.0,
        0,
    )
    with pytest.raises(ValueError, match="report date"):
        aggregation.apply(silver_df)


def test_configured_daily_revenue_matches_gold_table(spark):
    silver_df = orders(
        spark, order(), order(quantity=3), order(region="Africa", event_date=None)
    )
    configured_df = Aggregation.from_config(
        STANDARD_AGGREGATIONS["daily_revenue"]
    ).apply(silver_df)
    columns = configured_df.columns
    assert values(configured_df, *columns) == values(
        gold.daily_revenue(silver_df), *columns
    )


def test_revenue_shares_are_null_when_total_rounds_to_zero(spark):
    def compute_shares(*prices):
        silver_df = orders(spark, *(order(region=str(p), unit_price=p) for p in prices))
        return values(
            serving.compute_revenue_share(gold.regional_performance(silver_df)),
            "share_pct",
        )

    assert compute_shares(17.0, -1.0) == [-6.3, 106.3]
    assert compute_shares(5.0, -5.001) == [None, None]


def test_listings_sort_null_dates_as_oldest_and_region_filter_prevents_sql_injection(
    spark,
):
    sql_injection = "x' OR '1'='1"
    silver_df = orders(
        spark,
        order(event_date=None),
        order(),
        order(event_date=day(1), region=sql_injection),
    )
    daily_df = gold.daily_revenue(silver_df)
    descending = values(serving.daily_listing(daily_df), "position", "event_date")
    ascending = values(
        serving.daily_listing(daily_df, newest_first=False), "position", "event_date"
    )
    assert descending == [(1, day(1)), (2, DAY), (3, None)]
    assert ascending == [(1, None), (2, DAY), (3, day(1))]
    assert values(serving.get_recent_revenue(daily_df, sql_injection), "region") == [
        sql_injection
    ]
    result_df = dashboard.ask(
        silver_df, "SELECT region FROM silver_orders WHERE region = :r", r=sql_injection
    )
    assert values(result_df, "region") == [sql_injection]


def test_previous_revenue_uses_only_the_preceding_calendar_month(spark):
    silver_df = orders(
        spark, *(order(event_date=date(2024, m, 9), quantity=m) for m in (1, 2, 4))
    )
    monthly_df = serving.aggregate_monthly_revenue(gold.daily_revenue(silver_df))
    assert values(monthly_df, "revenue", "previous_revenue") == [
        (10, None),
        (20, 10),
        (40, None),
    ]


def test_views_reflect_later_refreshes_and_can_be_republished(spark, lake):
    lake.silver.overwrite(orders(spark))
    refresh_gold(lake)
    assert set(values(compute_gold_totals(lake), "row_count", "orders", "revenue")) == {
        (0, 0, 0.0)
    }
    dashboard.publish_views(lake)
    assert tuple(lake.view("sales_total_revenue").first()) == (None, None, None)

    lake.silver.merge(
        orders(spark, order("A"), order("B", region="Africa", quantity=2))
    )
    refresh_gold(lake)
    assert tuple(lake.view("sales_total_revenue").first()) == (30.0, 2, 2)
    assert spark.table("gold_daily_revenue").count() == 2
    dashboard.publish_views(lake)
    regions = lake.view("sales_regional_performance").collect()
    assert [row.region for row in regions] == ["Africa", "Europe"]
    assert values(dashboard.union_datasets(lake, ["totals"]), "dataset", "revenue") == [
        ("totals", 30.0)
    ]


def test_incremental_daily_revenue_matches_full_rebuild(spark, lake):
    initial_orders = [
        order("A"),
        order("B", event_date=None),
        order("C", event_date=day(5)),
        order("D", quantity=9),
    ]
    lake.silver.overwrite(orders(spark, *initial_orders))
    before = collect_records(update_daily_revenue(lake, orders(spark)), "event_date")
    assert [row["event_date"] for row in before] == [DAY, day(5), None]

    corrections_df = orders(
        spark, order("B", event_date=day(1)), order("D", region="Africa")
    )
    lake.silver.merge(corrections_df)
    updated = collect_records(
        update_daily_revenue(lake, corrections_df), "region", "event_date"
    )
    assert updated == collect_records(
        gold.daily_revenue(lake.silver.read()), "region", "event_date"
    )
