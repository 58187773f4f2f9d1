"""Queries that build and reconcile the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import gold
from orderlake.operators.cleaning import fill_nulls
from orderlake.plans.bronze import load_order_files
from orderlake.plans.gold import compute_gold_totals, update_daily_revenue
from orderlake.plans.silver import refresh_silver
from orderlake.queries.common import (
    RUN_AT,
    create_lake_with_gold,
    create_lake_with_silver,
    stage_order_feed,
    silver_orders,
)
from orderlake.queries.silver import MERGED_SILVER_SQL, SILVER_SQL
from orderlake.scratch import materialize
from orderlake.sources.lake import Lake

# The enclosing statement must define a relation named ``silver``.
DAILY_REVENUE_SELECT_SQL = """
SELECT region, event_date, sum(total_price) AS revenue, count(*) AS order_count,
       CAST(sum(quantity) AS BIGINT) AS total_units_sold, avg(total_price) AS avg_order_value,
       max(total_price) AS max_order_value, min(total_price) AS min_order_value
FROM silver GROUP BY ALL
"""

DAILY_REVENUE_SQL = f"WITH silver AS ({SILVER_SQL}) {DAILY_REVENUE_SELECT_SQL}"


def gold_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write revenue, order count and units sold per region and day."""
    daily = gold.daily_revenue(silver_orders(spark, data_dir))
    return Lake.scratch(spark).daily_revenue.overwrite(daily)


TOP_PRODUCTS_SQL = f"""
SELECT *, CAST(dense_rank() OVER (PARTITION BY event_date ORDER BY round(revenue, 2) DESC)
               AS INTEGER) AS daily_rank
FROM (
    SELECT product_id, product_name, event_date, sum(total_price) AS revenue,
           CAST(sum(quantity) AS BIGINT) AS units_sold, count(*) AS order_count,
           avg(unit_price) AS avg_unit_price
    FROM ({SILVER_SQL}) GROUP BY ALL
)
QUALIFY daily_rank <= 10
"""


def gold_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each day's top 10 products by revenue, including ties."""
    products = gold.top_products(silver_orders(spark, data_dir))
    return Lake.scratch(spark).top_products.overwrite(products)


CUSTOMER_LTV_SQL = f"""
SELECT customer_id, region, sum(total_price) AS lifetime_value, count(*) AS total_orders,
       CAST(sum(quantity) AS BIGINT) AS total_units_purchased, avg(total_price) AS avg_order_value,
       min(event_date) AS first_order_date, max(event_date) AS last_order_date,
       CAST(last_order_date - first_order_date AS INTEGER) AS days_as_customer,
       total_orders / (days_as_customer / 30 + 1) AS orders_per_month
FROM ({SILVER_SQL}) GROUP BY customer_id, region
"""


def gold_customer_ltv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write lifetime value and order frequency per customer and region."""
    customers = gold.customer_ltv(silver_orders(spark, data_dir))
    return Lake.scratch(spark).customer_ltv.overwrite(customers)


REGIONAL_PERFORMANCE_SQL = f"""
SELECT region, sum(total_price) AS total_revenue, count(*) AS total_orders,
       count(customer_id) AS unique_customers, CAST(sum(quantity) AS BIGINT) AS total_units_sold,
       avg(total_price) AS avg_order_value, max(total_price) AS max_single_order,
       total_orders / unique_customers AS avg_orders_per_customer
FROM ({SILVER_SQL}) GROUP BY region
"""


def gold_regional_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all-time sales metrics per region."""
    regions = gold.regional_performance(silver_orders(spark, data_dir))
    return Lake.scratch(spark).regional_performance.overwrite(regions)


GOLD_TOTALS_SQL = f"""
SELECT table_name, row_count, CAST(coalesce(orders, 0) AS BIGINT) AS orders,
       coalesce(revenue, 0) AS revenue
FROM (
    SELECT 'daily_revenue', count(*), sum(order_count), sum(revenue) FROM ({DAILY_REVENUE_SQL})
    UNION ALL
    SELECT 'top_products', count(*), sum(order_count), sum(revenue) FROM ({TOP_PRODUCTS_SQL})
    UNION ALL
    SELECT 'customer_ltv', count(*), sum(total_orders), sum(lifetime_value)
    FROM ({CUSTOMER_LTV_SQL})
    UNION ALL
    SELECT 'regional_performance', count(*), sum(total_orders), sum(total_revenue)
    FROM ({REGIONAL_PERFORMANCE_SQL})
) AS totals (table_name, row_count, orders, revenue)
"""


def gold_refresh_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild all four gold tables from the silver table and return totals for each."""
    return compute_gold_totals(create_lake_with_gold(spark, data_dir))


RESTATEMENTS_SQL = f"""
WITH restated AS (
    SELECT region, event_date, count(*) AS order_count, sum(total_price) AS revenue
    FROM ({MERGED_SILVER_SQL}) GROUP BY ALL
)
SELECT coalesce(o.region, n.region) AS region, coalesce(o.event_date, n.event_date) AS event_date,
       coalesce(o.order_count, 0) AS old_orders, coalesce(n.order_count, 0) AS new_orders,
       coalesce(round(o.revenue, 2), 0) AS old_revenue,
       coalesce(round(n.revenue, 2), 0) AS new_revenue
FROM ({DAILY_REVENUE_SQL}) AS o
FULL JOIN restated AS n ON o.region = n.region AND o.event_date IS NOT DISTINCT FROM n.event_date
WHERE old_orders <> new_orders OR old_revenue <> new_revenue
"""


def daily_revenue_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge late-arriving orders and corrections, update daily revenue, and return the changes."""
    lake = create_lake_with_silver(spark, data_dir)
    previous_revenue = materialize(gold.daily_revenue(lake.silver.read()))
    lake.daily_revenue.overwrite(previous_revenue)
    bronze_batch = load_order_files(lake, stage_order_feed(spark, data_dir), RUN_AT)
    refresh_silver(lake, bronze_batch, RUN_AT)
    merged_ids = fill_nulls(bronze_batch).select("order_id").distinct()
    return gold.find_restatements(
        previous_revenue, update_daily_revenue(lake, merged_ids)
    )
