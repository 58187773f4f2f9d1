"""Queries behind the dashboard and the assistant's lookups."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlake.operators import access, gold, serving
from orderlake.plans import dashboard
from orderlake.queries.common import (
    create_lake_with_gold,
    create_lake_with_silver,
    silver_orders,
)
from orderlake.queries.gold import (
    CUSTOMER_LTV_SQL,
    DAILY_REVENUE_SQL,
    REGIONAL_PERFORMANCE_SQL,
    TOP_PRODUCTS_SQL,
    gold_daily_revenue,
    gold_regional_performance,
)
from orderlake.sources.inputs import read_input

SALES_VIEWS_SQL = f"""
WITH regional AS ({REGIONAL_PERFORMANCE_SQL})
SELECT 'sales_total_revenue' AS view_name, CAST(1 AS BIGINT) AS position, NULL AS label,
       NULL AS product_name, NULL AS event_date, sum(total_revenue) AS revenue,
       CAST(sum(total_orders) AS BIGINT) AS orders, NULL AS units,
       CAST(sum(unique_customers) AS BIGINT) AS unique_customers, NULL AS avg_order_value
FROM regional
UNION ALL
SELECT 'sales_regional_performance',
       row_number() OVER (ORDER BY round(total_revenue, 2) DESC, region), region, NULL, NULL,
       total_revenue, total_orders, total_units_sold, unique_customers, avg_order_value
FROM regional
UNION ALL
SELECT 'sales_daily_revenue', row_number() OVER (ORDER BY event_date DESC, region), region, NULL,
       event_date, revenue, order_count, total_units_sold, NULL, avg_order_value
FROM ({DAILY_REVENUE_SQL})
UNION ALL
SELECT 'sales_top_products',
       row_number() OVER (ORDER BY round(revenue, 2) DESC, product_id, product_name, event_date)
           AS n, product_id, product_name, NULL, revenue, order_count, units_sold, NULL, NULL
FROM ({TOP_PRODUCTS_SQL}) QUALIFY n <= 20
UNION ALL
SELECT 'sales_customer_ltv',
       row_number() OVER (ORDER BY round(lifetime_value, 2) DESC, customer_id, region) AS n,
       customer_id, NULL, NULL, lifetime_value, total_orders, total_units_purchased, NULL,
       avg_order_value
FROM ({CUSTOMER_LTV_SQL}) QUALIFY n <= 20
"""


def publish_sales_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five dashboard views and return their union in a common schema."""
    lake = create_lake_with_gold(spark, data_dir)
    dashboard.publish_views(lake)
    view_specs = {
        "sales_total_revenue": (
            lambda totals: totals.withColumn("position", lit(1).cast("long")),
            ["total_revenue AS revenue", "total_orders AS orders", "unique_customers"],
        ),
        "sales_regional_performance": (
            serving.regional_ranking,
            ["region AS label", "total_revenue AS revenue", "total_orders AS orders"]
            + ["total_units_sold AS units", "unique_customers", "avg_order_value"],
        ),
        "sales_daily_revenue": (
            serving.daily_listing,
            ["region AS label", "event_date", "revenue", "order_count AS orders"]
            + ["total_units_sold AS units", "avg_order_value"],
        ),
        "sales_top_products": (
            serving.best_product_days,
            ["product_id AS label", "product_name", "revenue", "order_count AS orders"]
            + ["units_sold AS units"],
        ),
        "sales_customer_ltv": (
            serving.best_customers,
            [
                "customer_id AS label",
                "lifetime_value AS revenue",
                "total_orders AS orders",
            ]
            + ["total_units_purchased AS units", "avg_order_value"],
        ),
    }
    views = (
        add_position(lake.view(name)).selectExpr(
            f"'{name}' AS view_name", "position", *columns
        )
        for name, (add_position, columns) in view_specs.items()
    )
    unioned = functools.reduce(
        lambda a, b: a.unionByName(b, allowMissingColumns=True), views
    )
    metric_columns = [
        "revenue",
        "orders",
        "units",
        "unique_customers",
        "avg_order_value",
    ]
    return unioned.select(
        "view_name", "position", "label", "product_name", "event_date", *metric_columns
    )


DASHBOARD_DATASETS_SQL = f"""
WITH views AS ({SALES_VIEWS_SQL})
SELECT 'totals' AS dataset, position, label, revenue, orders
FROM views WHERE view_name = 'sales_total_revenue'
UNION ALL
SELECT 'regions', position, label, revenue, orders
FROM views WHERE view_name = 'sales_regional_performance'
UNION ALL
SELECT 'products', position, product_name, revenue, NULL
FROM views WHERE view_name = 'sales_top_products' AND position <= 10
"""


def dashboard_datasets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard's saved datasets: totals, regions and the top 10 product-days."""
    lake = create_lake_with_gold(
        spark, data_dir, "regional_performance", "top_products"
    )
    return dashboard.union_datasets(lake)


REGION_DAY_REVENUE_SQL = f"""
SELECT region, event_date, revenue, order_count,
       row_number() OVER (ORDER BY event_date DESC, region) AS position
FROM ({DAILY_REVENUE_SQL})
"""


def revenue_by_region_day_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query revenue and order counts per region and day with Spark SQL, newest first."""
    query = """
        SELECT region, event_date, sum(total_price) AS revenue, count(*) AS order_count
        FROM silver_orders GROUP BY ALL
    """
    silver = create_lake_with_silver(spark, data_dir).silver.read()
    return serving.daily_listing(dashboard.ask(silver, query))


REVENUE_TREND_SQL = f"""
SELECT event_date, sum(revenue) AS total_revenue,
       row_number() OVER (ORDER BY event_date NULLS FIRST) AS position
FROM ({DAILY_REVENUE_SQL}) GROUP BY event_date
"""


def revenue_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total revenue per day, oldest first."""
    return serving.revenue_trend(gold.daily_revenue(silver_orders(spark, data_dir)))


REVENUE_SHARE_SQL = f"""
SELECT region, total_revenue,
       CASE WHEN round(sum(total_revenue) OVER (), 2) <> 0
            THEN round(100 * total_revenue / sum(total_revenue) OVER (), 1) END AS share_pct
FROM ({REGIONAL_PERFORMANCE_SQL})
"""


def revenue_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each region's percentage of total revenue."""
    return serving.compute_revenue_share(gold_regional_performance(spark, data_dir))


MONTHLY_REVENUE_SQL = f"""
WITH months AS (
    SELECT region, CAST(date_trunc('month', event_date) AS DATE) AS order_month,
           sum(revenue) AS revenue, CAST(sum(order_count) AS BIGINT) AS order_count
    FROM ({DAILY_REVENUE_SQL}) WHERE event_date IS NOT NULL GROUP BY ALL
)
SELECT this.*, previous.revenue AS previous_revenue
FROM months AS this LEFT JOIN months AS previous
    ON previous.region = this.region AND previous.order_month + INTERVAL 1 MONTH = this.order_month
"""


def monthly_region_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per region and calendar month, with the previous month's revenue."""
    return serving.aggregate_monthly_revenue(
        gold.daily_revenue(silver_orders(spark, data_dir))
    )


RECENT_REVENUE_SQL = f"""
SELECT scope, row_number() OVER (PARTITION BY scope ORDER BY event_date DESC, region) AS position,
       region, event_date, revenue, order_count
FROM (SELECT unnest(['all', 'region']) AS scope, * FROM ({DAILY_REVENUE_SQL}))
WHERE scope = 'all' OR region = 'North America'
QUALIFY position <= 30
"""


def recent_region_revenue(
    spark: SparkSession, data_dir: str, region: str = "North America"
) -> DataFrame:
    """Return the latest 30 daily revenue rows overall and the latest 30 for ``region``."""
    daily = gold_daily_revenue(spark, data_dir)
    all_regions = serving.get_recent_revenue(daily).select(
        lit("all").alias("scope"), "*"
    )
    single_region = serving.get_recent_revenue(daily, region).select(
        lit("region").alias("scope"), "*"
    )
    return all_regions.unionByName(single_region)


RECENT_TOP_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY event_date DESC, daily_rank, product_id, product_name)
           AS position, product_name, revenue, units_sold, order_count, event_date
FROM ({TOP_PRODUCTS_SQL}) QUALIFY position <= 300
"""


def recent_top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top-ranked products for the most recent days."""
    return serving.recent_top_products(
        gold.top_products(silver_orders(spark, data_dir))
    )


TOP_CUSTOMERS_SQL = f"""
SELECT row_number() OVER (ORDER BY round(lifetime_value, 2) DESC, customer_id, region) AS position,
       customer_id, lifetime_value, total_orders, avg_order_value
FROM ({CUSTOMER_LTV_SQL}) QUALIFY position <= 100
"""


def top_customer_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 customer-region pairs by lifetime value."""
    return serving.summarize_top_customers(
        gold.customer_ltv(silver_orders(spark, data_dir))
    )


GRANTED_REVENUE_SQL = f"""
SELECT * FROM (SELECT DISTINCT user_id, region FROM region_grants)
JOIN ({DAILY_REVENUE_SQL}) USING (region)
"""


def daily_revenue_by_grant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily revenue for the regions each user has been granted access to."""
    daily = gold.daily_revenue(silver_orders(spark, data_dir))
    return access.join_user_grants(daily, read_input(spark, data_dir, "region_grants"))
