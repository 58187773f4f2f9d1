"""Queries on customers and products, computed from silver orders."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import analysis, rolling
from orderlake.operators.configured import STANDARD_AGGREGATIONS, Aggregation
from orderlake.queries.common import silver_orders
from orderlake.queries.silver import SILVER_SQL
from orderlake.sources.lake import Lake

REPORT_DATE = date(2024, 6, 30)

DISTINCT_CUSTOMERS_SQL = f"""
SELECT region, count(*) AS total_orders, sum(total_price) AS total_revenue,
       count(DISTINCT customer_id) AS distinct_customers,
       total_orders / distinct_customers AS avg_orders_per_customer
FROM ({SILVER_SQL}) GROUP BY ROLLUP (region) HAVING count(*) > 0
"""


def regional_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact distinct customer counts per region and overall."""
    return analysis.distinct_customers(silver_orders(spark, data_dir))


def approx_distinct_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per region and day, then estimate monthly distinct customers from them."""
    sketches = analysis.build_daily_customer_sketches(silver_orders(spark, data_dir))
    return analysis.estimate_distinct_customers(
        Lake.scratch(spark).customer_sketches.overwrite(sketches)
    )


ALL_TIME_TOP_PRODUCTS_SQL = f"""
SELECT row_number() OVER (ORDER BY round(sum(total_price), 2) DESC, product_id, product_name)
           AS position,
       product_id, product_name, sum(total_price) AS revenue,
       CAST(sum(quantity) AS BIGINT) AS units_sold
FROM ({SILVER_SQL}) GROUP BY product_id, product_name QUALIFY position <= 10
"""


def top_products_all_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by all-time revenue."""
    aggregation = Aggregation.from_config(STANDARD_AGGREGATIONS["top_products"])
    return aggregation.apply(silver_orders(spark, data_dir))


CUSTOMER_VALUE_SQL = f"""
SELECT customer_id, sum(total_price) AS lifetime_value, count(*) AS order_count,
       coalesce(sum(total_price) FILTER (recent), 0) AS value_90_days,
       count(*) FILTER (recent) AS orders_90_days
FROM (SELECT *, DATE '{REPORT_DATE}' - event_date BETWEEN 0 AND 89 AS recent FROM ({SILVER_SQL}))
GROUP BY customer_id
"""


def customer_value_90_days(
    spark: SparkSession, data_dir: str, report_date: date = REPORT_DATE
) -> DataFrame:
    """Return each customer's lifetime value and spend in the 90 days ending on the report date."""
    aggregation = Aggregation.from_config(STANDARD_AGGREGATIONS["customer_value"])
    return aggregation.apply(silver_orders(spark, data_dir), report_date)


ROLLING_ROWS_SQL = f"""
SELECT order_id, customer_id, event_date, count(*) OVER frame AS rolling_orders,
       round(sum(total_price) OVER frame, 2) AS rolling_value
FROM ({SILVER_SQL})
WINDOW frame AS (PARTITION BY customer_id ORDER BY event_date NULLS FIRST, order_id
                 ROWS 90 PRECEDING)
"""


def rolling_value_by_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's rolling spend over each order and their 90 preceding orders."""
    return rolling.rolling_value_by_rows(silver_orders(spark, data_dir))


ROLLING_DAYS_SQL = f"""
SELECT order_id, customer_id, event_date,
       if(event_date IS NULL, NULL, count(*) OVER frame) AS rolling_orders,
       if(event_date IS NULL, NULL, round(sum(total_price) OVER frame, 2)) AS rolling_value
FROM ({SILVER_SQL})
WINDOW frame AS (PARTITION BY customer_id ORDER BY event_date RANGE INTERVAL 89 DAYS PRECEDING)
"""


def rolling_value_by_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer's rolling spend over the 90 days ending on each order's date."""
    return rolling.rolling_value_by_days(silver_orders(spark, data_dir))


QUARTERLY_TOP_PRODUCTS_SQL = f"""
SELECT quarter_start,
       row_number() OVER (PARTITION BY quarter_start
                          ORDER BY round(sum(total_price), 2) DESC, product_id) AS position,
       product_id, sum(total_price) AS revenue, CAST(sum(quantity) AS BIGINT) AS units_sold
FROM (
    SELECT *, CAST(date_trunc('quarter', event_date) AS DATE) AS quarter_start FROM ({SILVER_SQL})
)
WHERE quarter_start IS NOT NULL
GROUP BY quarter_start, product_id QUALIFY position <= 5
"""


def top_products_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 5 products by revenue in each calendar quarter."""
    return analysis.top_products_by_quarter(silver_orders(spark, data_dir))
