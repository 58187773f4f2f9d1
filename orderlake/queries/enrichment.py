"""Queries on orders enriched with customer attributes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake.operators import access, analysis, enrichment
from orderlake.plans.enrichment import refresh_enriched
from orderlake.queries.common import create_lake_with_silver
from orderlake.queries.silver import SILVER_SQL
from orderlake.sources.inputs import read_input
from orderlake.sources.lake import Lake


def _build_enriched_orders(
    spark: SparkSession, data_dir: str, *customer_columns: str
) -> DataFrame:
    """Enrich orders with ``customer_columns`` (all by default) without writing the result."""
    customers = read_input(spark, data_dir, "customer_accounts")
    if customer_columns:
        customers = customers.select("customer_id", *customer_columns)
    return enrichment.enrich_with_customers(
        create_lake_with_silver(spark, data_dir).silver.read(), customers
    )


ENRICHED_ORDERS_SQL = f"""
SELECT o.order_id, o.customer_id, coalesce(customer_name, 'Unknown') AS customer_name,
       coalesce(email, 'unknown@unknown.com') AS email,
       coalesce(loyalty_tier, 'Standard') AS loyalty_tier, registration_date,
       coalesce(country, 'Unknown') AS country, coalesce(city, 'Unknown') AS city,
       o.* EXCLUDE (order_id, customer_id)
FROM ({SILVER_SQL}) AS o LEFT JOIN customer_accounts AS c ON o.customer_id = c.customer_id
"""


def enrich_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every silver order with customer attributes and write the result."""
    customers = read_input(spark, data_dir, "customer_accounts")
    return refresh_enriched(create_lake_with_silver(spark, data_dir), customers)


MATCH_METRICS_SQL = f"""
SELECT unnest(['total_orders', 'matched_customers', 'unmatched_customers', 'match_rate'])
           AS metric_name,
       unnest([total, named, total - named, if(total = 0, 0, 100 * named / total)]) AS metric_value
FROM (
    SELECT count(*) AS total, count(*) FILTER (customer_name <> 'Unknown') AS named
    FROM ({ENRICHED_ORDERS_SQL})
)
"""


def enrichment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write match metrics for the order-to-customer join."""
    metrics = enrichment.compute_match_metrics(
        _build_enriched_orders(spark, data_dir, "customer_name")
    )
    return Lake.scratch(spark).enrichment_metrics.overwrite(metrics)


MASKED_ORDERS_SQL = rf"""
SELECT * REPLACE (
    customer_id.regexp_replace('\p{{Lu}}', 'X', 'g').regexp_replace('\p{{Ll}}', 'x', 'g')
               .regexp_replace('\p{{Nd}}', 'n', 'g') AS customer_id)
FROM ({ENRICHED_ORDERS_SQL})
"""


def masked_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enriched orders with the customer id masked."""
    return access.mask_columns(_build_enriched_orders(spark, data_dir), ["customer_id"])


TIER_TOP_PRODUCTS_SQL = f"""
SELECT loyalty_tier, region,
       row_number() OVER (PARTITION BY loyalty_tier, region
                          ORDER BY sum(quantity) DESC, product_id) AS position,
       product_id, CAST(sum(quantity) AS BIGINT) AS units_sold, count(*) AS order_count,
       sum(total_price) AS revenue
FROM ({ENRICHED_ORDERS_SQL}) GROUP BY loyalty_tier, region, product_id
QUALIFY position <= 10
"""


def top_products_by_tier_and_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 products by units sold per loyalty tier and region."""
    return analysis.top_products_by_tier_and_region(
        _build_enriched_orders(spark, data_dir, "loyalty_tier")
    )


TIER_COUNTRY_REVENUE_SQL = f"""
SELECT loyalty_tier, country, sum(total_price) AS revenue, count(*) AS order_count,
       count(DISTINCT customer_id) AS customers, avg(total_price) AS avg_order_value
FROM ({ENRICHED_ORDERS_SQL}) GROUP BY ALL
"""


def revenue_by_tier_and_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate revenue by customer loyalty tier and country."""
    enriched = _build_enriched_orders(spark, data_dir, "loyalty_tier", "country")
    return analysis.revenue_by_tier_and_country(enriched)
