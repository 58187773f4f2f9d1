"""Customer and product analytics that cannot be derived from the gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    trunc,
    try_divide,
    when,
    xxhash64,
)

from orderlake.functions.money import money_sum, round_to_cents
from orderlake.operators.ranking import top_n_per_group

#: 2**14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14


def distinct_customers(silver: DataFrame) -> DataFrame:
    """Aggregate orders, revenue and distinct customers by region, plus a null-region grand total.

    Distinct counts are not additive, so the grand total is also computed from the customer ids.
    """
    order_count = count("*")
    customer_count = count_distinct("customer_id")
    region_rollup = silver.rollup("region").agg(
        order_count.alias("total_orders"),
        money_sum("total_price").alias("total_revenue"),
        customer_count.alias("distinct_customers"),
        try_divide(order_count, customer_count).alias("avg_orders_per_customer"),
    )
    return region_rollup.filter(col("total_orders") > 0)


def build_daily_customer_sketches(silver: DataFrame) -> DataFrame:
    """Build a mergeable HyperLogLog sketch of customers for each region and day."""
    # Hash the ids because the sketch ignores empty strings, which are valid ids.
    customer_hash = when(col("customer_id").isNotNull(), xxhash64("customer_id"))
    return silver.groupBy("region", "event_date").agg(
        count("*").alias("order_count"),
        hll_sketch_agg(customer_hash, SKETCH_PRECISION).alias("customers"),
    )


def estimate_distinct_customers(
    sketches: DataFrame, period: str = "month"
) -> DataFrame:
    """Estimate distinct customers by region and week, month, quarter or year from daily sketches."""
    return sketches.groupBy(
        "region", trunc("event_date", period).alias(f"order_{period}")
    ).agg(
        F.sum("order_count").alias("order_count"),
        hll_sketch_estimate(hll_union_agg("customers")).alias("approx_customers"),
    )


def top_products_by_quarter(silver: DataFrame, n: int = 5) -> DataFrame:
    """Return the top ``n`` products by revenue per calendar quarter, ignoring product names."""
    sales = (
        silver.filter(col("event_date").isNotNull())
        .groupBy(trunc("event_date", "quarter").alias("quarter_start"), "product_id")
        .agg(
            money_sum("total_price").alias("revenue"),
            F.sum("quantity").alias("units_sold"),
        )
    )
    top_products = top_n_per_group(
        sales, ["quarter_start"], [round_to_cents("revenue").desc(), "product_id"], n
    )
    return top_products.select(
        "quarter_start", "position", "product_id", "revenue", "units_sold"
    )


def top_products_by_tier_and_region(enriched: DataFrame, n: int = 10) -> DataFrame:
    """Return the top ``n`` products by units sold per loyalty tier and region."""
    group_cols = ["loyalty_tier", "region"]
    sales = enriched.groupBy(*group_cols, "product_id").agg(
        F.sum("quantity").alias("units_sold"),
        count("*").alias("order_count"),
        money_sum("total_price").alias("revenue"),
    )
    top_products = top_n_per_group(
        sales, group_cols, [desc("units_sold"), "product_id"], n
    )
    return top_products.select(
        *group_cols, "position", "product_id", "units_sold", "order_count", "revenue"
    )


def revenue_by_tier_and_country(enriched: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and distinct customers by loyalty tier and country."""
    segments = enriched.groupBy("loyalty_tier", "country").agg(
        money_sum("total_price").alias("revenue"),
        count("*").alias("order_count"),
        count_distinct("customer_id").alias("customers"),
    )
    return segments.withColumn("avg_order_value", col("revenue") / col("order_count"))
