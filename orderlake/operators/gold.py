"""Gold-layer business tables, aggregated from silver orders.

All use partial aggregation before the shuffle, so a hot region, day or customer does not cause
skew. The tables are stored unsorted; :mod:`.serving` sorts results for presentation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    datediff,
    dense_rank,
    try_divide,
    zeroifnull,
)

from orderlake.functions.money import money_mean, money_sum, round_to_cents


def daily_revenue(silver: DataFrame) -> DataFrame:
    """Aggregate revenue, orders and units by region and day."""
    return silver.groupBy("region", "event_date").agg(
        money_sum("total_price").alias("revenue"),
        count("*").alias("order_count"),
        F.sum("quantity").alias("total_units_sold"),
        money_mean("total_price").alias("avg_order_value"),
        F.max("total_price").alias("max_order_value"),
        F.min("total_price").alias("min_order_value"),
    )


def aggregate_daily_product_sales(silver: DataFrame) -> DataFrame:
    """Aggregate sales by product and day. A renamed product gets one row per name."""
    return silver.groupBy("product_id", "product_name", "event_date").agg(
        money_sum("total_price").alias("revenue"),
        F.sum("quantity").alias("units_sold"),
        count("*").alias("order_count"),
        money_mean("unit_price").alias("avg_unit_price"),
    )


def top_products(silver: DataFrame, ranks: int = 10) -> DataFrame:
    """Return each day's top products by revenue. Ties share a ``daily_rank`` and are all kept."""
    rank_window = Window.partitionBy("event_date").orderBy(
        round_to_cents("revenue").desc()
    )
    ranked_df = aggregate_daily_product_sales(silver).withColumn(
        "daily_rank", dense_rank().over(rank_window)
    )
    return ranked_df.filter(col("daily_rank") <= ranks)


def customer_ltv(silver: DataFrame) -> DataFrame:
    """Compute lifetime value and order frequency by customer and region."""
    order_count = count("*")
    first_order_date = F.min("event_date")
    last_order_date = F.max("event_date")
    tenure_days = datediff(last_order_date, first_order_date)
    return silver.groupBy("customer_id", "region").agg(
        money_sum("total_price").alias("lifetime_value"),
        order_count.alias("total_orders"),
        F.sum("quantity").alias("total_units_purchased"),
        money_mean("total_price").alias("avg_order_value"),
        first_order_date.alias("first_order_date"),
        last_order_date.alias("last_order_date"),
        tenure_days.alias("days_as_customer"),
        (order_count / (tenure_days / 30 + 1)).alias("orders_per_month"),
    )


def regional_performance(
    silver: DataFrame, distinct_customers: bool = False
) -> DataFrame:
    """Compute all-time metrics by region.

    Existing dashboards expect ``unique_customers`` to count every order with a non-null customer.
    Set ``distinct_customers`` to count each customer once.
    """
    order_count = count("*")
    customer_count = (count_distinct if distinct_customers else count)("customer_id")
    return silver.groupBy("region").agg(
        money_sum("total_price").alias("total_revenue"),
        order_count.alias("total_orders"),
        customer_count.alias("unique_customers"),
        F.sum("quantity").alias("total_units_sold"),
        money_mean("total_price").alias("avg_order_value"),
        F.max("total_price").alias("max_single_order"),
        try_divide(order_count, customer_count).alias("avg_orders_per_customer"),
    )


def find_restatements(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Compare two :func:`daily_revenue` tables and return rows whose orders or revenue differ."""

    def prefix_metrics(daily_df: DataFrame, prefix: str) -> DataFrame:
        return daily_df.select(
            "region",
            "event_date",
            col("order_count").alias(f"{prefix}_orders"),
            round_to_cents("revenue").alias(f"{prefix}_revenue"),
        )

    metric_cols = ("old_orders", "new_orders", "old_revenue", "new_revenue")
    return (
        prefix_metrics(old_df, "old")
        .unionByName(prefix_metrics(new_df, "new"), allowMissingColumns=True)
        .groupBy("region", "event_date")
        .agg(*(zeroifnull(F.max(name)).alias(name) for name in metric_cols))
        .filter("old_orders != new_orders OR old_revenue != new_revenue")
    )
