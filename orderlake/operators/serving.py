"""Serving queries over the gold tables for dashboards and the assistant.

Every sort uses the table's key as the final tiebreaker, so results are deterministic. Sorted
results include a ``position`` column, so their order can be restored after they are written.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    asc,
    asc_nulls_last,
    col,
    desc,
    lag,
    trunc,
    when,
)

from orderlake.functions.money import money_sum, round_to_cents
from orderlake.operators.ranking import top, with_global_row_number


def _order_by_amount_desc(amount_column: str, *tiebreakers: str) -> list[Column]:
    return [round_to_cents(amount_column).desc(), *map(asc_nulls_last, tiebreakers)]


def compute_kpi_totals(regional: DataFrame) -> DataFrame:
    """Sum revenue, orders and customers over all regions. Totals are null for empty input."""
    return regional.agg(
        money_sum("total_revenue").alias("total_revenue"),
        F.sum("total_orders").alias("total_orders"),
        F.sum("unique_customers").alias("unique_customers"),
    )


def regional_ranking(regional: DataFrame) -> DataFrame:
    """Rank all regions by descending revenue."""
    return with_global_row_number(
        regional, _order_by_amount_desc("total_revenue", "region")
    )


def daily_listing(daily: DataFrame, newest_first: bool = True) -> DataFrame:
    """Number all daily rows by date and region. Null dates sort as the oldest."""
    date_order = desc("event_date") if newest_first else asc("event_date")
    return with_global_row_number(daily, [date_order, "region"])


def best_product_days(top_products: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` (product, date) rows by revenue. A product may appear several times."""
    return top(
        top_products,
        _order_by_amount_desc("revenue", "product_id", "product_name", "event_date"),
        n,
    )


def best_customers(customer_ltv: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` rows by lifetime value. A customer may appear once per region."""
    return top(
        customer_ltv,
        _order_by_amount_desc("lifetime_value", "customer_id", "region"),
        n,
    )


def revenue_trend(daily: DataFrame) -> DataFrame:
    """Return revenue per day over all regions, oldest first."""
    daily_totals = daily.groupBy("event_date").agg(
        money_sum("revenue").alias("total_revenue")
    )
    return with_global_row_number(daily_totals, ["event_date"])


def compute_revenue_share(regional: DataFrame) -> DataFrame:
    """Return each region's percentage of total revenue to one decimal; null if the total is 0."""
    revenue = regional.select("region", "total_revenue")
    revenue_sum = F.sum("total_revenue")
    grand_total = revenue.agg(
        when(round_to_cents(revenue_sum) != 0, revenue_sum)
    ).scalar()
    return revenue.withColumn(
        "share_pct", F.round(col("total_revenue") * 100 / grand_total, 1)
    )


def aggregate_monthly_revenue(daily: DataFrame) -> DataFrame:
    """Aggregate revenue by region and calendar month, adding the prior month's revenue, if any."""
    monthly = (
        daily.filter(col("event_date").isNotNull())
        .groupBy("region", trunc("event_date", "month").alias("order_month"))
        .agg(
            money_sum("revenue").alias("revenue"),
            F.sum("order_count").alias("order_count"),
        )
    )
    window = Window.partitionBy("region").orderBy("order_month")
    is_consecutive = lag("order_month").over(window) == add_months("order_month", -1)
    return monthly.withColumn(
        "previous_revenue", when(is_consecutive, lag("revenue").over(window))
    )


def get_recent_revenue(
    daily: DataFrame, region: str | None = None, n: int = 30
) -> DataFrame:
    """Return the latest ``n`` daily revenue rows, optionally filtered by ``region``."""
    if region is not None:
        daily = daily.filter(col("region") == region)
    metrics = daily.select("region", "event_date", "revenue", "order_count")
    return top(metrics, [desc("event_date"), "region"], n)


def recent_top_products(top_products: DataFrame, days: int = 30) -> DataFrame:
    """Return the most recent daily product rankings, limited to ``10 * days`` rows."""
    order = [desc("event_date"), "daily_rank", "product_id", "product_name"]
    return top(top_products, order, 10 * days).select(
        "position", "product_name", "revenue", "units_sold", "order_count", "event_date"
    )


def summarize_top_customers(customer_ltv: DataFrame, n: int = 100) -> DataFrame:
    """Return :func:`best_customers` with only the columns used by the assistant."""
    return best_customers(customer_ltv, n).select(
        "position", "customer_id", "lifetime_value", "total_orders", "avg_order_value"
    )
