"""Enrich orders with attributes from the customer dimension."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from orderlake.functions.money import percent
from orderlake.operators.joins import BROADCAST_BYTES, lookup_join, tiered_lookup_join

#: Defaults for missing customer attributes. The registration date has no default.
CUSTOMER_DEFAULTS = {
    "customer_name": "Unknown",
    "email": "unknown@unknown.com",
    "loyalty_tier": "Standard",
    "country": "Unknown",
    "city": "Unknown",
}


def enrich_with_customers(
    orders: DataFrame,
    customers: DataFrame,
    match_column: str | None = None,
    broadcast_bytes: int = BROADCAST_BYTES,
    customer_bytes: int | None = None,
) -> DataFrame:
    """Add customer attributes after ``customer_id``, filling missing values with defaults.

    This is a left join: every order is kept, and duplicate dimension keys duplicate the order.
    ``match_column`` names an optional flag for whether a customer matched. Streaming callers pass
    ``customer_bytes`` to avoid measuring or materializing data for every micro-batch.
    """
    defaults = {
        c: value for c, value in CUSTOMER_DEFAULTS.items() if c in customers.columns
    }
    if match_column:
        customers = customers.withColumn(match_column, lit(True))
        defaults[match_column] = False
    attribute_cols = [name for name in customers.columns if name != "customer_id"]
    insert_idx = orders.columns.index("customer_id") + 1
    if customer_bytes is None:
        joined_df = tiered_lookup_join(
            orders, customers, ["customer_id"], broadcast_bytes
        )
    else:
        size_kwargs = {
            "broadcast_bytes": broadcast_bytes,
            "lookup_bytes": customer_bytes,
        }
        joined_df = lookup_join(orders, customers, ["customer_id"], **size_kwargs)
    filled_df = joined_df.withColumns(
        {c: coalesce(c, lit(value)) for c, value in defaults.items()}
    )
    return filled_df.select(
        *orders.columns[:insert_idx], *attribute_cols, *orders.columns[insert_idx:]
    )


def compute_match_metrics(
    enriched_df: DataFrame, match_column: str | None = None
) -> DataFrame:
    """Compute total, matched and unmatched order counts and the customer match rate.

    Uses ``match_column`` if given; otherwise an order is matched if its customer name is known.
    """
    return compute_metrics_from_counts(
        enriched_df.agg(*match_count_aggregates(match_column))
    )


def match_count_aggregates(match_column: str | None = None) -> list[Column]:
    """Return ``total`` and ``matched`` aggregates, also usable as observed metrics on a write."""
    has_name = col("customer_name") != CUSTOMER_DEFAULTS["customer_name"]
    is_matched = col(match_column) if match_column else has_name
    return [count("*").alias("total"), count_if(is_matched).alias("matched")]


def compute_metrics_from_counts(counts_df: DataFrame) -> DataFrame:
    """Derive :func:`compute_match_metrics` output from a :func:`match_count_aggregates` row."""
    total, matched = col("total"), col("matched")
    metrics = {
        "total_orders": total,
        "matched_customers": matched,
        "unmatched_customers": total - matched,
        "match_rate": percent(matched, total),
    }
    metrics_df = counts_df.select(
        *(value.cast("double").alias(name) for name, value in metrics.items())
    )
    return metrics_df.unpivot([], list(metrics), "metric_name", "metric_value")
