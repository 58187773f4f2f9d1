"""Rolling customer spend per order.

A window partitioned only by customer would send all orders of the largest customer to one
task. Both operators avoid this skew and return exact results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, expr, sequence, unix_date

from orderlake.functions.money import round_to_cents
from orderlake.operators.joins import lookup_join
from orderlake.operators.ranking import with_global_row_number
from orderlake.scratch import materialize

_ORDER_COLUMNS = ("order_id", "customer_id", "event_date")


def rolling_value_by_rows(
    silver: DataFrame, preceding: int = 90, bucket_size: int = 10_000
) -> DataFrame:
    """Sum spend over each order and up to ``preceding`` earlier orders of the same customer.

    Orders are sorted globally and split into equal-sized buckets regardless of customer. The last
    rows of each bucket are replicated into the next so that its window frames are complete.
    """
    bucket_size = max(bucket_size, preceding)
    orders = silver.select(*_ORDER_COLUMNS, "total_price")
    numbered = with_global_row_number(orders, ["customer_id", "event_date", "order_id"])
    primary_bucket = expr(f"position div {bucket_size}")
    last_bucket = expr(f"(position + {preceding}) div {bucket_size}")
    bucketed = numbered.withColumn(
        "slice", explode(sequence(primary_bucket, last_bucket))
    )
    window = Window.partitionBy("slice", "customer_id").orderBy("position")
    frame = window.rowsBetween(-preceding, 0)
    rolling = bucketed.withColumns(
        {
            "rolling_orders": count("*").over(frame),
            "rolling_value": round_to_cents(F.sum("total_price").over(frame)),
        }
    )
    return rolling.filter(col("slice") == primary_bucket).select(
        *_ORDER_COLUMNS, "rolling_orders", "rolling_value"
    )


def rolling_value_by_days(silver: DataFrame, days: int = 90) -> DataFrame:
    """Sum customer spend over the ``days`` ending on each order's date; null if it has no date.

    Orders are pre-aggregated by customer and date, so a window partition has one row per day.
    """
    keys = ["customer_id", "event_date"]
    orders = materialize(silver.select(*_ORDER_COLUMNS, "total_price"))
    daily_totals = (
        orders.filter(col("event_date").isNotNull())
        .groupBy(*keys)
        .agg(count("*").alias("orders"), F.sum("total_price").alias("value"))
    )
    window = Window.partitionBy("customer_id").orderBy("day")
    frame = window.rangeBetween(1 - days, 0)
    rolling = daily_totals.withColumn("day", unix_date("event_date")).select(
        *keys,
        F.sum("orders").over(frame).alias("rolling_orders"),
        round_to_cents(F.sum("value").over(frame)).alias("rolling_value"),
    )
    return lookup_join(orders.drop("total_price"), materialize(rolling), keys)
