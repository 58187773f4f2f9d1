"""Per-interval throughput and event-time lag metrics for order ingestion."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, when

from orderlake.functions.json_fields import parse_fields
from orderlake.functions.times import floor_time, minutes_between, parse_iso_timestamp

INTERVAL = timedelta(minutes=2)
MAX_LAG = timedelta(minutes=5)

_MINUTE = timedelta(minutes=1)


def count_messages_by_interval(messages: DataFrame) -> DataFrame:
    """Return received and parsed message counts and the latest order time per arrival interval.

    Order timestamps after ``received_at`` are ignored: they are clock errors that would mask lag.
    """
    ordered_at = col("order_timestamp")
    valid_timestamp = when(ordered_at <= col("received_at"), ordered_at)
    raw_timestamp = col("order.order_timestamp").try_cast("string")
    return (
        messages.withColumn("order", parse_fields(col("body"), ["order_timestamp"]))
        .withColumn("order_timestamp", raw_timestamp)
        .withColumn("order_timestamp", parse_iso_timestamp(ordered_at))
        .groupBy(floor_time("received_at", INTERVAL).alias("interval_start"))
        .agg(
            count("*").alias("input_rows"),
            count("order").alias("processed_rows"),
            F.max(valid_timestamp).alias("newest_order"),
        )
    )


def with_lag(counts: DataFrame, max_lag: timedelta = MAX_LAG) -> DataFrame:
    """Sum :func:`count_messages_by_interval` across batches and flag lag above ``max_lag``."""
    latest_order_time = F.max("newest_order")
    lag_minutes = minutes_between(
        latest_order_time, col("interval_start") + lit(INTERVAL)
    )
    return counts.groupBy("interval_start").agg(
        F.sum("input_rows").alias("input_rows"),
        F.sum("processed_rows").alias("processed_rows"),
        latest_order_time.alias("newest_order"),
        lag_minutes.alias("lag_minutes"),
        (lag_minutes > max_lag / _MINUTE).eqNullSafe(True).alias("lagging"),
    )
