"""Streaming updates of the silver and daily revenue tables from bronze orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from orderlake.operators.cleaning import clean_orders
from orderlake.plans.gold import update_daily_revenue
from orderlake.plans.silver import quarantine_violations
from orderlake.schemas import ORDER
from orderlake.scratch import staged
from orderlake.sources.lake import Lake
from orderlake.streaming.batches import DEFAULT_INTERVAL, for_each_batch
from orderlake.streaming.ingest import start_topic_ingest


def read_topic_orders_stream(lake: Lake) -> DataFrame:
    """Read the bronze rows committed by the topic ingest as a stream."""
    # File sources put the partition column last; a stream started before any file exists must match.
    schema = StructType(sorted(ORDER, key=lambda field: field.name == "event_date"))
    return (
        lake.spark.readStream.schema(schema)
        .parquet(lake.topic_orders.path)
        .select(ORDER.names)
    )


def start_silver_upsert(
    lake: Lake,
    bronze: DataFrame,
    interval: str | None = DEFAULT_INTERVAL,
    keep_daily_revenue: bool = False,
) -> StreamingQuery:
    """Clean each bronze micro-batch and upsert it into silver as one version.

    An existing order is replaced only by one with the same or a later ingestion timestamp, so
    out-of-order and replayed batches are safe. If ``keep_daily_revenue`` is set, the gold daily
    revenue table is also updated after every batch.
    """

    def upsert_batch(batch_df: DataFrame, label: str) -> None:
        with staged(clean_orders(batch_df)) as cleaned_df:
            valid_orders = quarantine_violations(lake, cleaned_df, label)
            lake.silver.merge(valid_orders, label=label, newer_by="ingestion_timestamp")
            if keep_daily_revenue:
                update_daily_revenue(lake, valid_orders)
        if lake.silver.storage.is_fragmented():
            lake.silver.tidy(sort_by=["event_date"])

    return for_each_batch(bronze, upsert_batch, lake.checkpoint("silver"), interval)


def start_live_revenue(
    lake: Lake, messages: DataFrame, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Start the topic ingest and return the downstream query that updates silver and revenue."""
    ingest_query = start_topic_ingest(lake, messages, interval)
    if interval is None:
        ingest_query.awaitTermination()
    return start_silver_upsert(
        lake, read_topic_orders_stream(lake), interval, keep_daily_revenue=True
    )
