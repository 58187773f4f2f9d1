"""Streaming ingestion of orders from a topic or a landing directory.

``messages`` is a stream of message_id, received_at and body; see :func:`from_kafka_records`.
"""

from __future__ import annotations

import functools
import time
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    shiftleft,
    shiftright,
    zeroifnull,
)
from pyspark.sql.streaming import StreamingQuery

from orderlake.operators import enrichment, ingest_health, parsing
from orderlake.operators.joins import measure_size_bytes
from orderlake.scratch import staged
from orderlake.sources import landing
from orderlake.sources.lake import Lake
from orderlake.streaming.batches import (
    DEFAULT_INTERVAL,
    merge_partial_aggregates,
    for_each_batch,
    create_stream_writer,
)

_OFFSET_BITS = 48
_MESSAGES_PER_FILE_BITS = 20


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Spark Kafka source records from a single topic to the message schema."""
    message_id = shiftleft(col("partition").cast("long"), _OFFSET_BITS) + col("offset")
    return records.select(
        message_id.alias("message_id"),
        col("timestamp").alias("received_at"),
        col("value").cast("string").alias("body"),
    )


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode each message into a bronze row, using ``received_at`` as the ingestion time.

    Malformed and late messages are retained.
    """
    return parsing.decode_orders(messages, col("received_at"), keep=["message_id"])


def start_topic_ingest(
    lake: Lake, messages: DataFrame, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append decoded messages exactly once to ``lake.topic_orders``, partitioned by day."""
    # Colocate each day's rows in one file, splitting at about a million consecutive messages.
    id_bucket = shiftright("message_id", _MESSAGES_PER_FILE_BITS)
    partitioned_df = decode_messages(messages).repartition("event_date", id_bucket)
    writer = create_stream_writer(
        partitioned_df, lake.checkpoint("topic_orders"), interval
    )
    return (
        writer.format("parquet").partitionBy("event_date").start(lake.topic_orders.path)
    )


def append_new_messages(lake: Lake, messages: DataFrame) -> None:
    """Append the messages that arrived since the last call to ``lake.bronze``, then return."""
    orders = decode_messages(messages).drop("message_id")
    for_each_batch(
        orders, lake.bronze.append, lake.checkpoint("bronze"), None
    ).awaitTermination()


def start_file_ingest(
    lake: Lake,
    landing_dir: str,
    interval: str | None = DEFAULT_INTERVAL,
    max_files: int | None = None,
) -> StreamingQuery:
    """Append the lines of every file in ``landing_dir`` to ``lake.file_orders``.

    The schema evolves: each JSON field becomes a column with an inferred type when first seen.
    """
    stream = landing.read_lines_stream(lake.spark, landing_dir, max_files)
    return for_each_batch(
        stream, lake.file_orders.append, lake.checkpoint("file_orders"), interval
    )


def start_enrichment(
    lake: Lake,
    messages: DataFrame,
    customers: DataFrame,
    interval: str | None = DEFAULT_INTERVAL,
) -> StreamingQuery:
    """Enrich uncleaned messages with customer details and append to ``lake.enriched_messages``.

    ``customers`` is a static snapshot, so its size is measured once and reused for all batches.
    """
    customer_bytes = measure_size_bytes(customers)

    def process_batch(orders: DataFrame, label: str) -> None:
        enriched_df = enrichment.enrich_with_customers(
            orders, customers, customer_bytes=customer_bytes
        )
        lake.enriched_messages.append_batch(enriched_df, label, ["event_date"])

    checkpoint = lake.checkpoint("enriched_messages")
    return for_each_batch(
        decode_messages(messages), process_batch, checkpoint, interval
    )


def start_health_monitor(
    lake: Lake,
    messages: DataFrame,
    interval: str | None = DEFAULT_INTERVAL,
    max_lag: timedelta = ingest_health.MAX_LAG,
) -> StreamingQuery:
    """Update ``lake.ingest_health`` and log per-batch metrics to ``lake.ingest_batches``."""
    combine_counts = functools.partial(ingest_health.with_lag, max_lag=max_lag)

    def process_batch(batch_df: DataFrame, label: str) -> None:
        start_time = time.perf_counter()
        with staged(ingest_health.count_messages_by_interval(batch_df)) as counts:
            merge_partial_aggregates(lake.ingest_health, counts, combine_counts, label)
            batch_metrics = counts.agg(
                lit(label).alias("batch"),
                current_timestamp().alias("finished_at"),
                zeroifnull(F.sum("input_rows")).alias("input_rows"),
                lit(time.perf_counter() - start_time).alias("processing_seconds"),
            )
            lake.ingest_batches.append_batch(batch_metrics, label, ["finished_at"])

    return for_each_batch(
        messages, process_batch, lake.checkpoint("ingest_health"), interval
    )
