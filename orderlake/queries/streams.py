"""Queries that replay a stored table through a streaming job, restarting it between batches."""

from __future__ import annotations

import functools
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.functions.times import timestamp_literal
from orderlake.operators.gold import daily_revenue
from orderlake.queries.gold import DAILY_REVENUE_SELECT_SQL
from orderlake.queries.ingestion import PARSED_MESSAGES_SQL
from orderlake.queries.silver import CLEANED_BRONZE_SQL
from orderlake.schemas import ORDER
from orderlake.scratch import new_scratch_dir
from orderlake.sources import landing
from orderlake.sources.inputs import create_empty_df, read_input
from orderlake.sources.lake import Lake
from orderlake.streaming import calls, ingest, orders
from orderlake.streaming.replay import replay

#: Lines received at or after this time land in the source directory after the stream's first run.
SCHEMA_CHANGE_CUTOFF = datetime(2024, 7, 8, tzinfo=UTC)

_OUTPUT_FIELDS = (
    "order_id",
    "customer_id",
    "product_id",
    "product_name",
    "region",
    "order_timestamp",
    "channel",
    "coupon_code",
)

FILE_FIELDS_SQL = f"""
SELECT {", ".join(f"doc ->> '{name}' AS {name}" for name in _OUTPUT_FIELDS)}
FROM ({PARSED_MESSAGES_SQL}) WHERE NOT is_blank
"""


def stream_order_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order files incrementally, evolving the schema as later files add fields."""
    lake = Lake.scratch(spark)
    landing_dir = new_scratch_dir(spark, "landing")
    feed_df = read_input(spark, data_dir, "order_feed")
    before_cutoff = col("received_at") < timestamp_literal(SCHEMA_CHANGE_CUTOFF)
    for batch_df in (feed_df.filter(before_cutoff), feed_df.filter(~before_cutoff)):
        landing.restore_files(batch_df, landing_dir)
        ingest.start_file_ingest(lake, landing_dir, interval=None).awaitTermination()
    return lake.file_orders.texts(_OUTPUT_FIELDS)


TOPIC_ORDERS_SQL = f"""
SELECT message_id, order_id, customer_id, product_id, product_name, quantity, unit_price,
       total_price, region, order_timestamp, event_date, received_at AS ingestion_timestamp
FROM ({PARSED_MESSAGES_SQL})
"""


def stream_topic_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest order messages exactly once into a bronze table partitioned by day."""
    lake = Lake.scratch(spark)
    feed_df = read_input(spark, data_dir, "order_feed")
    replay(
        feed_df,
        "received_at",
        functools.partial(ingest.start_topic_ingest, lake, interval=None),
    )
    schema = ingest.decode_messages(feed_df).schema
    return lake.topic_orders.read(schema).select(schema.names)


def stream_silver_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of bronze order events into the silver table."""
    lake = Lake.scratch(spark)
    start_query = functools.partial(orders.start_silver_upsert, lake, interval=None)
    replay(
        read_input(spark, data_dir, "order_events"), "ingestion_timestamp", start_query
    )
    return lake.silver.read()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update daily revenue from a stream of orders and corrections."""
    lake = Lake.scratch(spark)
    start_query = functools.partial(
        orders.start_silver_upsert, lake, interval=None, keep_daily_revenue=True
    )
    replay(
        read_input(spark, data_dir, "order_events"), "ingestion_timestamp", start_query
    )
    return lake.daily_revenue.read()


TOPIC_REVENUE_SQL = f"""
WITH bronze AS (SELECT * EXCLUDE (message_id) FROM ({TOPIC_ORDERS_SQL})),
     silver AS ({CLEANED_BRONZE_SQL})
{DAILY_REVENUE_SELECT_SQL}
"""


def stream_topic_to_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the pipeline end to end: one stream ingests messages, another updates daily revenue."""
    lake = Lake.scratch(spark)
    lake.daily_revenue.overwrite(daily_revenue(create_empty_df(spark, ORDER)))
    start_query = functools.partial(orders.start_live_revenue, lake, interval=None)
    replay(read_input(spark, data_dir, "order_feed"), "received_at", start_query)
    return lake.daily_revenue.read()


ENRICHED_MESSAGES_SQL = f"""
SELECT message_id, order_id, customer_id, total_price,
       coalesce(customer_name, 'Unknown') AS customer_name,
       coalesce(loyalty_tier, 'Standard') AS loyalty_tier, coalesce(country, 'Unknown') AS country
FROM ({TOPIC_ORDERS_SQL}) LEFT JOIN customer_accounts USING (customer_id)
"""


def stream_enriched_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich streaming order messages with customer attributes."""
    lake = Lake.scratch(spark)
    customer_cols = ["customer_name", "loyalty_tier", "country"]
    customers_df = read_input(spark, data_dir, "customer_accounts").select(
        "customer_id", *customer_cols
    )
    start_query = functools.partial(
        ingest.start_enrichment, lake, customers=customers_df, interval=None
    )
    replay(read_input(spark, data_dir, "order_feed"), "received_at", start_query)
    order_cols = ["message_id", "order_id", "customer_id", "total_price"]
    return lake.enriched_messages.read().select(*order_cols, *customer_cols)


INGEST_HEALTH_SQL = f"""
SELECT interval_start, count(*) AS input_rows, count(doc) AS processed_rows,
       max(order_timestamp) FILTER (order_timestamp <= received_at) AS newest_order,
       (epoch_us(interval_start) + 120000000 - epoch_us(newest_order)) / 60000000 AS lag_minutes,
       coalesce(lag_minutes > 5, false) AS lagging
FROM (
    SELECT *, to_timestamp(floor(epoch(received_at) / 120) * 120) AS interval_start
    FROM ({PARSED_MESSAGES_SQL})
)
GROUP BY interval_start
"""


def stream_ingest_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the order stream's row counts and lag per two-minute window."""
    lake = Lake.scratch(spark)
    start_query = functools.partial(ingest.start_health_monitor, lake, interval=None)
    replay(read_input(spark, data_dir, "order_feed"), "received_at", start_query)
    return lake.ingest_health.read()


def stream_guarded_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log each streamed model call once, after guardrail checks, sanitization and redaction."""
    lake = Lake.scratch(spark)
    start_query = functools.partial(calls.start_guarded_log, lake, interval=None)
    replay(read_input(spark, data_dir, "model_calls"), "called_at", start_query)
    return lake.guarded_calls.read().drop("call_day")


RATE_USAGE_SQL = """
SELECT model_name, date_trunc('minute', called_at) AS minute_start, count(*) AS requests,
       CAST(coalesce(sum(token_count), 0) AS BIGINT) AS tokens,
       requests > 60 AS over_request_limit, tokens > 100000 AS over_token_limit
FROM (SELECT DISTINCT ON (request_id) * FROM model_calls) GROUP BY model_name, minute_start
"""


def stream_rate_limit_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate streamed requests and tokens per model and minute, flagging rate limit breaches."""
    lake = Lake.scratch(spark)
    start_query = functools.partial(calls.start_rate_usage, lake, interval=None)
    call_metadata_df = read_input(spark, data_dir, "model_calls").drop(
        "input_prompt", "output"
    )
    replay(call_metadata_df, "called_at", start_query)
    return lake.rate_usage.read()
