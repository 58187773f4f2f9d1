"""Streaming guardrails and usage metering for model calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_from_unix_date, lit, unix_date
from pyspark.sql.streaming import StreamingQuery

from orderlake.functions.times import utc_date
from orderlake.operators import audit, usage
from orderlake.sources.lake import Lake
from orderlake.sources.tables import LoadTable
from orderlake.streaming.batches import (
    DEFAULT_INTERVAL,
    merge_partial_aggregates,
    for_each_batch,
)


def start_guarded_log(
    lake: Lake, calls: DataFrame, interval: str | None = DEFAULT_INTERVAL
) -> StreamingQuery:
    """Append deduplicated, sanitized and redacted requests to ``lake.guarded_calls``."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        requests = _deduplicate_requests(batch_df, lake.guarded_calls)
        _append_to_log(
            lake.guarded_calls, audit.build_sanitized_records(requests), label
        )

    projected_df = calls.select(
        "request_id", "called_at", "user_id", "input_prompt", "output"
    )
    return for_each_batch(
        projected_df, process_batch, lake.checkpoint("guarded_calls"), interval
    )


def start_rate_usage(
    lake: Lake,
    calls: DataFrame,
    interval: str | None = DEFAULT_INTERVAL,
    limits: usage.RateLimits = usage.DEFAULT_LIMITS,
) -> StreamingQuery:
    """Update ``lake.rate_usage`` with requests, tokens and limit breaches per model and minute."""
    request_log = lake.counted_requests

    def combine_usage(partial_aggs: DataFrame) -> DataFrame:
        sum_exprs = (F.sum(name).alias(name) for name in ("requests", "tokens"))
        return usage.flag_breaches(
            partial_aggs.groupBy(*lake.rate_usage.keys).agg(*sum_exprs), limits
        )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_requests = _append_to_log(
            request_log, _deduplicate_requests(batch_df, request_log), label
        )
        merge_partial_aggregates(
            lake.rate_usage,
            usage.aggregate_usage_by_minute(new_requests),
            combine_usage,
            label,
        )

    projected_df = calls.select("request_id", "model_name", "called_at", "token_count")
    return for_each_batch(
        projected_df, process_batch, lake.checkpoint("rate_usage"), interval
    )


def _append_to_log(
    request_log: LoadTable, requests: DataFrame, label: str
) -> DataFrame:
    """Append requests with a ``call_day`` column, which is the log's sort key for compaction."""
    requests_with_day = requests.withColumn("call_day", utc_date("called_at"))
    return request_log.append_batch(requests_with_day, label, ["call_day"])


def _deduplicate_requests(batch_df: DataFrame, request_log: LoadTable) -> DataFrame:
    """Deduplicate requests within the batch and against the full history in ``request_log``.

    Duplicates share the original's timestamp, so the log is read only for the dates in the batch.
    """
    requests = batch_df.dropDuplicates(["request_id"])
    if not request_log.exists():
        return requests
    epoch_days = batch_df.select(unix_date(utc_date("called_at"))).distinct().collect()
    batch_dates = [date_from_unix_date(lit(row[0])) for row in epoch_days]
    existing_ids = (
        request_log.read()
        .filter(col("call_day").isin(batch_dates))
        .select("request_id")
    )
    return requests.join(existing_ids, "request_id", "anti")
