"""Latency, throughput and rate-limit usage of served models.

A request may be logged several times, always with identical values. Requests are deduplicated
before aggregation.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    floor,
    percentile_approx,
    try_divide,
    when,
    zeroifnull,
)

from orderlake.functions.times import floor_time, utc_date
from orderlake.operators.joins import null_safe_join
from orderlake.operators.ranking import with_running_totals
from orderlake.scratch import materialize

LATENCY_PERCENTILES = {"p50_ms": 0.5, "p95_ms": 0.95, "p99_ms": 0.99}


@dataclass(frozen=True)
class RateLimits:
    """Per-minute request and token limits for a single model."""

    requests: int = 60
    tokens: int = 100_000


DEFAULT_LIMITS = RateLimits()


def call_minute() -> Column:
    """Truncate ``called_at`` to the UTC minute."""
    return floor_time("called_at", timedelta(minutes=1)).alias("minute_start")


def compute_exact_percentiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, float],
) -> DataFrame:
    """Compute interpolated percentiles of the non-null values in each group.

    Spark's ``percentile`` collects a group's values in one task. This uses cumulative counts to
    find the two values around each target rank, so a group of any size stays distributed.
    """
    counts = (
        df.dropna(subset=value_col)
        .groupBy(*group_cols, value_col)
        .agg(count("*").alias("n"))
    )
    cumulative = with_running_totals(counts, group_cols, [value_col], ["n"])

    def value_at(index: Column) -> Column:
        return F.min(when(col("n_so_far") > index, col(value_col)))

    def percentile(quantile: float) -> Column:
        position = quantile * (col("n_total") - 1)
        lower = value_at(floor(position))
        upper = value_at(ceil(position))
        return lower + (upper - lower) * F.max(position - floor(position))

    return cumulative.groupBy(*group_cols).agg(
        *(percentile(q).alias(name) for name, q in quantiles.items())
    )


def summarize_latency(calls: DataFrame) -> DataFrame:
    """Compute request count, success rate, throughput and exact latency statistics per model.

    Latency statistics cover successful requests only.
    """
    succeeded = col("status").eqNullSafe("success")
    requests = materialize(
        calls.select(
            "request_id",
            "model_name",
            call_minute(),
            succeeded.alias("succeeded"),
            when(succeeded, col("latency_ms")).alias("latency_ms"),
        )
        .distinct()
        .drop("request_id")
    )
    request_count = count("*")
    success_count = count_if("succeeded")
    model_stats = requests.groupBy("model_name").agg(
        request_count.alias("requests"),
        success_count.alias("successes"),
        (success_count / request_count).alias("success_rate"),
        try_divide(request_count, count_distinct("minute_start")).alias(
            "requests_per_minute"
        ),
        avg("latency_ms").alias("avg_ms"),
        F.min("latency_ms").alias("min_ms"),
        F.max("latency_ms").alias("max_ms"),
    )
    percentiles = compute_exact_percentiles(
        requests, ["model_name"], "latency_ms", LATENCY_PERCENTILES
    )
    return null_safe_join(model_stats, percentiles, ["model_name"], "left")


def estimate_daily_latency(calls: DataFrame, accuracy: int = 2000) -> DataFrame:
    """Estimate latency percentiles per model and UTC day, with relative rank error ``1 / accuracy``."""
    successes = (
        calls.filter((col("status") == "success") & col("latency_ms").isNotNull())
        .select(
            "request_id",
            "model_name",
            utc_date("called_at").alias("call_date"),
            "latency_ms",
        )
        .distinct()
    )
    estimates = percentile_approx(
        "latency_ms", list(LATENCY_PERCENTILES.values()), accuracy
    )
    return successes.groupBy("model_name", "call_date").agg(
        count("*").alias("successes"),
        *(estimates[i].alias(name) for i, name in enumerate(LATENCY_PERCENTILES)),
    )


def aggregate_usage_by_minute(requests: DataFrame) -> DataFrame:
    """Count requests and tokens per model and minute, including failed requests.

    Expects one row per request.
    """
    return requests.groupBy("model_name", call_minute()).agg(
        count("*").alias("requests"), zeroifnull(F.sum("token_count")).alias("tokens")
    )


def flag_breaches(totals: DataFrame, limits: RateLimits = DEFAULT_LIMITS) -> DataFrame:
    """Flag rows from :func:`aggregate_usage_by_minute` that exceed a rate limit."""
    return totals.withColumns(
        {
            "over_request_limit": col("requests") > limits.requests,
            "over_token_limit": col("tokens") > limits.tokens,
        }
    )


def compute_rate_limit_usage(
    calls: DataFrame, limits: RateLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Compute usage and rate-limit breaches per model and minute from a full call log."""
    requests = calls.select(
        "request_id", "model_name", "called_at", "token_count"
    ).distinct()
    return flag_breaches(aggregate_usage_by_minute(requests), limits)
