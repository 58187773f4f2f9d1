"""Queries on the model call log: guardrails, audit trail and latency."""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from orderlake.functions import guardrails
from orderlake.operators import audit, usage
from orderlake.plans.governance import append_to_audit_log, read_audit_log_for_viewer
from orderlake.queries.common import call_loads
from orderlake.sources.inputs import ensure_parallelism, read_input
from orderlake.sources.lake import Lake

# DuckDB's \s matches ASCII only, so the SQL patterns list Unicode whitespace explicitly.
_SQL_INJECTION_REGEXES = [
    (regex.replace(r"\s", r"[\s\p{Z}\x0b\x85]"), "i" if ignore_case else "c")
    for regex, ignore_case in guardrails.INJECTION_PATTERNS
]


def _read_model_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_parallelism(read_input(spark, data_dir, "model_calls"))


def _create_lake_with_audit_log(spark: SparkSession, data_dir: str) -> Lake:
    lake = Lake.scratch(spark)
    for label, calls in call_loads(spark, data_dir).items():
        append_to_audit_log(lake, calls, label)
    return lake


PATTERN_IDS_SQL = " || ".join(
    f"if(regexp_matches(input_prompt, '{regex}', '{flags}'), [{pattern_id}], [])"
    for pattern_id, (regex, flags) in enumerate(_SQL_INJECTION_REGEXES)
)

SCREENED_CALLS_SQL = f"""
SELECT * REPLACE (coalesce(user_id, 'system') AS user_id), {PATTERN_IDS_SQL} AS pattern_ids,
       len(pattern_ids) > 0 AS has_injection, len(pattern_ids) / 12 AS confidence,
       coalesce(lower(metadata['blocked']) = 'true', false) AS blocked
FROM model_calls
"""

INJECTION_SCREEN_SQL = f"""
SELECT request_id, has_injection, confidence, pattern_ids FROM ({SCREENED_CALLS_SQL})
"""


def detect_prompt_injection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each prompt against the twelve injection patterns and report which ones match."""
    checked_calls = audit.with_injection_check(_read_model_calls(spark, data_dir))
    return checked_calls.select("request_id", *audit.flatten_injection_check())


def injection_pattern_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the requests that the corrected injection patterns would classify differently."""
    standard = guardrails.INJECTION_PATTERNS
    corrected = guardrails.CORRECTED_INJECTION_PATTERNS
    return audit.compare_patterns(
        _read_model_calls(spark, data_dir), standard, corrected
    )


FILTERED_PROMPT_SQL = functools.reduce(
    lambda expr, pattern: f"regexp_replace({expr}, '{pattern[0]}', '[FILTERED]', 'gi')",
    _SQL_INJECTION_REGEXES,
    "input_prompt",
)

SANITIZED_PROMPTS_SQL = f"""
SELECT request_id, {FILTERED_PROMPT_SQL} AS sanitized_prompt,
       sanitized_prompt IS DISTINCT FROM input_prompt AS changed
FROM model_calls
"""


def sanitize_prompts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace injection phrases and role markers in each prompt."""
    return audit.sanitize_input_prompts(_read_model_calls(spark, data_dir))


def redact_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Redact PII and forbidden terms from each model output."""
    return audit.redact_call_outputs(_read_model_calls(spark, data_dir))


AUDIT_LOG_SQL = f"""
SELECT request_id, called_at, model_name, user_id, left(input_prompt, 1000) AS input_prompt,
       left(output, 1000) AS output, has_injection, confidence, pattern_ids,
       CAST(coalesce(cardinality(metadata), 0) AS INTEGER) AS metadata_entries,
       latency_ms, token_count
FROM ({SCREENED_CALLS_SQL})
"""


def audit_log_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append every call to a new audit log and return the log with nested columns flattened."""
    return (
        _create_lake_with_audit_log(spark, data_dir)
        .model_audit_log.read()
        .select(
            "request_id",
            "called_at",
            "model_name",
            "user_id",
            "input_prompt",
            "output",
            *audit.flatten_injection_check(),
            size("metadata").alias("metadata_entries"),
            "latency_ms",
            "token_count",
        )
    )


GUARDRAIL_METRICS_SQL = f"""
SELECT count(*) AS total_requests, count(*) FILTER (blocked) AS blocked_requests,
       count(*) FILTER (has_injection) AS injection_attempts,
       injection_attempts / nullif(total_requests, 0) AS injection_rate
FROM ({SCREENED_CALLS_SQL})
"""


def guardrail_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total requests, blocked requests and injection attempts in the audit log table."""
    return audit.compute_audit_metrics(
        _create_lake_with_audit_log(spark, data_dir).model_audit_log.read()
    )


GRANTED_AUDIT_LOG_SQL = f"""
SELECT request_id, called_at, model_name, user_id, metadata['region'] AS region,
       left(input_prompt, 1000) AS input_prompt, has_injection
FROM ({SCREENED_CALLS_SQL})
WHERE metadata['region'] IN (SELECT region FROM region_grants WHERE user_id = 'analyst_007')
"""


def audit_log_by_grant(
    spark: SparkSession, data_dir: str, viewer: str = "analyst_007"
) -> DataFrame:
    """Return the audit records for regions the viewer has been granted access to."""
    grants = read_input(spark, data_dir, "region_grants")
    visible_df = read_audit_log_for_viewer(
        _create_lake_with_audit_log(spark, data_dir), grants, viewer
    )
    call_cols = ["request_id", "called_at", "model_name", "user_id"]
    return visible_df.select(
        *call_cols, "region", "input_prompt", "injection_check.has_injection"
    )


ATTEMPTS_BY_USER_SQL = f"""
SELECT user_id, count(*) AS requests, count(*) FILTER (has_injection) AS attempts,
       count(*) FILTER (has_injection AND NOT blocked) AS unblocked_attempts,
       list_sort(list_distinct(flatten(list(pattern_ids)))) AS pattern_ids,
       max(called_at) FILTER (has_injection) AS last_attempt_at
FROM (SELECT DISTINCT ON (request_id) * FROM ({SCREENED_CALLS_SQL}))
GROUP BY user_id HAVING attempts > 0
"""


def injection_attempts_by_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prompt injection attempts, unblocked attempts and matched patterns per user."""
    return audit.summarize_injection_attempts_by_user(
        _read_model_calls(spark, data_dir)
    )


LATENCY_SUMMARY_SQL = """
SELECT model_name, count(*) AS requests, count(*) FILTER (status = 'success') AS successes,
       successes / requests AS success_rate,
       requests / count(DISTINCT date_trunc('minute', called_at)) AS requests_per_minute,
       avg(ms) AS avg_ms, min(ms) AS min_ms, max(ms) AS max_ms, quantile_cont(ms, 0.5) AS p50_ms,
       quantile_cont(ms, 0.95) AS p95_ms, quantile_cont(ms, 0.99) AS p99_ms
FROM (
    SELECT DISTINCT ON (request_id) *, if(status = 'success', latency_ms, NULL) AS ms
    FROM model_calls
)
GROUP BY model_name
"""


def latency_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute request count, success rate, throughput and exact latency percentiles per model."""
    return usage.summarize_latency(read_input(spark, data_dir, "model_calls"))


def latency_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate latency percentiles per model and day."""
    return usage.estimate_daily_latency(read_input(spark, data_dir, "model_calls"))
