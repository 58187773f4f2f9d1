"""Prompt injection detection, auditing and abuse reports for the LLM call log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    inline,
    lit,
    size,
    struct,
    substring,
    try_divide,
    when,
)

from orderlake.functions import guardrails
from orderlake.functions.guardrails import INJECTION_PATTERNS, InjectionPattern

#: Maximum characters logged per text. Detection and redaction always run on the full text.
MAX_LOGGED_TEXT_LENGTH = 1000

Patterns = Sequence[InjectionPattern]


def user_id_or_system() -> Column:
    """Return the caller's ``user_id``, defaulting to "system" when null."""
    return coalesce("user_id", lit("system")).alias("user_id")


def was_blocked() -> Column:
    """Return whether the gateway marked the call as blocked in its metadata."""
    return col("metadata")["blocked"].rlike(r"(?i)\Atrue\z").eqNullSafe(True)


def _truncate_for_log(text: Column | str) -> Column:
    return substring(text, 1, MAX_LOGGED_TEXT_LENGTH)


def with_injection_check(
    calls: DataFrame, patterns: Patterns = INJECTION_PATTERNS
) -> DataFrame:
    """Add an ``injection_check`` struct computed from each call's ``input_prompt``."""
    pattern_ids = guardrails.injection_pattern_ids(col("input_prompt"), patterns)
    check = guardrails.injection_check(col("injection_check"), patterns)
    return calls.withColumn("injection_check", pattern_ids).withColumn(
        "injection_check", check
    )


def flatten_injection_check() -> list[Column]:
    """Flatten ``injection_check`` into ``has_injection``, ``confidence`` and ``pattern_ids``."""
    return [
        col("injection_check.has_injection"),
        col("injection_check.confidence"),
        col("injection_check.matches.pattern_id").alias("pattern_ids"),
    ]


def sanitize_input_prompts(
    calls: DataFrame, patterns: Patterns = INJECTION_PATTERNS
) -> DataFrame:
    """Strip injection phrases from each call's prompt and flag whether it ``changed``."""
    sanitized = guardrails.strip_injection(col("input_prompt"), patterns)
    return _select_with_change_flag(
        calls, "input_prompt", sanitized, "sanitized_prompt"
    )


def redact_call_outputs(calls: DataFrame, ignore_case: bool = False) -> DataFrame:
    """Redact each call's output and flag whether it ``changed``."""
    redacted = guardrails.guard_output(col("output"), ignore_case)
    return _select_with_change_flag(calls, "output", redacted, "guarded_output")


def _select_with_change_flag(
    calls: DataFrame, input_col: str, rewritten: Column, output_col: str
) -> DataFrame:
    changed = ~col(output_col).eqNullSafe(col(input_col))
    return calls.withColumn(output_col, rewritten).select(
        "request_id", output_col, changed.alias("changed")
    )


def build_audit_records(
    calls: DataFrame, patterns: Patterns = INJECTION_PATTERNS
) -> DataFrame:
    """Build an audit record per call with truncated text, the injection check and metadata."""
    return with_injection_check(calls, patterns).select(
        "request_id",
        "called_at",
        "model_name",
        user_id_or_system(),
        _truncate_for_log("input_prompt").alias("input_prompt"),
        _truncate_for_log("output").alias("output"),
        "injection_check",
        coalesce("metadata", create_map()).alias("metadata"),
        "latency_ms",
        "token_count",
    )


def build_sanitized_records(
    calls: DataFrame, patterns: Patterns = INJECTION_PATTERNS
) -> DataFrame:
    """Build display-safe records, removing injection phrases from prompts and PII from outputs."""
    prompt = col("input_prompt")
    return calls.select(
        "request_id",
        "called_at",
        user_id_or_system(),
        (size(guardrails.injection_pattern_ids(prompt, patterns)) > 0).alias(
            "has_injection"
        ),
        _truncate_for_log(guardrails.strip_injection(prompt, patterns)).alias(
            "sanitized_prompt"
        ),
        _truncate_for_log(guardrails.guard_output(col("output"))).alias(
            "guarded_output"
        ),
    )


def compute_audit_metrics(audit_log: DataFrame) -> DataFrame:
    """Return one row with total and blocked requests, injection attempts and the injection rate."""
    attempt_count = count_if("injection_check.has_injection")
    return audit_log.agg(
        count("*").alias("total_requests"),
        count_if(was_blocked()).alias("blocked_requests"),
        attempt_count.alias("injection_attempts"),
        try_divide(attempt_count, count("*")).alias("injection_rate"),
    )


def summarize_injection_attempts_by_user(
    calls: DataFrame, patterns: Patterns = INJECTION_PATTERNS
) -> DataFrame:
    """Return users who attempted injection, with matched patterns and unblocked attempt counts."""
    # Match patterns before deduplicating log rows to avoid shuffling the prompt text.
    requests = calls.select(
        "request_id",
        "called_at",
        user_id_or_system(),
        was_blocked().alias("blocked"),
        guardrails.injection_pattern_ids(col("input_prompt"), patterns).alias("found"),
    ).distinct()
    is_attempt = size("found") > 0
    matched_ids = (
        when(bool_or(array_contains("found", i)), i) for i in range(len(patterns))
    )
    user_stats = requests.groupBy("user_id").agg(
        count("*").alias("requests"),
        count_if(is_attempt).alias("attempts"),
        count_if(is_attempt & ~col("blocked")).alias("unblocked_attempts"),
        array_compact(array(*matched_ids)).alias("pattern_ids"),
        F.max(when(is_attempt, col("called_at"))).alias("last_attempt_at"),
    )
    return user_stats.filter(col("attempts") > 0)


def compare_patterns(
    calls: DataFrame, current: Patterns, proposed: Patterns
) -> DataFrame:
    """Return requests whose matches differ between two pattern sets, to preview a change."""
    prompt = col("input_prompt")
    matches = struct(
        guardrails.injection_pattern_ids(prompt, current).alias("current_ids"),
        guardrails.injection_pattern_ids(prompt, proposed).alias("proposed_ids"),
    )
    differences = F.filter(
        array(matches), lambda result: result.current_ids != result.proposed_ids
    )
    changed = calls.select(
        "request_id", was_blocked().alias("blocked"), inline(differences)
    )
    return changed.distinct()
