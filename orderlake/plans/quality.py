"""Data quality jobs: reports, alerts, constraint enforcement and LLM-based inspection."""

from __future__ import annotations

import functools
import logging
import operator
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    col,
    concat,
    count,
    count_if,
    date_format,
    lit,
    zeroifnull,
)

from orderlake.functions.money import percent
from orderlake.functions.times import (
    as_utc,
    end_of_utc_day,
    timestamp_literal,
    utc_date,
)
from orderlake.operators import constraints, quality
from orderlake.operators.generation import LanguageModel
from orderlake.operators.joins import null_safe_join, lookup_join
from orderlake.operators.order_inspection import inspect_orders
from orderlake.plans.tasks import run_concurrently
from orderlake.scratch import materialize
from orderlake.sources.lake import Lake
from orderlake.sources.tables import LoadTable

log = logging.getLogger(__name__)

SILVER_TABLE_NAME = "silver.orders"


def run_quality_report(
    lake: Lake,
    run_at: datetime | None = None,
    rules: quality.QualityRules = quality.DEFAULT_RULES,
    sample_size: int | None = None,
) -> DataFrame:
    """Run quality checks on silver, or a sample of it, then append and return the report.

    The report id is derived from the run time, so reruns with the same ``run_at`` are idempotent.
    """
    run_at = as_utc(run_at)
    report_id = f"dq_report_{run_at:%Y%m%d_%H%M%S}"
    silver = lake.silver.read()
    sample = (
        materialize(quality.sample_orders(silver, sample_size)) if sample_size else None
    )
    summary = quality.summarize_quality(silver, rules, sample=sample)
    return _append_report(lake, summary, report_id, run_at)


def run_daily_reports(
    lake: Lake, rules: quality.QualityRules = quality.DEFAULT_RULES
) -> DataFrame:
    """Write a report and alerts for each UTC ingestion date in silver, and return the reports."""
    orders = lake.silver.read().withColumn(
        "ingestion_date", utc_date("ingestion_timestamp")
    )
    summaries = quality.summarize_quality(orders, rules, by=["ingestion_date"])
    report_id = concat(lit("dq_daily_"), date_format("ingestion_date", "yyyyMMdd"))
    reports = _with_report_metadata(
        summaries, report_id, end_of_utc_day("ingestion_date")
    )
    stored = lake.daily_reports.overwrite(reports)
    lake.daily_alerts.overwrite(quality.build_alerts(stored))
    return stored


def run_model_inspection(
    lake: Lake,
    model: LanguageModel,
    run_at: datetime | None = None,
    sample_size: int = 100,
    alert_threshold: int = 5,
) -> DataFrame:
    """Inspect sampled silver orders with an LLM, and append its findings and a summary report.

    In the report, ``anomaly_count`` is the number of issues, and ``dq_score`` is the percentage
    of issue-free orders among those the model answered.
    """
    run_at = as_utc(run_at)
    report_id = f"model_report_{run_at:%Y%m%d_%H%M%S}"
    silver = lake.silver.read()
    inspected = inspect_orders(quality.sample_orders(silver, sample_size), model)
    findings = lake.order_findings.append(
        inspected.select(lit(report_id).alias("report_id"), "*"), report_id
    )
    issue_count = array_size("issues")
    total_issues = zeroifnull(F.sum(issue_count))
    summary = findings.agg(
        lit(silver.count()).cast("long").alias("total_records"),
        count("*").alias("sample_size"),
        count_if(issue_count.isNull()).alias("unanswered_orders"),
        count_if(issue_count > 0).alias("flagged_orders"),
        percent(count_if(issue_count == 0), count(issue_count)).alias("dq_score"),
        total_issues.alias("anomaly_count"),
        (total_issues > alert_threshold).alias("alert"),
    )
    return _append_report(lake, summary, report_id, run_at)


def quarantine_orders(
    lake: Lake, rules: Mapping[str, str] = constraints.ORDER_CONSTRAINTS
) -> DataFrame:
    """Split silver into the valid and quarantine tables, and return the quarantined rows."""
    valid_df, invalid_df = constraints.split_by_constraints(lake.silver.read(), rules)
    writes = [
        functools.partial(lake.quarantined_orders.overwrite, invalid_df),
        functools.partial(lake.valid_orders.overwrite, valid_df),
    ]
    return run_concurrently(lake.spark, writes)[0]


def append_valid_loads(
    table: LoadTable, df: DataFrame, load_column: str, label: str = ""
) -> DataFrame:
    """Append the loads in ``df`` that satisfy the table's constraints; reject the rest entirely.

    All loads are validated in one job. Returns one row per load with ``checked_rows``, violation
    counts per constraint, ``accepted`` and the ``stored_rows`` counted after the write.
    """
    rules = table.constraints()
    load_keys = [load_column]
    is_accepted = functools.reduce(
        operator.and_, (col(name) == 0 for name in rules), lit(True)
    )
    violations = constraints.count_violations(df, rules, load_keys)
    results = materialize(violations.withColumn("accepted", is_accepted))
    accepted_loads = results.filter("accepted").select(*load_keys)
    stored = table.append(
        lookup_join(df, accepted_loads, load_keys, "semi", match_nulls=True), label
    )
    stored_counts = stored.groupBy(*load_keys).agg(count("*").alias("stored_rows"))
    return null_safe_join(results, stored_counts, load_keys, "left").fillna(
        {"stored_rows": 0}
    )


def _with_report_metadata(
    summary: DataFrame, report_id: Column, run_at: Column
) -> DataFrame:
    return summary.select(
        report_id.alias("report_id"),
        lit(SILVER_TABLE_NAME).alias("table_name"),
        run_at.alias("run_timestamp"),
        "*",
    )


def _append_report(
    lake: Lake, summary: DataFrame, report_id: str, run_at: datetime
) -> DataFrame:
    enriched_summary = _with_report_metadata(
        summary, lit(report_id), timestamp_literal(run_at)
    )
    report = lake.dq_reports.append(enriched_summary, report_id)
    alerts = quality.build_alerts(report)
    if alert := alerts.first():
        lake.dq_alerts.append(alerts, report_id)
        log.warning(alert.message)
    return report
