"""Queries on data quality: checks, anomalies, reports, constraints, profiles and drift."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import trunc

from orderlake.operators import monitoring, quality
from orderlake.operators.cleaning import MEASURES, clean_orders, count_distinct_orders
from orderlake.operators.constraints import ORDER_CONSTRAINTS
from orderlake.operators.generation import LanguageModel
from orderlake.operators.order_inspection import checklist_model
from orderlake.plans import quality as jobs
from orderlake.queries.common import RUN_AT, create_lake_with_silver, silver_orders
from orderlake.queries.silver import SILVER_SQL
from orderlake.schemas import ORDER
from orderlake.sources.inputs import read_input
from orderlake.sources.lake import Lake

#: First day of the current period for drift detection; all earlier dates form the baseline.
DRIFT_CUTOFF_DATE = date(2024, 5, 1)

# The next three queries read a ``checked`` relation and evaluate each ``part`` independently.
CHECKS_PER_PART_SQL = f"""
WITH failures AS (
    SELECT part, unnest({[f"null_check_{name}" for name in ORDER.names]}) AS check_name,
           unnest({ORDER.names}) AS column_name, 5 AS threshold,
           unnest([{", ".join(f"{name} IS NULL" for name in ORDER.names)}]) AS fails
    FROM checked
    UNION ALL
    SELECT part, 'duplicate_orders', 'order_id', 1,
           row_number() OVER (PARTITION BY part, order_id) = 2
    FROM checked
    UNION ALL
    SELECT part, 'price_consistency', 'total_price', 1, quantity * unit_price <> total_price
    FROM checked
    UNION ALL
    SELECT part, 'valid_region', 'region', 5, region NOT IN {quality.SALES_REGIONS} FROM checked
)
SELECT part, check_name, column_name, count(*) FILTER (fails) AS failed_count,
       100 * failed_count / count(*) AS failed_pct, threshold,
       if(failed_pct < threshold, 'PASS', 'FAIL') AS status
FROM failures GROUP BY part, check_name, column_name, threshold
"""

ANOMALIES_PER_PART_SQL = """
SELECT part, order_id, customer_id, event_date, quantity, unit_price, total_price,
       s IS NOT NULL AND (total_price > m + 3 * s OR total_price < greatest(0, m - 3 * s))
           AS price_outlier,
       quantity <= 0 OR unit_price <= 0 AS non_positive
FROM checked
JOIN (SELECT part, avg(total_price) AS m, stddev_samp(total_price) AS s FROM checked GROUP BY part)
    USING (part)
WHERE price_outlier OR non_positive
"""

REPORT_PER_PART_SQL = f"""
SELECT part, total_records, 100 * checks_passed / 14 AS dq_score, checks_passed,
       14 - checks_passed AS checks_failed, coalesce(failed, []) AS failed_checks,
       coalesce(anomalies, 0) AS anomaly_count, avg_price, max_price,
       dq_score < 95 OR anomaly_count > 5 AS alert
FROM (SELECT part, count(*) AS total_records, avg(total_price) AS avg_price,
             max(total_price) AS max_price FROM checked GROUP BY part)
JOIN (SELECT part, count(*) FILTER (status = 'PASS') AS checks_passed,
             list(check_name ORDER BY check_name) FILTER (status = 'FAIL') AS failed
      FROM ({CHECKS_PER_PART_SQL}) GROUP BY part) USING (part)
LEFT JOIN (SELECT part, count(*) AS anomalies FROM ({ANOMALIES_PER_PART_SQL}) GROUP BY part)
    USING (part)
"""

BRONZE_CHECKS_SQL = f"""
WITH checked AS (SELECT 0 AS part, * FROM order_events)
SELECT * EXCLUDE (part) FROM ({CHECKS_PER_PART_SQL})
"""


def bronze_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the fourteen data quality checks on the raw order events."""
    return quality.run_checks(read_input(spark, data_dir, "order_events")).drop(
        "total_records"
    )


def quality_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic sample of about 10,000 silver orders."""
    bronze = read_input(spark, data_dir, "order_events")
    return quality.sample_orders(
        clean_orders(bronze), total=count_distinct_orders(bronze)
    )


def sampled_quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate silver data quality by running the fourteen checks on :func:`quality_sample`."""
    checks = quality.run_checks(quality_sample(spark, data_dir))
    result_cols = ["failed_count", "failed_pct", "threshold", "status"]
    return checks.selectExpr(
        "check_name", "column_name", "total_records AS sample_rows", *result_cols
    )


NUMERIC_PROFILE_SQL = f"""
SELECT count(*) AS total_records, avg(total_price) AS avg_price,
       stddev_samp(total_price) AS stddev_price, min(total_price) AS min_price,
       max(total_price) AS max_price, avg(quantity) AS avg_quantity,
       stddev_samp(quantity) AS stddev_quantity
FROM ({SILVER_SQL})
"""


def order_numeric_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for silver order totals and quantities."""
    return quality.compute_numeric_profile(silver_orders(spark, data_dir))


ANOMALIES_SQL = f"""
WITH checked AS (SELECT 0 AS part, * FROM ({SILVER_SQL}))
SELECT * EXCLUDE (part) FROM ({ANOMALIES_PER_PART_SQL})
"""


def order_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders with an outlier total or a non-positive quantity or unit price."""
    silver = silver_orders(spark, data_dir)
    return quality.anomalies(
        silver.select("order_id", "customer_id", "event_date", *MEASURES)
    )


QUALITY_REPORT_SQL = f"""
WITH checked AS (SELECT 0 AS part, * FROM ({SILVER_SQL}))
SELECT 'dq_report_20240715_000000' AS report_id, 'silver.orders' AS table_name,
       TIMESTAMPTZ '{RUN_AT}' AS run_timestamp, * EXCLUDE (part)
FROM ({REPORT_PER_PART_SQL})
"""


def quality_report_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the quality job on the full silver table and return the saved report."""
    report = jobs.run_quality_report(create_lake_with_silver(spark, data_dir), RUN_AT)
    return report.drop("sample_size", "checks")


def sampled_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a report with outlier bounds and checks from a sample, and anomalies from all rows."""
    report = jobs.run_quality_report(
        create_lake_with_silver(spark, data_dir), RUN_AT, sample_size=10_000
    )
    return report.withColumnRenamed("sample_size", "sample_rows").select(
        *["report_id", "table_name", "run_timestamp", "total_records", "sample_rows"],
        *[
            "avg_price",
            "stddev_price",
            "max_price",
            "lower_limit",
            "upper_limit",
            "anomaly_count",
        ],
        *["dq_score", "checks_passed", "checks_failed", "failed_checks", "alert"],
    )


DAILY_ALERTS_SQL = f"""
WITH checked AS (
    SELECT CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS part, * FROM ({SILVER_SQL})
)
SELECT part AS ingestion_date, total_records, checks_failed, dq_score, anomaly_count, alert
FROM ({REPORT_PER_PART_SQL})
"""


def daily_quality_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver's quality score and alert flag for each ingestion date."""
    return jobs.run_daily_reports(create_lake_with_silver(spark, data_dir)).select(
        "ingestion_date",
        "total_records",
        "checks_failed",
        "dq_score",
        "anomaly_count",
        "alert",
    )


def llm_order_quality_review(
    spark: SparkSession, data_dir: str, model: LanguageModel = checklist_model
) -> DataFrame:
    """Review sampled orders with a model (default: offline checklist) and return the report."""
    return jobs.run_model_inspection(
        create_lake_with_silver(spark, data_dir), model, RUN_AT
    )


GUARDED_LOADS_SQL = """
SELECT ingestion_timestamp, count(*) AS offered_rows,
       count(*) FILTER ((unit_price > 0 AND total_price > 0) IS NOT TRUE) AS price_violations,
       count(*) FILTER ((quantity > 0) IS NOT TRUE) AS quantity_violations,
       price_violations + quantity_violations = 0 AS accepted,
       if(accepted, offered_rows, 0) AS stored_rows
FROM order_events GROUP BY ingestion_timestamp
"""


def constraint_guarded_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append each bronze batch only if all of its rows satisfy the positive-value constraints."""
    table = Lake.scratch(spark).checked_orders
    table.add_constraints(ORDER_CONSTRAINTS)
    events = read_input(spark, data_dir, "order_events")
    return jobs.append_valid_loads(
        table, events, "ingestion_timestamp"
    ).withColumnsRenamed(
        {
            "checked_rows": "offered_rows",
            "positive_price": "price_violations",
            "positive_quantity": "quantity_violations",
        }
    )


QUARANTINE_SQL = f"""
SELECT order_id, quantity, unit_price, total_price,
       if(unit_price > 0 AND total_price > 0, [], ['positive_price'])
           || if(quantity > 0, [], ['positive_quantity']) AS broken_rules
FROM ({SILVER_SQL}) WHERE len(broken_rules) > 0
"""


def constraint_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine silver orders that fail a positive-value constraint and list their violations."""
    quarantined_df = jobs.quarantine_orders(create_lake_with_silver(spark, data_dir))
    return quarantined_df.select("order_id", *MEASURES, "broken_rules")


DAILY_PROFILE_SQL = f"WITH silver AS ({SILVER_SQL})" + "UNION ALL".join(f"""
    SELECT event_date, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count({name}) AS null_count, count(DISTINCT {name}) AS distinct_count,
           min(number) AS min_value, max(number) AS max_value, avg(number) AS mean_value
    FROM (SELECT *, CAST({name if name in MEASURES else "NULL"} AS DOUBLE) AS number FROM silver)
    GROUP BY event_date
    """ for name in ORDER.names if name != "event_date")


def column_profile_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a daily profile of every silver column."""
    profile = monitoring.profile_columns(silver_orders(spark, data_dir), "event_date")
    return Lake.scratch(spark).profile("silver").overwrite(profile)


def quality_report_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a monthly profile of the daily quality reports to track quality trends."""
    lake = create_lake_with_silver(spark, data_dir)
    metric_cols = [
        "total_records",
        "dq_score",
        "anomaly_count",
        "avg_price",
        "failed_checks",
    ]
    month = trunc("ingestion_date", "month").alias("report_month")
    reports = jobs.run_daily_reports(lake).select(month, *metric_cols)
    return lake.profile("reports").overwrite(
        monitoring.profile_columns(reports, "report_month")
    )


NUMERIC_DRIFT_SQL = f"""
WITH cells AS (
    SELECT event_date >= DATE '{DRIFT_CUTOFF_DATE}' AS later,
           unnest(['quantity', 'unit_price', 'total_price']) AS column_name,
           round(unnest([quantity, unit_price, total_price]), 2) AS value
    FROM ({SILVER_SQL}) WHERE event_date IS NOT NULL
), gaps AS (
    SELECT *, count_if(later) OVER below / nullif(count_if(later) OVER whole, 0)
              - count_if(NOT later) OVER below / nullif(count_if(NOT later) OVER whole, 0) AS gap
    FROM cells
    WINDOW whole AS (PARTITION BY column_name), below AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name, count(*) FILTER (NOT later) AS baseline_rows,
       count(*) FILTER (later) AS current_rows, max(abs(gap)) AS distance,
       coalesce(distance > 0.1, false) AS drifted
FROM gaps GROUP BY column_name
"""


def numeric_drift(
    spark: SparkSession, data_dir: str, current_from: date = DRIFT_CUTOFF_DATE
) -> DataFrame:
    """Detect drift in quantities, prices and totals relative to the baseline period."""
    return monitoring.numeric_drift(
        silver_orders(spark, data_dir), MEASURES, current_from
    )


CATEGORICAL_DRIFT_SQL = f"""
WITH cells AS (
    SELECT event_date >= DATE '{DRIFT_CUTOFF_DATE}' AS later,
           unnest(['region', 'product_id', 'product_name']) AS column_name,
           unnest([region, product_id, product_name]) AS value
    FROM ({SILVER_SQL}) WHERE event_date IS NOT NULL
), counts AS (
    SELECT column_name, count(*) FILTER (NOT later) AS b, count(*) FILTER (later) AS c
    FROM cells GROUP BY column_name, value
), gaps AS (
    SELECT *, b / nullif(sum(b) OVER whole, 0) - c / nullif(sum(c) OVER whole, 0) AS gap
    FROM counts WINDOW whole AS (PARTITION BY column_name)
)
SELECT column_name, CAST(sum(b) AS BIGINT) AS baseline_rows, CAST(sum(c) AS BIGINT) AS current_rows,
       sum(abs(gap)) / 2 AS distance, coalesce(distance > 0.05, false) AS drifted
FROM gaps GROUP BY column_name
"""


def categorical_drift(
    spark: SparkSession, data_dir: str, current_from: date = DRIFT_CUTOFF_DATE
) -> DataFrame:
    """Detect drift in the region and product distributions relative to the baseline period."""
    columns = ["region", "product_id", "product_name"]
    return monitoring.categorical_drift(
        silver_orders(spark, data_dir), columns, current_from
    )
