"""Data quality checks, anomaly detection and summary reports.

Operators that accept ``by`` evaluate each group of those columns independently.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    shiftrightunsigned,
    sort_array,
    stddev_samp,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from orderlake.functions.money import percent
from orderlake.functions.text import render
from orderlake.operators.cleaning import has_total_mismatch
from orderlake.operators.joins import lookup_join
from orderlake.scratch import materialize

#: Valid sales regions. Values must match exactly.
SALES_REGIONS = (
    "North America",
    "Europe",
    "Asia Pacific",
    "Latin America",
    "Middle East",
    "Africa",
)

ALERT_MESSAGE = (
    "Data quality alert for {table_name}: score {score}%, {anomaly_count} anomalies."
)


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds. A check passes if its failure rate is strictly below its percentage."""

    null_pct: int = 5
    duplicate_pct: int = 1
    wrong_total_pct: int = 1
    unknown_region_pct: int = 5
    regions: Sequence[str] = SALES_REGIONS
    outlier_deviations: float = 3.0
    alert_below_score: float = 95.0
    alert_above_anomalies: int = 5


DEFAULT_RULES = QualityRules()

_ANOMALY_PREDICATE = "price_outlier OR non_positive"


class _Check(NamedTuple):
    name: str
    column: str
    threshold: int
    row_fails: Column | None


def sample_orders(
    orders: DataFrame, size: int = 10_000, seed: int = 42, total: int | None = None
) -> DataFrame:
    """Return a uniform sample of about ``size`` orders, or all if there are at most ``size``.

    Sampling hashes the order id, so it is independent of file layout and Spark can push the filter
    below deduplication. Pass the ``total`` number of orders, if known, to avoid a count.
    """
    total = orders.count() if total is None else total
    if total <= size:
        return orders
    uniform_hash = shiftrightunsigned(xxhash64(lit(seed), "order_id"), 11) / 2.0**53
    return orders.filter(uniform_hash < size / total)


def compute_numeric_profile(orders: DataFrame) -> DataFrame:
    """Return one row of summary statistics for ``total_price`` and ``quantity``."""
    return orders.agg(
        count("*").alias("total_records"),
        avg("total_price").alias("avg_price"),
        stddev_samp("total_price").alias("stddev_price"),
        F.min("total_price").alias("min_price"),
        F.max("total_price").alias("max_price"),
        avg("quantity").alias("avg_quantity"),
        stddev_samp("quantity").alias("stddev_quantity"),
    )


def compute_outlier_bounds(
    orders: DataFrame, rules: QualityRules = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Return ``stddev_price`` and price outlier bounds per group; null for under two orders."""
    # Clamp the mean: if all totals are equal, floating-point error could otherwise flag them all.
    mean = least(
        greatest(avg("total_price"), F.min("total_price")), F.max("total_price")
    )
    margin = rules.outlier_deviations * stddev_samp("total_price")
    return orders.groupBy(*by).agg(
        stddev_samp("total_price").alias("stddev_price"),
        when(margin.isNotNull(), greatest(mean - margin, lit(0.0))).alias(
            "lower_limit"
        ),
        (mean + margin).alias("upper_limit"),
    )


def anomalies(
    orders: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    by: Sequence[str] = (),
    baseline: DataFrame | None = None,
) -> DataFrame:
    """Return orders flagged as ``price_outlier`` or ``non_positive``.

    Outlier bounds are computed from ``baseline`` (e.g. a sample), which defaults to all orders.
    """
    return _with_anomaly_flags(
        orders, rules, by, orders if baseline is None else baseline
    ).filter(_ANOMALY_PREDICATE)


def _with_anomaly_flags(
    orders: DataFrame, rules: QualityRules, by: Sequence[str], baseline: DataFrame
) -> DataFrame:
    bounds = compute_outlier_bounds(baseline, rules, by)
    bounds = bounds.select(*by, struct("lower_limit", "upper_limit").alias("_normal"))
    if by:
        with_bounds = lookup_join(orders, materialize(bounds), by, match_nulls=True)
    else:
        with_bounds = orders.withColumn("_normal", bounds.scalar())
    in_bounds = expr("total_price BETWEEN _normal.lower_limit AND _normal.upper_limit")
    flags = {
        "price_outlier": in_bounds.eqNullSafe(False),
        "non_positive": expr("quantity <= 0 OR unit_price <= 0").eqNullSafe(True),
    }
    return with_bounds.withColumns(flags).drop("_normal")


def run_checks(orders: DataFrame, rules: QualityRules = DEFAULT_RULES) -> DataFrame:
    """Return one row per check: column nulls, duplicate ids, total mismatches, invalid regions."""
    return _aggregate_checks(orders, rules, by=()).select(
        "total_records", inline("checks")
    )


def summarize_quality(
    orders: DataFrame,
    rules: QualityRules = DEFAULT_RULES,
    by: Sequence[str] = (),
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return the score, nested checks, anomaly count, price statistics and alert flag per group.

    If ``sample`` is given, checks and price statistics use it, while anomalies are counted over
    all orders against the sample's :func:`compute_outlier_bounds`, which are also returned.
    """
    if sample is None:
        metrics = _aggregate_checks(orders, rules, by, count_anomalies=True)
        bound_columns = []
    else:
        grouped = _with_anomaly_flags(orders, rules, by, sample).groupBy(*by)
        totals = grouped.agg(count("*").alias("count"), _anomaly_count())
        metrics = _aggregate_checks(
            sample, rules, by, [totals, compute_outlier_bounds(sample, rules, by)]
        )
        bound_columns = ["stddev_price", "lower_limit", "upper_limit"]
    failed_checks = F.filter("checks", lambda check: check["status"] == "FAIL")
    failed_count = F.size(failed_checks).cast("long")
    passed_count = F.size("checks") - failed_count
    score = percent(passed_count, F.size("checks"))
    anomaly_count = zeroifnull("anomalies")
    alert = (score < rules.alert_below_score) | (
        anomaly_count > rules.alert_above_anomalies
    )
    return metrics.select(
        *by,
        col("total_records" if sample is None else "count").alias("total_records"),
        zeroifnull("total_records").alias("sample_size"),
        score.alias("dq_score"),
        passed_count.alias("checks_passed"),
        failed_count.alias("checks_failed"),
        sort_array(failed_checks["check_name"]).alias("failed_checks"),
        anomaly_count.alias("anomaly_count"),
        "avg_price",
        "max_price",
        *bound_columns,
        alert.alias("alert"),
        "checks",
    )


def build_alerts(reports: DataFrame) -> DataFrame:
    """Build a record with a formatted message for each stored report that raised an alert."""
    message = render(ALERT_MESSAGE, score=col("dq_score").cast("decimal(4,1)"))
    report_columns = (
        "report_id",
        "table_name",
        "run_timestamp",
        "dq_score",
        "anomaly_count",
    )
    return reports.filter("alert").select(*report_columns, message.alias("message"))


def _build_checks(columns: Sequence[str], rules: QualityRules) -> list[_Check]:
    unknown_region = ~col("region").isin(*rules.regions)
    return [
        *(
            _Check(f"null_check_{c}", c, rules.null_pct, col(c).isNull())
            for c in columns
        ),
        _Check("duplicate_orders", "order_id", rules.duplicate_pct, None),
        _Check(
            "price_consistency",
            "total_price",
            rules.wrong_total_pct,
            has_total_mismatch(),
        ),
        _Check("valid_region", "region", rules.unknown_region_pct, unknown_region),
    ]


def _anomaly_count() -> Column:
    return count_if(expr(_ANOMALY_PREDICATE)).alias("anomalies")


def _aggregate_checks(
    orders: DataFrame,
    rules: QualityRules,
    by: Sequence[str],
    extra_metrics: Sequence[DataFrame] = (),
    count_anomalies: bool = False,
) -> DataFrame:
    """Return ``total_records``, price statistics, ``checks`` and ``extra_metrics`` per group.

    Row-level checks and the anomaly count share one pass that shuffles no input rows. Duplicate
    detection shuffles only ids.
    """
    checks = _build_checks([name for name in orders.columns if name not in by], rules)
    df = _with_anomaly_flags(orders, rules, by, orders) if count_anomalies else orders
    metrics = df.groupBy(*by).agg(
        count("*").alias("total_records"),
        avg("total_price").alias("avg_price"),
        F.max("total_price").alias("max_price"),
        *(
            count_if(c.row_fails).alias(c.name)
            for c in checks
            if c.row_fails is not None
        ),
        *([_anomaly_count()] if count_anomalies else []),
    )
    duplicate_counts = (
        orders.groupBy(*by, "order_id")
        .count()
        .groupBy(*by)
        .agg(count_if(col("count") > 1).alias("duplicate_orders"))
    )
    for other_metrics in (duplicate_counts, *extra_metrics):
        metrics = metrics.unionByName(other_metrics, allowMissingColumns=True)
    # Each metric is set in one unioned row per group, so max() merges the rows without a join.
    aggregations = (
        F.max(name).alias(name) for name in metrics.columns if name not in by
    )
    combined = metrics.groupBy(*by).agg(*aggregations)

    def evaluate_check(check: Column) -> Column:
        failed_pct = percent(check["failed"], col("total_records"))
        return struct(
            check["name"].alias("check_name"),
            check["column"].alias("column_name"),
            zeroifnull(check["failed"]).alias("failed_count"),
            failed_pct.alias("failed_pct"),
            check["threshold"].alias("threshold"),
            when(failed_pct < check["threshold"], "PASS")
            .otherwise("FAIL")
            .alias("status"),
        )

    check_structs = [
        struct(
            lit(check.name).alias("name"),
            lit(check.column).alias("column"),
            lit(check.threshold).alias("threshold"),
            col(check.name).alias("failed"),
        )
        for check in checks
    ]
    return combined.withColumn(
        "checks", transform(array(*check_structs), evaluate_check)
    )
