"""Data quality constraints defined as named SQL predicates. A null result is a violation."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, count, count_if, expr, when

#: Constraints for a valid sale. Refunds and imputed zeros violate them.
ORDER_CONSTRAINTS = {
    "positive_price": "unit_price > 0 AND total_price > 0",
    "positive_quantity": "quantity > 0",
}


class ConstraintViolation(ValueError):
    """Raised when a write is rejected because rows violate the table's constraints."""


def _violates(predicate: str) -> Column:
    return ~expr(predicate).eqNullSafe(True)


def count_violations(
    df: DataFrame, rules: Mapping[str, str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return ``checked_rows`` and one violation count column per rule for each group."""
    violation_counts = (
        count_if(_violates(predicate)).alias(name) for name, predicate in rules.items()
    )
    return df.groupBy(*group_cols).agg(
        count("*").alias("checked_rows"), *violation_counts
    )


def validate_constraints(df: DataFrame, rules: Mapping[str, str]) -> DataFrame:
    """Return one row per ``constraint_name`` with ``checked_rows`` and ``violations``."""
    counts_df = count_violations(df, rules)
    report_df = counts_df.unpivot(
        "checked_rows", list(rules), "constraint_name", "violations"
    )
    return report_df.select("constraint_name", "checked_rows", "violations")


def require_constraints(df: DataFrame, rules: Mapping[str, str]) -> None:
    """Raise :class:`ConstraintViolation` if any row violates a rule."""
    if not rules:
        return
    counts = count_violations(df, rules).first()
    violations = [f"{name} ({counts[name]} rows)" for name in rules if counts[name]]
    if violations:
        raise ConstraintViolation(f"Rows break {', '.join(violations)}")


def split_by_constraints(
    df: DataFrame, rules: Mapping[str, str]
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into valid and invalid rows, adding sorted ``broken_rules`` to the latter."""
    is_invalid = _violates(
        " AND ".join(f"({predicate})" for predicate in rules.values())
    )
    violated_rules = array(
        *(when(_violates(rules[name]), name) for name in sorted(rules))
    )
    invalid_df = df.filter(is_invalid).withColumn(
        "broken_rules", array_compact(violated_rules)
    )
    return df.filter(~is_invalid), invalid_df
