"""Column profiling and drift detection between two periods.

Metrics are computed from value counts, which avoids skew by reducing a hot value to one row.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    explode,
    inline,
    lit,
    map_entries,
    map_from_entries,
    sort_array,
    struct,
    to_json,
    try_divide,
    unix_micros,
    when,
    zeroifnull,
)
from pyspark.sql.types import (
    ArrayType,
    DoubleType,
    FloatType,
    IntegralType,
    MapType,
    NumericType,
    StructField,
    StructType,
    TimestampType,
)

from orderlake.operators.ranking import with_running_totals
from orderlake.scratch import materialize

NUMERIC_DRIFT_THRESHOLD = 0.1
CATEGORICAL_DRIFT_THRESHOLD = 0.05


def profile_columns(df: DataFrame, period_col: str) -> DataFrame:
    """Compute row, null and exact distinct counts by ``period_col`` for all other columns.

    Numeric columns also get their minimum, maximum and mean.
    """
    column_structs = array(
        *(_to_typed_struct(field) for field in df.schema if field.name != period_col)
    )
    unpivoted_df = df.select(period_col, inline(column_structs))
    counts_df = unpivoted_df.groupBy(*unpivoted_df.columns).count()
    frequency = col("count")
    numeric_value = col("_number")
    is_null = col("_text").isNull() & col("_whole").isNull() & numeric_value.isNull()
    return counts_df.groupBy(period_col, "column_name").agg(
        F.sum(frequency).alias("row_count"),
        F.sum(when(is_null, frequency).otherwise(0)).alias("null_count"),
        count_if(~is_null).alias("distinct_count"),
        F.min(numeric_value).alias("min_value"),
        F.max(numeric_value).alias("max_value"),
        (F.sum(numeric_value * frequency) / F.sum(when(~is_null, frequency))).alias(
            "mean_value"
        ),
    )


def _to_typed_struct(field: StructField) -> Column:
    """Encode any column as a common struct, keeping values distinct with minimal string casting."""
    value = col(field.name)
    data_type = field.dataType
    field_exprs = {"_text": lit(None), "_whole": lit(None), "_number": lit(None)}
    if isinstance(data_type, NumericType):
        field_exprs["_number"] = value
    if isinstance(data_type, IntegralType):
        field_exprs["_whole"] = value
    elif isinstance(data_type, TimestampType):
        field_exprs["_whole"] = unix_micros(value)
    elif isinstance(data_type, MapType):
        field_exprs["_text"] = to_json(sort_array(map_entries(value)))
    elif isinstance(data_type, ArrayType | StructType):
        field_exprs["_text"] = to_json(value)
    elif not isinstance(data_type, FloatType | DoubleType):
        field_exprs["_text"] = value
    field_types = {"_text": "string", "_whole": "long", "_number": "double"}
    typed_fields = (
        field_exprs[name].cast(field_types[name]).alias(name) for name in field_exprs
    )
    return struct(lit(field.name).alias("column_name"), *typed_fields)


def numeric_drift(
    orders: DataFrame,
    columns: Sequence[str],
    current_from: date,
    threshold: float = NUMERIC_DRIFT_THRESHOLD,
    decimals: int = 2,
) -> DataFrame:
    """Compute each column's exact Kolmogorov-Smirnov distance between two periods.

    Rows before ``current_from`` are the baseline; rows on or after it are the current period.
    """
    value_exprs = {name: col(name).cast("double") for name in columns}
    counts_df = (
        _count_values_by_period(orders, value_exprs, current_from)
        .groupBy("column_name", F.round("value", decimals).alias("value"))
        .agg(F.sum("baseline").alias("baseline"), F.sum("current").alias("current"))
    )
    cumulative_df = with_running_totals(
        counts_df, ["column_name"], ["value"], ["baseline", "current"]
    )
    cdf_diff = try_divide("baseline_so_far", "baseline_total") - try_divide(
        "current_so_far", "current_total"
    )
    return _build_drift_report(
        cumulative_df.withColumn("gap", cdf_diff),
        columns,
        F.max(F.abs("gap")),
        threshold,
    )


def categorical_drift(
    orders: DataFrame,
    columns: Sequence[str],
    current_from: date,
    threshold: float = CATEGORICAL_DRIFT_THRESHOLD,
) -> DataFrame:
    """Compute each column's total variation distance between two periods.

    Rows before ``current_from`` are the baseline; rows on or after it are the current period.
    """
    value_exprs = {name: col(name).cast("string") for name in columns}
    counts_df = materialize(_count_values_by_period(orders, value_exprs, current_from))
    totals = aggregate_per_column(
        counts_df,
        F.sum("baseline").alias("baseline"),
        F.sum("current").alias("current"),
    )
    proportion_diff = try_divide("baseline", totals["baseline"]) - try_divide(
        "current", totals["current"]
    )
    return _build_drift_report(
        counts_df.withColumn("gap", proportion_diff),
        columns,
        F.sum(F.abs("gap")) / 2,
        threshold,
    )


def aggregate_per_column(df: DataFrame, *agg_exprs: Column) -> Column:
    """Return a struct of aggregates for each row's ``column_name`` group, without a window.

    The results are looked up in a scalar subquery: a small map with one entry per column.
    """
    summary_df = df.groupBy("column_name").agg(struct(*agg_exprs).alias("figures"))
    map_df = summary_df.agg(
        map_from_entries(collect_list(struct("column_name", "figures")))
    )
    return map_df.scalar()[col("column_name")]


def _count_values_by_period(
    orders: DataFrame, value_exprs: dict[str, Column], current_from: date
) -> DataFrame:
    """Count rows by column and non-null value in the ``baseline`` and ``current`` periods."""
    is_current = (col("event_date") >= current_from).alias("is_current")
    return (
        orders.select(
            is_current, *(value.alias(name) for name, value in value_exprs.items())
        )
        .unpivot("is_current", list(value_exprs), "column_name", "value")
        .dropna()
        .groupBy("column_name", "value")
        .agg(
            count_if(~col("is_current")).alias("baseline"),
            count_if("is_current").alias("current"),
        )
    )


def _build_drift_report(
    diffs_df: DataFrame, columns: Sequence[str], distance: Column, threshold: float
) -> DataFrame:
    """Build a drift report with one row per column, including columns that have no values."""
    column_names_df = diffs_df.sparkSession.range(1, numPartitions=1).select(
        explode(lit(list(columns))).alias("column_name")
    )
    return (
        diffs_df.unionByName(column_names_df, allowMissingColumns=True)
        .groupBy("column_name")
        .agg(
            zeroifnull(F.sum("baseline")).alias("baseline_rows"),
            zeroifnull(F.sum("current")).alias("current_rows"),
            distance.alias("distance"),
            (distance > threshold).eqNullSafe(True).alias("drifted"),
        )
    )
