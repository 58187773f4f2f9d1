"""Data skew reports for partitions and key values."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, spark_partition_id

from orderlake.operators.monitoring import aggregate_per_column
from orderlake.scratch import materialize

#: A partition or key is skewed when its row count exceeds this multiple of the mean.
SKEW_FACTOR = 2.0


def measure_partition_skew(
    df: DataFrame, column: str, factor: float = SKEW_FACTOR
) -> DataFrame:
    """Count rows per value of a partition column and compare each count with the mean."""
    sizes = materialize(df.groupBy(column).agg(count("*").alias("row_count")))
    size = col("row_count")
    mean = col("mean_rows")
    with_mean = sizes.withColumn("mean_rows", sizes.agg(avg(size)).scalar())
    return with_mean.withColumns({"ratio": size / mean, "skewed": size > factor * mean})


def measure_physical_skew(df: DataFrame, factor: float = SKEW_FACTOR) -> DataFrame:
    """Run :func:`measure_partition_skew` on the non-empty Spark partitions of ``df``."""
    partitions = df.select(spark_partition_id().alias("partition_id"))
    return measure_partition_skew(partitions, "partition_id", factor)


def find_skewed_keys(
    df: DataFrame, columns: Sequence[str], factor: float = SKEW_FACTOR
) -> DataFrame:
    """Return each column's hot keys that would skew a join or aggregation, with their row share."""
    counts = materialize(
        df.select(*(col(name).cast("string") for name in columns))
        .unpivot([], list(columns), "column_name", "key_value")
        .groupBy("column_name", "key_value")
        .agg(count("*").alias("row_count"))
    )
    size = col("row_count")
    stats = aggregate_per_column(
        counts, avg(size).alias("mean"), F.sum(size).alias("rows")
    )
    with_stats = counts.withColumns(
        {"mean_rows": stats["mean"], "share": size / stats["rows"]}
    )
    return with_stats.filter(size > factor * col("mean_rows"))
