"""Queries on table history, file layout and skew."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, struct, zeroifnull

from orderlake.functions.times import utc_date
from orderlake.operators import layout, skew
from orderlake.plans import maintenance
from orderlake.plans.silver import backfill_daily_versions
from orderlake.queries.common import RUN_AT, create_lake_with_silver, silver_orders
from orderlake.queries.silver import CLEANED_BRONZE_SQL, SILVER_SQL
from orderlake.sources.inputs import read_input
from orderlake.sources.lake import Lake
from orderlake.sources.versioned import VersionedTable

READ_AS_OF = datetime(2024, 5, 15, 12, tzinfo=UTC)
EXPIRE_AT = datetime(2024, 7, 1, 6, tzinfo=UTC)


def _create_silver_with_daily_versions(
    spark: SparkSession, data_dir: str
) -> VersionedTable:
    lake = Lake.scratch(spark)
    backfill_daily_versions(lake, read_input(spark, data_dir, "order_events"))
    return lake.silver


DAILY_CHANGES_SQL = f"""
WITH bronze AS (
    SELECT * EXCLUDE (day), dense_rank() OVER (ORDER BY day) - 1 AS version,
           timezone('UTC', day + INTERVAL 1 DAY) AS committed_at
    FROM (SELECT *, CAST(timezone('UTC', ingestion_timestamp) AS DATE) AS day FROM order_events)
)
{CLEANED_BRONZE_SQL.replace("PARTITION BY order_id", "PARTITION BY order_id, version")}
"""

VERSION_HISTORY_SQL = f"""
SELECT version, committed_at, count(*) FILTER (is_new) AS rows_inserted,
       count(*) FILTER (NOT is_new) AS rows_updated,
       CAST(sum(count(*) FILTER (is_new)) OVER (ORDER BY version) AS BIGINT) AS total_rows
FROM (
    SELECT *, version = min(version) OVER (PARTITION BY order_id) AS is_new
    FROM ({DAILY_CHANGES_SQL})
)
GROUP BY version, committed_at ORDER BY version DESC LIMIT 10
"""


def silver_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last ten daily versions of silver with inserted and updated row counts."""
    return _create_silver_with_daily_versions(spark, data_dir).history(10)


AS_OF_VERSION_SQL = f"""
SELECT * EXCLUDE (committed_at) FROM ({DAILY_CHANGES_SQL}) WHERE version <= 90
QUALIFY version = max(version) OVER (PARTITION BY order_id)
"""


def silver_as_of_version(
    spark: SparkSession, data_dir: str, version: int = 90
) -> DataFrame:
    """Return a snapshot of the silver table as of the given version."""
    return (
        _create_silver_with_daily_versions(spark, data_dir)
        .as_of_version(version)
        .drop("committed_at")
    )


AS_OF_TIME_SQL = f"""
SELECT * EXCLUDE (version) FROM ({DAILY_CHANGES_SQL})
WHERE committed_at <= TIMESTAMPTZ '{READ_AS_OF}'
QUALIFY version = max(version) OVER (PARTITION BY order_id)
"""


def silver_as_of_time(
    spark: SparkSession, data_dir: str, timestamp: datetime = READ_AS_OF
) -> DataFrame:
    """Return a snapshot of the silver table as of the given timestamp."""
    return (
        _create_silver_with_daily_versions(spark, data_dir)
        .as_of_time(timestamp)
        .drop("version")
    )


RETAINED_HISTORY_SQL = f"""
SELECT * EXCLUDE (recent) FROM (
    SELECT *, committed_at > TIMESTAMPTZ '{EXPIRE_AT}' - INTERVAL 168 HOURS AS recent
    FROM ({DAILY_CHANGES_SQL})
)
QUALIFY recent OR version = max(version) OVER (PARTITION BY order_id, recent)
"""


def history_retention(
    spark: SparkSession, data_dir: str, now: datetime = EXPIRE_AT
) -> DataFrame:
    """Expire silver history older than seven days and return the retained changes."""
    silver = _create_silver_with_daily_versions(spark, data_dir)
    maintenance.expire_history(silver, now)
    return silver.changes().drop("replaced_in", "replaced_at")


def silver_table_maintenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run maintenance on the silver table and report on its constraints and files."""
    return maintenance.maintain_silver(create_lake_with_silver(spark, data_dir), RUN_AT)


def compact_small_files(
    spark: SparkSession, data_dir: str, max_file_rows: int = maintenance.MAX_FILE_ROWS
) -> DataFrame:
    """Write bronze as daily files, compact it and return table statistics before and after."""

    def compute_table_stats(stage: str, df: DataFrame) -> DataFrame:
        file_stats = layout.compute_file_stats(df).select(struct("*")).scalar()
        row_stats = df.agg(
            lit(stage).alias("stage"),
            count("*").alias("row_count"),
            count_distinct("order_id").alias("distinct_orders"),
            zeroifnull(F.sum("quantity")).alias("total_units"),
        )
        return row_stats.withColumn("files", file_stats).select(
            *row_stats.columns, "files.*"
        )

    table = Lake.scratch(spark).bronze
    events = read_input(spark, data_dir, "order_events")
    daily_df = table.overwrite(
        layout.repartition_by_day(events, utc_date("ingestion_timestamp"))
    )
    compacted_df = maintenance.compact(table, max_file_rows)
    return compute_table_stats("before", daily_df).unionByName(
        compute_table_stats("after", compacted_df)
    )


def cluster_by_region_and_day(
    spark: SparkSession, data_dir: str, num_files: int = 32
) -> DataFrame:
    """Z-order the silver table by region and day and return each order with its file number."""
    silver = create_lake_with_silver(spark, data_dir).silver
    maintenance.cluster(silver, ["region", "event_date"], num_files)
    return silver.storage.read().select(
        "order_id",
        "region",
        "event_date",
        "total_price",
        layout.file_number().alias("file_no"),
    )


PARTITION_SKEW_SQL = f"""
SELECT event_date, count(*) AS row_count, avg(count(*)) OVER () AS mean_rows,
       row_count / mean_rows AS ratio, row_count > 2 * mean_rows AS skewed
FROM ({SILVER_SQL}) GROUP BY event_date
"""


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare silver's daily row counts with the mean, and also report its physical partitions."""
    return maintenance.report_skew(create_lake_with_silver(spark, data_dir))


SKEWED_KEYS_SQL = f"""
SELECT column_name, key_value, count(*) AS row_count, avg(count(*)) OVER whole AS mean_rows,
       CAST(row_count / sum(count(*)) OVER whole AS DOUBLE) AS share
FROM (
    SELECT unnest(['customer_id', 'product_id', 'region']) AS column_name,
           unnest([customer_id, product_id, region]) AS key_value
    FROM ({SILVER_SQL})
)
GROUP BY column_name, key_value
WINDOW whole AS (PARTITION BY column_name)
QUALIFY row_count > 2 * mean_rows
"""


def skewed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers, products and regions with more than twice the mean order count."""
    return skew.find_skewed_keys(
        silver_orders(spark, data_dir), ["customer_id", "product_id", "region"]
    )
