"""Queries that clean orders and merge them into the silver table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StringType, StructField

from orderlake.operators import cleaning
from orderlake.plans.bronze import load_order_files
from orderlake.plans.silver import refresh_silver
from orderlake.queries.common import RUN_AT, create_lake_with_silver, stage_order_feed
from orderlake.queries.ingestion import LOADED_FILES_SQL
from orderlake.sources.inputs import read_input
from orderlake.sources.lake import Lake

# The next two queries expect the enclosing statement to define a ``bronze`` relation.
DEDUPLICATED_BRONZE_SQL = """
SELECT * FROM (
    SELECT * REPLACE (
        coalesce(order_id, 'UNKNOWN') AS order_id,
        coalesce(customer_id, 'UNKNOWN') AS customer_id,
        coalesce(product_id, 'UNKNOWN') AS product_id,
        coalesce(product_name, 'Unknown Product') AS product_name,
        coalesce(quantity, 0) AS quantity,
        coalesce(unit_price, 0) AS unit_price,
        coalesce(total_price, 0) AS total_price,
        coalesce(region, 'Unknown Region') AS region)
    FROM bronze
) AS filled
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ingestion_timestamp DESC, filled) = 1
"""

CLEANED_BRONZE_SQL = f"""
SELECT * REPLACE (quantity * unit_price AS total_price) FROM ({DEDUPLICATED_BRONZE_SQL})
"""

SILVER_SQL = f"WITH bronze AS (SELECT * FROM order_events) {CLEANED_BRONZE_SQL}"


def silver_clean_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the bronze order events and write one row per order to the silver table."""
    lake = Lake.scratch(spark)
    refresh_silver(lake, read_input(spark, data_dir, "order_events"), RUN_AT)
    return lake.silver.read()


MERGED_WITH_NEW_COLUMNS_SQL = f"""
WITH incoming AS (WITH bronze AS ({LOADED_FILES_SQL}) {CLEANED_BRONZE_SQL})
SELECT * FROM ({SILVER_SQL}) WHERE order_id NOT IN (SELECT order_id FROM incoming)
UNION ALL BY NAME
SELECT * FROM incoming
"""

MERGED_SILVER_SQL = (
    f"SELECT * EXCLUDE (channel, coupon_code) FROM ({MERGED_WITH_NEW_COLUMNS_SQL})"
)


def silver_merge_new_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert newly loaded orders and corrections into the silver table."""
    lake = create_lake_with_silver(spark, data_dir)
    load_order_files(lake, stage_order_feed(spark, data_dir), RUN_AT)
    refresh_silver(lake, run_at=RUN_AT)
    return lake.silver.read()


def silver_merge_new_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a batch into silver, evolving the schema to add ``channel`` and ``coupon_code``."""
    lake = create_lake_with_silver(spark, data_dir)
    new_fields = [
        StructField(name, StringType()) for name in ("channel", "coupon_code")
    ]
    load_order_files(
        lake, stage_order_feed(spark, data_dir), RUN_AT, extra_fields=new_fields
    )
    refresh_silver(lake, run_at=RUN_AT)
    return lake.silver.read()


CLEANING_COUNTS_SQL = f"""
WITH bronze AS (SELECT * FROM order_events)
SELECT (SELECT count(*) FROM bronze) AS bronze_rows,
       count(*) AS silver_rows,
       (SELECT count(*) FROM bronze) - count(*) AS removed_rows,
       (SELECT count(*) FROM bronze WHERE order_id IS NULL) AS rows_without_id,
       count(*) FILTER (quantity * unit_price <> total_price) AS invalid_prices,
       count(*) FILTER (abs(quantity * unit_price - total_price) > 0.005) AS material_price_errors
FROM ({DEDUPLICATED_BRONZE_SQL})
"""


def silver_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows removed and the totals corrected during cleaning."""
    return cleaning.compute_cleaning_metrics(
        read_input(spark, data_dir, "order_events")
    )


REPAIRED_TOTALS_SQL = f"""
WITH bronze AS (SELECT * FROM order_events)
SELECT order_id, quantity, unit_price, total_price, quantity * unit_price AS calculated_total
FROM ({DEDUPLICATED_BRONZE_SQL}) WHERE abs(calculated_total - total_price) > 0.005
"""


def silver_repaired_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return original and recalculated order totals that differ by more than half a cent."""
    deduplicated_df = cleaning.deduplicate_orders(
        read_input(spark, data_dir, "order_events")
    )
    invalid_df = cleaning.flag_prices(
        deduplicated_df, cleaning.MATERIAL_ERROR_THRESHOLD
    ).filter("NOT price_valid")
    return invalid_df.select(
        "order_id", "quantity", "unit_price", "total_price", "calculated_total"
    )
