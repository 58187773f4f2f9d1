"""Input and setup helpers shared across queries."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from orderlake.functions.times import timestamp_literal
from orderlake.operators.cleaning import clean_orders
from orderlake.plans.gold import refresh_gold
from orderlake.scratch import new_scratch_dir
from orderlake.sources import landing
from orderlake.sources.inputs import ensure_parallelism, read_input
from orderlake.sources.lake import Lake

#: Fixed run timestamp, so that query results are reproducible.
RUN_AT = datetime(2024, 7, 15, tzinfo=UTC)

#: The call log is audited in two batches, split at this timestamp.
SECOND_CALL_LOAD_START = datetime(2024, 4, 1, tzinfo=UTC)


def silver_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cleaned ``order_events`` without materializing them, for use in a single plan."""
    return clean_orders(read_input(spark, data_dir, "order_events"))


def create_lake_with_silver(spark: SparkSession, data_dir: str) -> Lake:
    """Create a scratch lake whose silver table holds the cleaned ``order_events``."""
    lake = Lake.scratch(spark)
    bronze = read_input(spark, data_dir, "order_events")
    lake.silver.overwrite(clean_orders(bronze, bronze_rows=bronze.count()), RUN_AT)
    return lake


def create_lake_with_gold(
    spark: SparkSession, data_dir: str, *table_names: str
) -> Lake:
    """Create a scratch lake with silver and the named gold tables (all four by default)."""
    lake = create_lake_with_silver(spark, data_dir)
    refresh_gold(lake, only=table_names)
    return lake


def stage_order_feed(spark: SparkSession, data_dir: str) -> str:
    """Restore the files archived in ``order_feed`` to a new landing directory; return its path."""
    landing_dir = new_scratch_dir(spark, "landing")
    landing.restore_files(read_input(spark, data_dir, "order_feed"), landing_dir)
    return landing_dir


def call_loads(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Split the model call log into two batches, keyed by label."""
    calls = ensure_parallelism(read_input(spark, data_dir, "model_calls"))
    is_before_cutoff = col("called_at") < timestamp_literal(SECOND_CALL_LOAD_START)
    return {
        "earlier_calls": calls.filter(is_before_cutoff),
        "later_calls": calls.filter(~is_before_cutoff),
    }
