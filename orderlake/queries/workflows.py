"""Queries that run end-to-end workflows, including their reset and restart paths."""

from __future__ import annotations

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from orderlake.plans import workflows
from orderlake.plans.bronze import load_order_files
from orderlake.plans.dashboard import read_published_tables
from orderlake.plans.tasks import Stopped
from orderlake.queries.common import (
    RUN_AT,
    call_loads,
    create_lake_with_gold,
    create_lake_with_silver,
    stage_order_feed,
)
from orderlake.queries.ingestion import BRONZE_FROM_FILES_SQL
from orderlake.queries.silver import CLEANED_BRONZE_SQL, MERGED_SILVER_SQL
from orderlake.queries.streams import TOPIC_ORDERS_SQL
from orderlake.scratch import materialize
from orderlake.sources.inputs import read_input
from orderlake.sources.lake import Lake
from orderlake.streaming.replay import FileBackedTopic

# The enclosing statement must define a relation named ``silver``.
LAYER_SIZES_SQL = """
SELECT 'silver' AS table_name, count(*) AS row_count FROM silver
UNION ALL
SELECT 'daily_revenue', count(*) FROM (SELECT DISTINCT region, event_date FROM silver)
UNION ALL
SELECT 'top_products', count(*) FROM (
    SELECT event_date FROM silver GROUP BY product_id, product_name, event_date
    QUALIFY dense_rank() OVER (
        PARTITION BY event_date ORDER BY round(sum(total_price), 2) DESC) <= 10
)
UNION ALL
SELECT 'customer_ltv', count(*) FROM (SELECT DISTINCT customer_id, region FROM silver)
UNION ALL
SELECT 'regional_performance', count(DISTINCT region) FROM silver
UNION ALL
SELECT 'enriched_orders', count(*) FROM silver LEFT JOIN customer_accounts USING (customer_id)
"""

SALES_CHAIN_SQL = f"""
WITH bronze AS ({BRONZE_FROM_FILES_SQL}), silver AS ({CLEANED_BRONZE_SQL}),
     enriched AS (SELECT * FROM silver LEFT JOIN customer_accounts USING (customer_id))
SELECT (SELECT count(*) FROM bronze) AS bronze_rows, count(*) AS silver_rows,
       (SELECT CAST(sum(row_count) AS BIGINT) FROM ({LAYER_SIZES_SQL})
        WHERE table_name NOT IN ('silver', 'enriched_orders')) AS gold_rows,
       (SELECT count(*) FROM enriched) AS enriched_rows,
       (SELECT coalesce(100 * avg(if(customer_name <> 'Unknown', 1, 0)), 0) FROM enriched)
           AS match_rate,
       sum(total_price) AS total_revenue, nullif(count(*), 0) AS total_orders
FROM silver
"""


def sales_chain_files_to_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process the order files through every layer and return the dashboard KPIs."""
    customers_df = read_input(spark, data_dir, "customer_accounts")
    landing_dir = stage_order_feed(spark, data_dir)
    return workflows.run_sales_chain(
        Lake.scratch(spark), landing_dir, customers_df, RUN_AT
    )


WORKFLOW_TABLE_SIZES_SQL = f"""
WITH bronze AS (
    SELECT * FROM order_events UNION ALL SELECT * EXCLUDE (message_id) FROM ({TOPIC_ORDERS_SQL})
), silver AS ({CLEANED_BRONZE_SQL})
{LAYER_SIZES_SQL}
UNION ALL SELECT 'bronze', count(*) FROM bronze
UNION ALL SELECT 'enrichment_metrics', 4
UNION ALL SELECT 'dq_reports', 1
"""


def sales_workflow_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the order workflow, interrupt it after silver is written, then resume to completion."""
    lake = Lake.scratch(spark)
    lake.bronze.overwrite(read_input(spark, data_dir, "order_events"))
    feed_df = read_input(spark, data_dir, "order_feed")
    topic = FileBackedTopic(feed_df)
    topic.deliver(feed_df)
    workflow_args = (
        lake,
        topic.stream(),
        read_input(spark, data_dir, "customer_accounts"),
        RUN_AT,
    )
    with suppress(Stopped):
        workflows.run_order_workflow(*workflow_args, should_stop=lake.silver.exists)
    return workflows.run_order_workflow(*workflow_args)


REBUILT_LAYER_SIZES_SQL = f"""
SELECT 'merge' AS run_mode, * FROM (WITH silver AS ({MERGED_SILVER_SQL}) {LAYER_SIZES_SQL})
UNION ALL
SELECT 'reset', * FROM (
    WITH bronze AS ({BRONZE_FROM_FILES_SQL}), silver AS ({CLEANED_BRONZE_SQL}) {LAYER_SIZES_SQL}
)
"""


def reset_and_rebuild_layers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the layers from new bronze data in merge then reset mode, returning row counts."""
    lake = create_lake_with_silver(spark, data_dir)
    load_order_files(lake, stage_order_feed(spark, data_dir), RUN_AT)
    customers_df = read_input(spark, data_dir, "customer_accounts")

    def refresh_and_count(mode: str) -> DataFrame:
        workflows.refresh_layers(lake, customers_df, RUN_AT, reset=mode == "reset")
        row_counts_df = workflows.count_table_rows(workflows.get_order_tables(lake))
        return row_counts_df.select(lit(mode).alias("run_mode"), "*")

    # Materialize the merge run's row counts before the reset overwrites the tables.
    return materialize(refresh_and_count("merge")).unionByName(
        refresh_and_count("reset")
    )


def publish_catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the order tables and query them from a new session before and after a merge."""
    lake = Lake.scratch(spark)
    customers_df = read_input(spark, data_dir, "customer_accounts")

    def read_snapshot(stage: str) -> DataFrame:
        return read_published_tables(lake).select(lit(stage).alias("stage"), "*")

    lake.bronze.overwrite(read_input(spark, data_dir, "order_events"))
    workflows.refresh_layers(lake, customers_df, RUN_AT)
    lake.publish_tables()
    before_merge_df = read_snapshot("loaded")
    load_order_files(lake, stage_order_feed(spark, data_dir), RUN_AT)
    workflows.refresh_layers(lake, customers_df, RUN_AT)
    return before_merge_df.unionByName(read_snapshot("merged"))


def assistant_workflow_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the assistant workflow, interrupt it after the first audit log load, then resume it."""
    lake = create_lake_with_gold(spark, data_dir)
    inputs = workflows.AssistantInputs(
        documents=read_input(spark, data_dir, "kb_documents"),
        passages=read_input(spark, data_dir, "kb_passages"),
        questions=read_input(spark, data_dir, "eval_questions"),
        tickets=read_input(spark, data_dir, "support_tickets"),
        call_loads=call_loads(spark, data_dir),
    )
    with suppress(Stopped):
        audit_log_exists = lake.model_audit_log.exists
        workflows.run_assistant_workflow(
            lake, inputs, RUN_AT, should_stop=audit_log_exists
        )
    return workflows.run_assistant_workflow(lake, inputs, RUN_AT)
