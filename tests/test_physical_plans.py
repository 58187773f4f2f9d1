"""Test the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from orderlake.operators import gold, parsing
from orderlake.operators.quality import summarize_quality
from orderlake.queries import (
    analysis,
    dashboard,
    enrichment,
    governance,
    quality,
    retrieval,
)
from orderlake.queries.common import create_lake_with_silver, silver_orders
from orderlake.sources.inputs import ensure_parallelism, read_input
from tests.rows import get_physical_plan


def test_cleaning_partially_deduplicates_before_single_shuffle(spark, small_data_dir):
    plan = get_physical_plan(silver_orders(spark, small_data_dir))
    _, before_shuffle = plan.split("Exchange")
    assert re.search("WindowGroupLimit.*Partial", before_shuffle)


def test_gold_prunes_columns_and_time_travel_pushes_down_version_filter(
    spark, small_data_dir
):
    silver = create_lake_with_silver(spark, small_data_dir).silver
    revenue_plan = get_physical_plan(gold.daily_revenue(silver.read()))
    assert "partial_sum" in revenue_plan and revenue_plan.count("Exchange") == 1
    assert "product_name" not in revenue_plan
    time_travel_plan = get_physical_plan(silver.as_of_version(3))
    assert (
        "LessThanOrEqual(version,3)" in time_travel_plan
        and "Exchange" not in time_travel_plan
    )


def test_top_n_avoids_global_sort(spark, small_data_dir):
    plan = get_physical_plan(dashboard.top_customer_lookup(spark, small_data_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_top_products_applies_daily_rank_limit_before_shuffle(spark, small_data_dir):
    plan = get_physical_plan(gold.top_products(silver_orders(spark, small_data_dir)))
    assert re.search(
        r"Exchange hashpartitioning\(event_date.*\n.*dense_rank.*Partial", plan
    )


def test_orders_are_sampled_before_shuffle(spark, data_dir):
    _, before_shuffle = get_physical_plan(
        quality.quality_sample(spark, data_dir)
    ).split("Exchange")
    assert re.search("Filter.*xxhash64", before_shuffle)


def test_outlier_bounds_and_anomaly_filter_reuse_exchange(spark, small_data_dir):
    anomalies = quality.order_anomalies(spark, small_data_dir)
    anomalies.collect()
    assert "ReusedExchange" in get_physical_plan(anomalies)


def test_indexed_search_pushes_down_probed_cell_filter(spark, small_data_dir, setting):
    with setting("spark.sql.maxMetadataStringLength", "2000"):
        plan = get_physical_plan(
            retrieval.nearest_passages_indexed(spark, small_data_dir)
        )
    assert "PushedFilters: [In(cell_id" in plan


def test_messages_are_parsed_in_one_plan_node_without_shuffle(spark, small_data_dir):
    feed = read_input(spark, small_data_dir, "order_feed")
    plan = get_physical_plan(parsing.decode_orders(feed, feed.received_at))
    assert (
        sum("from_json" in node for node in plan.split("+- ")) == 1
        and "Exchange" not in plan
    )


def test_chunking_has_single_python_udf_node(spark, small_data_dir):
    assert (
        get_physical_plan(retrieval.chunk_documents(spark, small_data_dir)).count(
            "EvalPython"
        )
        == 1
    )


@pytest.mark.parametrize(
    "query",
    [
        analysis.rolling_value_by_rows,
        dashboard.revenue_share,
        enrichment.masked_enriched_orders,
        governance.detect_prompt_injection,
        governance.latency_summary,
        governance.redact_responses,
        quality.bronze_quality_checks,
        quality.numeric_drift,
        quality.order_anomalies,
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, small_data_dir, query):
    plan = get_physical_plan(query(spark, small_data_dir))
    assert not re.search("Python|InArrow|Cartesian|NestedLoop", plan)


def test_quality_report_shares_scan_for_checks_and_anomaly_count(spark, small_data_dir):
    silver = create_lake_with_silver(spark, small_data_dir).silver.read()
    plan = get_physical_plan(summarize_quality(silver))
    assert len(set(re.findall(r"ReadSchema: (.*)", plan))) == 3


def test_scan_is_repartitioned_only_with_fewer_partitions_than_cores(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    for num_partitions in {1, cores}:
        path = str(tmp_path / f"in {num_partitions} files")
        spark.range(0, 1000, numPartitions=num_partitions).write.parquet(path)
        plan = get_physical_plan(ensure_parallelism(spark.read.parquet(path)))
        assert ("Exchange" in plan) == (num_partitions < cores)
