from collections import Counter
from statistics import mean

from pyspark.sql.functions import col, least, lit, nullif, spark_partition_id, when

from orderlake.operators import layout
from orderlake.plans import maintenance
from orderlake.queries import maintenance as queries
from orderlake.queries.common import silver_orders
from tests.compare import run_sql
from tests.rows import NOON, noon_plus, order, orders, collect_records, values


def test_compaction_preserves_rows_and_respects_max_file_rows(spark, lake):
    df = spark.range(1000, numPartitions=25).select((col("id") % 300).alias("id"))
    lake.bronze.overwrite(df)
    maintenance.compact(lake.bronze, max_file_rows=300)
    stats = layout.compute_file_stats(lake.bronze.read()).first()
    assert 4 <= stats.file_count <= 8 and stats.largest_file_rows <= 300
    assert values(lake.bronze.read(), "id") == values(df, "id")


def test_repartition_by_day_separates_days_and_splits_large_partitions(spark, lake):
    df = spark.range(900).withColumn("day", nullif(least("id", lit(3)), lit(0)))
    stored = lake.bronze.overwrite(
        layout.repartition_by_day(df, col("day"), file_rows=300)
    )
    file_day_pairs = set(
        values(stored.withColumn("file", layout.file_number()), "file", "day")
    )
    assert file_day_pairs == {(0, None), (1, 1), (2, 2), (3, 3), (4, 3), (5, 3)}
    assert stored.count() == 900


def test_compaction_merges_daily_bronze_files(spark, small_data_dir):
    after, before = collect_records(
        queries.compact_small_files(spark, small_data_dir), "stage"
    )
    (expected,) = run_sql(
        """SELECT count(*) AS row_count, count(DISTINCT order_id) AS distinct_orders,
                  sum(quantity) AS total_units, count(DISTINCT ingestion_timestamp::DATE) AS days
           FROM order_events""",
        small_data_dir,
    ).to_pylist()
    assert (before["file_count"], after["file_count"]) == (expected.pop("days"), 1)
    assert expected.items() <= before.items() and expected.items() <= after.items()


def test_clustering_enables_file_skipping_on_either_column(spark, data_dir):
    rows = collect_records(
        queries.cluster_by_region_and_day(spark, data_dir), "order_id"
    )
    sizes = Counter(row["file_no"] for row in rows)
    assert sorted(sizes) == list(range(32))
    assert max(sizes.values()) <= 3 * mean(sizes.values())
    for column in ("region", "event_date"):
        files_per_value = Counter(
            value for value, _ in {(row[column], row["file_no"]) for row in rows}
        )
        assert mean(files_per_value[row[column]] for row in rows) <= len(sizes) / 2

    output_columns = ["order_id", "region", "event_date", "total_price"]
    expected = values(silver_orders(spark, data_dir), *output_columns)
    assert [tuple(row[c] for c in output_columns) for row in rows] == expected


def test_clustering_splits_hot_composite_key(spark):
    skewed_key = when(col("id") % 3 > 0, col("id")).otherwise(-1)
    df = spark.range(9000).withColumns({"a": skewed_key, "b": lit(None).cast("date")})
    partition_counts = (
        layout.z_order(df, ["a", "b"], 12).groupBy(spark_partition_id()).count()
    )
    sizes = values(partition_counts, "count")
    assert (len(sizes), sum(sizes)) == (12, 9000) and max(sizes) < 1500


def test_maintenance_preserves_rows_and_enforces_only_satisfied_constraints(
    spark, lake
):
    lake.silver.merge(
        orders(spark, order("A", quantity=0), order("B", unit_price=0.0)), NOON
    )
    lake.silver.merge(orders(spark, order("A")), noon_plus(days=1))
    before = collect_records(lake.silver.read(), "order_id")

    price, quantity = collect_records(
        maintenance.maintain_silver(lake, noon_plus(days=30)), "constraint_name"
    )
    assert (price["checked_rows"], price["violations"], price["enforced"]) == (
        2,
        1,
        False,
    )
    assert (quantity["violations"], quantity["enforced"], quantity["file_count"]) == (
        0,
        True,
        1,
    )
    assert list(lake.silver.storage.constraints()) == ["positive_quantity"]
    assert collect_records(lake.silver.read(), "order_id") == before
    assert lake.silver.changes().count() == 2

    loads_before_rerun = lake.silver.storage.loads()
    maintenance.maintain_silver(lake, noon_plus(days=31))
    assert lake.silver.storage.loads() == loads_before_rerun
    lake.silver.storage.drop_constraint("positive_quantity")
    assert lake.silver.storage.constraints() == {}


def test_maintenance_counts_silver_constraint_violations(spark, small_data_dir):
    silver = collect_records(silver_orders(spark, small_data_dir))
    price, quantity = collect_records(
        queries.silver_table_maintenance(spark, small_data_dir), "constraint_name"
    )
    assert price["violations"] == sum(
        min(o["unit_price"], o["total_price"]) <= 0 for o in silver
    )
    assert quantity["violations"] == sum(o["quantity"] <= 0 for o in silver)
    assert quantity["checked_rows"] == len(silver) and quantity["total_bytes"] > 0
