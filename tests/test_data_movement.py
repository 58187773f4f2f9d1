"""Tests for the shuffle and write volume of the order jobs. All rows are synthetic."""

import pyarrow.parquet as pq
from pyspark.sql.functions import broadcast, col, lit, nullif, sha2

from orderlake import files
from orderlake.operators import sieve
from orderlake.plans import maintenance
from orderlake.plans.silver import refresh_silver
from orderlake.scratch import materialize
from orderlake.sources import landing
from orderlake.streaming.replay import FileBackedTopic
from tests.rows import NOON, noon_plus, messages, order, make_order_json, orders, values

# The note column barely compresses, so shuffling full rows costs at least this many bytes per row.
NOTE_BYTES = 128


def generate_orders(spark, count, **changes):
    id_col = col("id").cast("string")
    ids_df = spark.range(count).select(
        id_col.alias("order_id"), sha2(id_col, 512).alias("note")
    )
    template_df = orders(spark, order(**changes)).drop("order_id")
    return materialize(ids_df.crossJoin(broadcast(template_df)))


def test_undersized_bloom_filter_has_no_false_negatives(spark, monkeypatch):
    monkeypatch.setattr(sieve, "SIEVE_WORDS", 4)
    df = spark.range(500).select(nullif("id", lit(0)).alias("key"))
    keys_df = df.filter("key IS NULL OR key < 50").select(col("key").cast("int"))
    candidates_df, unmatched_df = sieve.bloom_split_by_keys(df, keys_df, ["key"])
    assert set(values(keys_df, "key")) < set(values(candidates_df, "key"))
    assert values(candidates_df.union(unmatched_df), "key") == values(df, "key")


def test_upserting_a_fifth_of_the_table_avoids_merge_on_read(spark, lake):
    lake.silver.overwrite(generate_orders(spark, 1_000_000).drop("note"), NOON)
    refresh_silver(
        lake,
        generate_orders(spark, 210_000, quantity=2).drop("note"),
        noon_plus(days=1),
    )
    assert len(lake.silver.storage.current_loads()) == 1
    assert values(lake.silver.read().groupBy("quantity").count(), "count") == [
        210_000,
        790_000,
    ]


def test_restored_order_files_are_compressed(spark, tmp_path):
    lines = sorted(make_order_json(f"A{n}") for n in range(2000))
    output_dir = str(tmp_path)
    landing.restore_files(messages(spark, *lines), output_dir)
    assert files.size(spark, output_dir) < sum(map(len, lines)) / 5
    assert values(landing.read_lines(spark, output_dir), "body") == lines


def test_table_staging_and_topic_files_use_zstd(spark, lake):
    staged_df = generate_orders(spark, 100)
    topic = FileBackedTopic(staged_df)
    topic.deliver(staged_df)
    table_dfs = [
        table.overwrite(staged_df) for table in (lake.bronze, lake.enriched_orders)
    ]
    for stored_df in [staged_df, spark.read.parquet(topic._folder), *table_dfs]:
        footers = [pq.read_metadata(uri) for uri in stored_df.inputFiles()]
        assert {footer.row_group(0).column(0).compression for footer in footers} == {
            "ZSTD"
        }


def test_clustering_splits_large_sort_across_tasks_at_low_parallelism(
    spark, lake, monkeypatch
):
    lake.silver.overwrite(spark.range(2_000_000).toDF("order_id"), NOON)
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 1)
    maintenance.cluster(lake.silver, ["order_id"])
    assert (len(lake.silver.read().inputFiles()), lake.silver.read().count()) == (
        2,
        2_000_000,
    )
