import json
from datetime import date
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col, lit, raise_error, when

from orderlake import files, scratch
from orderlake.operators.constraints import ORDER_CONSTRAINTS, ConstraintViolation
from orderlake.plans.maintenance import expire_history
from orderlake.plans.silver import backfill_daily_versions
from orderlake.schemas import CUSTOMER
from orderlake.sources import catalog, tables
from orderlake.sources.inputs import read_records
from orderlake.sources.lake import Lake
from tests.rows import (
    NOON,
    noon_plus,
    order,
    orders,
    get_physical_plan,
    collect_records,
    table,
    values,
)


def reopen_lake(lake):
    return Lake(lake.spark, lake.root)


def failing(rows):
    """Return a DataFrame whose write fails in the task that processes order B."""
    failing_region = when(col("order_id") == "B", raise_error("disk lost")).otherwise(
        col("region")
    )
    return rows.repartition(2).withColumn("region", failing_region)


def test_overwrite_replaces_rows_and_schema(spark, lake):
    assert not lake.daily_revenue.exists()
    lake.daily_revenue.overwrite(orders(spark, order()))
    lake.daily_revenue.overwrite(spark.range(2))
    assert collect_records(reopen_lake(lake).daily_revenue.read(), "id") == [
        {"id": 0},
        {"id": 1},
    ]


def test_failed_overwrite_preserves_table_and_catalog_view(spark, lake):
    lake.daily_revenue.overwrite(orders(spark, order("A")))
    lake.publish_tables()
    with pytest.raises(Exception, match="disk lost"):
        lake.daily_revenue.overwrite(failing(orders(spark, order("B"), order("C"))))
    for df in (lake.daily_revenue.read(), lake.view("gold.daily_revenue")):
        assert values(df, "order_id") == ["A"]

    reopen_lake(lake).daily_revenue.overwrite(orders(spark, order("D")))
    assert values(lake.view("gold.daily_revenue"), "order_id") == ["D"]
    assert len(lake.daily_revenue.obsolete_folders()) == 2


def test_small_merges_are_compacted_without_full_rewrite(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LOADS", 3)
    silver = lake.silver
    silver.overwrite(
        spark.range(20_000).selectExpr("string(id) AS order_id", "0 AS quantity")
    )
    lake.publish_tables()
    (base_load,) = silver.storage.current_loads()
    for n in range(1, 7):
        batch_df = table(
            spark,
            "order_id string, quantity int, note string",
            [(str(n % 2), n, "new")],
        )
        silver.merge(batch_df)
        if silver.storage.is_fragmented():
            silver.tidy()
        assert (
            silver.storage.current_loads()[0] == base_load
            and not silver.storage.is_fragmented()
        )

    catalog_df = spark.newSession().sql(
        f"SELECT * FROM {lake.catalog_name('silver.orders')}"
    )
    for df in (silver.read(), catalog_df):
        assert values(df.filter("quantity > 0"), *df.columns) == [
            ("0", 6, "new"),
            ("1", 5, "new"),
        ]
        assert df.count() == 20_000
    assert collect_order_quantities(silver.as_of_version(2).filter("quantity > 0")) == {
        "0": 2,
        "1": 1,
    }
    assert "EqualTo(order_id,0)" in get_physical_plan(silver.changes_of(batch_df))


def test_filter_is_pushed_down_to_merged_files_and_excludes_superseded_rows(
    spark, lake
):
    lake.silver.overwrite(orders(spark, order("A"), order("B"), order(None)))
    lake.silver.merge(
        orders(spark, order("A", region="Africa"), order("C"), order("D"))
    )
    lake.silver.merge(
        orders(spark, order("C", region="Africa"), order(None, region="Africa"))
    )
    lake.publish_tables()
    for df in (lake.silver.read(), lake.view("silver.orders")):
        europe_df = df.filter("region = 'Europe'").select("order_id")
        assert values(europe_df, "order_id") == ["B", "D"]
        plan = get_physical_plan(europe_df)
        scans = [
            line
            for line in plan.splitlines()
            if "FileScan" in line and "region#" in line
        ]
        assert scans and all(
            "region#" in scan.partition("DataFilters")[2] for scan in scans
        )
        assert "Window" not in plan


def test_append_batch_compacts_loads_and_is_idempotent(spark, lake, monkeypatch):
    monkeypatch.setattr(tables, "MAX_LOADS", 2)
    for n in (0, 1, 2, 0, 3):
        stored_df = lake.ingest_batches.append_batch(
            spark.range(n, n + 1), f"batch_{n}", ["id"]
        )
        assert (
            values(stored_df, "id") == [n] and not lake.ingest_batches.is_fragmented()
        )
    assert values(lake.ingest_batches.read(), "id") == [0, 1, 2, 3]


def test_field_types_are_inferred_persisted_and_widened_without_loss(spark, lake):
    def append_and_get_dtypes(*lines):
        reopen_lake(lake).file_orders.append(
            table(spark, "body string", [(line,) for line in lines])
        )
        return dict(reopen_lake(lake).file_orders.read().dtypes)

    types = {"id": "bigint", "price": "bigint", "gift": "boolean", "box": "variant"}
    assert (
        append_and_get_dtypes(
            '{"id":1,"price":2,"gift":true,"box":{"days":2},"never":null}', "noise"
        )
        == types
    )
    assert append_and_get_dtypes('{"id":"007","price":2.5}', '{"price":3}') == (
        types | {"id": "string", "price": "double"}
    )
    file_orders = lake.file_orders
    assert values(file_orders.read(), "id", "price") == [
        ("007", 2.5),
        ("1", 2),
        (None, 3),
        (None, None),
    ]
    assert values(file_orders.texts(["price", "never"]), "price") == [
        "2",
        "2.5",
        "3",
        None,
    ]


def test_wide_records_with_arbitrary_field_names_map_to_unique_columns(spark, lake):
    initial_fields = {
        "Channel": "typo",
        "odd.name`": "x",
        "": "y",
        **{f"f{n}": "v" for n in range(600)},
    }
    for fields in (initial_fields, {"channel": "web"}):
        lake.file_orders.append(table(spark, "body string", [(json.dumps(fields),)]))
    assert len(set(map(str.lower, lake.file_orders.read().columns))) == 604
    result_df = lake.file_orders.texts(["channel", "f599"])
    assert values(result_df, "channel", "f599") == [("web", None), (None, "v")]


def test_empty_partitioned_table_preserves_schema(spark, lake):
    lake.valid_orders.overwrite(orders(spark), partition_by=["region"])
    assert reopen_lake(lake).valid_orders.read().schema == orders(spark).schema


def test_append_evolves_schema_and_is_idempotent_per_label(spark, lake):
    lake.bronze.append(table(spark, "id long, old string", [(1, "x")]), "first")
    lake.bronze.append(table(spark, "new string, id int", [("y", 2)]), "second")
    lake.bronze.rewrite(lake.bronze.read().coalesce(1))
    reopen_lake(lake).bronze.append(spark.range(5), "first")
    assert collect_records(reopen_lake(lake).bronze.read(), "id") == [
        {"id": 1, "old": "x", "new": None},
        {"id": 2, "old": None, "new": "y"},
    ]
    assert len(lake.bronze.obsolete_folders()) == 2
    with pytest.raises(ValueError, match="label"):
        lake.bronze.append(spark.range(1), "../elsewhere")


def test_failed_merge_or_compaction_leaves_table_unchanged(spark, lake):
    lake.silver.overwrite(orders(spark, order("A")))
    batch_df = orders(spark, order("A", quantity=2), order("B"))
    with pytest.raises(Exception, match="disk lost"):
        lake.silver.merge(failing(batch_df), label="batch")
    assert values(reopen_lake(lake).silver.read(), "order_id", "quantity") == [("A", 1)]

    lake.silver.merge(batch_df, label="batch")
    with pytest.raises(Exception, match="disk lost"):
        lake.silver.fold(layout=failing)
    assert values(reopen_lake(lake).silver.read(), "order_id", "quantity") == [
        ("A", 2),
        ("B", 1),
    ]
    assert lake.silver.latest_version() == 1


def test_constraints_persist_and_violation_rejects_entire_write(spark, lake):
    lake.checked_orders.add_constraints(ORDER_CONSTRAINTS)
    checked_orders = reopen_lake(lake).checked_orders
    assert checked_orders.constraints() == ORDER_CONSTRAINTS
    with pytest.raises(ConstraintViolation, match="positive_price.*positive_quantity"):
        checked_orders.append(
            orders(spark, order("fine"), order("refund", quantity=-1))
        )
    assert not checked_orders.exists()


@pytest.fixture
def three_versions(spark, lake):
    lake.silver.merge(orders(spark, order("A"), order("B")), NOON)
    lake.silver.merge(
        orders(spark, order("A", quantity=2), order("C")), noon_plus(days=1)
    )
    lake.silver.merge(orders(spark, order("A", quantity=3)), noon_plus(days=9))
    return lake.silver


def collect_order_quantities(rows):
    return dict(values(rows, "order_id", "quantity"))


def test_time_travel_is_unchanged_by_compaction(three_versions):
    silver = three_versions
    for _ in range(2):
        assert collect_order_quantities(silver.as_of_version(0)) == {"A": 1, "B": 1}
        assert collect_order_quantities(silver.as_of_version(99)) == {
            "A": 3,
            "B": 1,
            "C": 1,
        }
        assert collect_order_quantities(silver.as_of_time(noon_plus(days=1))) == {
            "A": 2,
            "B": 1,
            "C": 1,
        }
        assert collect_order_quantities(silver.as_of_time(noon_plus(seconds=-1))) == {}
        history = values(
            silver.history(2), "version", "rows_inserted", "rows_updated", "total_rows"
        )
        assert history == [(1, 1, 1, 3), (2, 0, 1, 3)]
        assert silver.fold() == 0


def test_expire_history_limits_time_travel_to_retention_period(three_versions):
    silver, now = three_versions, noon_plus(days=10)
    assert expire_history(silver, now) == 1
    assert expire_history(silver, now) == 0
    assert collect_order_quantities(silver.as_of_time(noon_plus(days=3))) == {
        "A": 2,
        "B": 1,
        "C": 1,
    }
    assert collect_order_quantities(silver.as_of_version(1)) == {"A": 2, "B": 1, "C": 1}
    assert values(silver.history(), "version", "rows_updated", "total_rows") == [
        (2, 1, 3)
    ]
    with pytest.raises(LookupError):
        silver.as_of_version(0)
    with pytest.raises(LookupError):
        silver.as_of_time(NOON)


def test_compacted_table_supports_merges_and_schema_evolution(spark, three_versions):
    silver = three_versions
    silver.fold()
    silver.merge(
        orders(spark, order("B", quantity=4)).withColumn("channel", lit("web"))
    )
    for _ in range(2):
        rows = values(silver.read(), "order_id", "quantity", "channel")
        assert rows == [("A", 3, None), ("B", 4, "web"), ("C", 1, None)]
        assert collect_order_quantities(silver.as_of_version(2)) == {
            "A": 3,
            "B": 1,
            "C": 1,
        }
        silver.fold()


def test_backfill_matches_incremental_daily_merges(spark, lake):
    loads = {
        0: [order("A"), order("B")],
        1: [order("A", quantity=2)],
        4: [order("B"), order("C")],
    }
    rows_by_day = {
        n: [{**row, "ingestion_timestamp": noon_plus(days=n)} for row in loads[n]]
        for n in loads
    }
    incremental_silver = Lake.scratch(spark).silver
    for n, rows in rows_by_day.items():
        incremental_silver.merge(orders(spark, *rows), noon_plus(days=n, hours=12))
    backfill_daily_versions(
        lake, orders(spark, *(row for rows in rows_by_day.values() for row in rows * 2))
    )
    sort_keys = ("order_id", "version")
    assert collect_records(lake.silver.changes(), *sort_keys) == collect_records(
        incremental_silver.changes(), *sort_keys
    )
    assert lake.silver.latest_version() == incremental_silver.latest_version() == 2


def test_staged_data_is_written_to_shared_dir_and_cleaned_up(spark):
    with scratch.staged(spark.range(3, numPartitions=1)) as staged_df:
        (path,) = staged_df.inputFiles()
        assert spark.conf.get("spark.checkpoint.dir") in path
    assert not files.exists(spark, path)


def test_shared_dir_is_required_outside_local_mode():
    def make_stub_session(master):
        context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(sparkContext=context, conf={})

    assert scratch.get_shared_dir(make_stub_session("local[2]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_shared_dir(make_stub_session("yarn"))


def test_reads_and_writes_tables_by_catalog_name_and_path(spark, tmp_path):
    for _ in range(2):
        catalog.create_namespace(spark, "shop", str(tmp_path / "shop"))
    for target in ("shop.numbers", str(tmp_path / "numbers")):
        catalog.write_table(spark.range(9).toDF("other"), target, "append")
        catalog.write_table(spark.range(1), target, "overwrite")
        catalog.write_table(spark.range(1, 3), target, "append")
        assert values(catalog.read_table(spark, target), "id") == [0, 1, 2]


def test_read_records_infers_nested_schema(spark):
    report_df = read_records(
        spark, [{"score": 1}, {"score": 2.5, "checks": [{"name": "n", "ok": True}]}]
    )
    assert dict(report_df.dtypes) == {
        "score": "double",
        "checks": "array<struct<name:string,ok:boolean>>",
    }
