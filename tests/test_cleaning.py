from pyspark.sql.functions import lit

from orderlake.operators import cleaning
from orderlake.operators.merge import compute_merge_counts, upsert
from orderlake.plans import silver
from orderlake.plans.silver import SilverRunResult, merge_new_bronze, refresh_silver
from tests.rows import NOON, noon_plus, order, orders, collect_records, values


def test_fills_nulls_but_preserves_empty_strings_and_time_columns(spark):
    bronze_df = orders(
        spark, {"ingestion_timestamp": NOON}, order("", region="", quantity=-2)
    )
    empty_id_row, null_id_row = collect_records(
        cleaning.clean_orders(bronze_df), "order_id"
    )
    time_fields = {
        "order_timestamp": None,
        "event_date": None,
        "ingestion_timestamp": NOON,
    }
    assert null_id_row == {**cleaning.FILL_VALUES, **time_fields}
    assert (
        empty_id_row["order_id"],
        empty_id_row["region"],
        empty_id_row["total_price"],
    ) == ("", "", -20.0)


def test_dedup_keeps_latest_record_and_treats_null_ids_as_one_key(spark):
    bronze_df = orders(
        spark,
        order("A", quantity=1),
        order("A", quantity=5, ingestion_timestamp=noon_plus(minutes=2)),
        order("a "),
        *(order(None, quantity=n) for n in (3, 2, 4)),
    )
    actual = values(cleaning.clean_orders(bronze_df), "order_id", "quantity")
    assert actual == [("A", 5), ("UNKNOWN", 2), ("a ", 1)]


def test_dedup_tie_break_is_independent_of_partitioning(spark):
    duplicates = [
        order(product_name="\U0001f4e6"),
        order(product_name="￮", total_price=9.0, region="B", order_timestamp=None),
        order(product_name="￮", total_price=9.0, region="B"),
        order(product_name="￮", total_price=11.0, region="A"),
    ]
    for bronze_df in (
        orders(spark, *duplicates).coalesce(1),
        orders(spark, *duplicates[::-1]).repartition(4),
    ):
        assert values(
            cleaning.clean_orders(bronze_df), "region", "order_timestamp"
        ) == [("B", NOON)]


def test_totals_are_repaired_exactly_unless_a_tolerance_is_given(spark):
    bronze_df = orders(
        spark,
        order("missing", quantity=None, total_price=50.0),
        order("noise", quantity=3, unit_price=0.1, total_price=0.3),
    )
    assert values(cleaning.clean_orders(bronze_df), "total_price") == [0.0, 3 * 0.1]
    assert values(cleaning.clean_orders(bronze_df, tolerance=0.005), "total_price") == [
        0.0,
        0.3,
    ]
    assert cleaning.compute_cleaning_metrics(bronze_df).first()[-2:] == (2, 1)


def test_measures_are_cast_to_schema_types(spark):
    bronze_df = orders(spark, order()).withColumns(
        {"quantity": lit("3"), "total_price": lit("n/a")}
    )
    assert values(cleaning.clean_orders(bronze_df), "quantity", "total_price") == [
        (3, 30.0)
    ]


def test_cleaning_metrics_are_zero_for_empty_bronze(spark):
    assert set(cleaning.compute_cleaning_metrics(orders(spark)).first()) == {0}


def test_upsert_replaces_whole_rows_and_adds_columns(spark):
    target_df = orders(
        spark, order("A"), order("B", ingestion_timestamp=noon_plus(days=1))
    )
    source_df = orders(spark, order("B", region=None), order("C")).withColumn(
        "channel", lit("web")
    )
    columns = ("order_id", "region", "channel")
    assert values(upsert(target_df, source_df, ["order_id"]), *columns) == [
        ("A", "Europe", None),
        ("B", None, "web"),
        ("C", "Europe", "web"),
    ]
    latest_df = upsert(
        target_df, source_df, ["order_id"], newer_by="ingestion_timestamp"
    )
    assert values(latest_df, *columns)[1] == ("B", "Europe", None)
    assert tuple(compute_merge_counts(target_df, source_df, ["order_id"]).first()) == (
        1,
        1,
    )


def test_refresh_silver_creates_merges_and_resets(spark, lake):
    first_batch_df = orders(spark, order("A"), order("A"), order("B", total_price=1.0))
    second_batch_df = orders(spark, order("B", quantity=2), order("C"))
    assert refresh_silver(lake, first_batch_df) == SilverRunResult(
        3, 2, 1, rows_inserted=2, rows_updated=0
    )
    assert refresh_silver(lake, second_batch_df) == SilverRunResult(
        2, 2, 0, rows_inserted=1, rows_updated=1
    )
    merged = collect_records(lake.silver.read(), "order_id")
    assert [row["total_price"] for row in merged] == [10.0, 20.0, 10.0]

    refresh_silver(lake, second_batch_df)
    refresh_silver(lake, orders(spark))
    assert collect_records(lake.silver.read(), "order_id") == merged

    refresh_silver(lake, second_batch_df, reset=True)
    assert values(lake.silver.read(), "order_id") == ["B", "C"]


def test_large_merge_is_compacted_immediately(spark, lake, monkeypatch):
    monkeypatch.setattr(silver, "FOLD_ABOVE_ROWS", 1)
    refresh_silver(lake, orders(spark, order("A")))
    refresh_silver(lake, orders(spark, order("A", quantity=2), order("B")))
    assert len(lake.silver.storage.current_loads()) == 1
    assert values(lake.silver.read(), "order_id", "quantity") == [("A", 2), ("B", 1)]


def test_incremental_merge_reads_only_new_loads_and_matches_full_refresh(spark, lake):
    lake.bronze.append(orders(spark, order("A"), order("B")))
    assert merge_new_bronze(lake).bronze_rows == 2
    assert merge_new_bronze(lake) == SilverRunResult()
    for order_id, offset in (("A", -1), ("B", 1)):
        correction = order(
            order_id, quantity=7, ingestion_timestamp=noon_plus(days=offset)
        )
        lake.bronze.append(orders(spark, correction))
    assert merge_new_bronze(lake) == SilverRunResult(
        2, 2, 0, rows_inserted=0, rows_updated=1
    )
    expected_df = cleaning.clean_orders(lake.bronze.read())
    assert collect_records(lake.silver.read(), "order_id") == collect_records(
        expected_df, "order_id"
    )
