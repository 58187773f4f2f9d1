"""Test skew-resistant operators against brute-force results and on data with a hot key."""

import random
from itertools import accumulate, groupby

import pytest
from pyspark.sql.functions import asc_nulls_last, expr, lit, repeat, spark_partition_id

from orderlake.operators import access, enrichment, rolling
from orderlake.operators.joins import lookup_join, measure_size_bytes
from orderlake.operators.ranking import with_global_row_number, with_running_totals
from orderlake.schemas import CUSTOMER, REGION_GRANT
from tests.rows import (
    day,
    order,
    orders,
    get_physical_plan,
    collect_records,
    table,
    values,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def facts(spark):
    key = expr(
        "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 7 != 0 THEN string(id % 500) END"
    )
    return spark.range(6000, numPartitions=4).withColumn("key", key)


@pytest.fixture
def lookup(spark):
    rows = [
        ("hot", 1),
        ("hot", 2),
        (None, 3),
        ("unused", 4),
        *((str(n), n) for n in range(250)),
    ]
    return table(spark, "key string, detail int", rows)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(facts, lookup, how):
    salted = lookup_join(facts, lookup, ["key"], how, broadcast_bytes=0)
    expected = values(facts.join(lookup, "key", how), *salted.columns)
    assert values(salted, *salted.columns) == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_null_safe_join_matches_null_keys(facts, lookup, broadcast_bytes):
    joined = lookup_join(
        facts, lookup, ["key"], match_nulls=True, broadcast_bytes=broadcast_bytes
    )
    assert set(values(joined.filter("key IS NULL"), "detail")) == {3}


def test_salting_distributes_hot_key_across_partitions(facts, lookup, setting):
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        joined = lookup_join(facts, lookup, ["key"], broadcast_bytes=0)
        sizes = values(joined.groupBy(spark_partition_id()).count(), "count")
    assert len(sizes) == 8 and max(sizes) < sum(sizes) / 4


def test_lookup_is_broadcast_only_within_threshold(facts, lookup, setting):
    size = measure_size_bytes(lookup)
    assert (
        measure_size_bytes(lookup.withColumn("text", repeat(lit("é"), 500)))
        > size + 250_000
    )
    with setting("spark.sql.autoBroadcastJoinThreshold", "-1"):
        at_limit_plan = get_physical_plan(
            lookup_join(facts, lookup, ["key"], broadcast_bytes=size)
        )
        over_limit_plan = get_physical_plan(
            lookup_join(facts, lookup, ["key"], broadcast_bytes=size - 1)
        )
    assert "SortMergeJoin" not in at_limit_plan and "SortMergeJoin" in over_limit_plan


def test_global_row_numbers_are_consecutive_across_partitions(facts):
    numbered = with_global_row_number(facts, [asc_nulls_last("key"), "id"])
    expected = values(facts, "key", "id")
    assert [row[1:] for row in values(numbered, "position", "key", "id")] == expected
    assert values(numbered, "position") == list(range(1, 6001))
    assert with_global_row_number(facts.limit(0), ["id"]).count() == 0


def test_running_totals_accumulate_across_partitions(facts):
    expected = []
    for key, group in groupby(values(facts, "key", "id"), lambda row: row[0]):
        ids = [row[1] for row in group]
        expected += [
            (key, *pair, sum(ids)) for pair in zip(ids, accumulate(ids), strict=True)
        ]
    result = with_running_totals(facts, ["key"], ["id"], ["id"])
    assert values(result, "key", "id", "id_so_far", "id_total") == expected


@pytest.fixture
def purchases():
    rng = random.Random(2)
    return [
        order(
            f"O{n:03}",
            customer_id=rng.choice(["hot"] * 6 + ["", "UNKNOWN", "b", "B"]),
            event_date=rng.choice(
                [None, day(0), day(89), day(90), day(rng.randrange(300))]
            ),
            unit_price=rng.randrange(-500, 5000) / 100,
        )
        for n in range(500)
    ]


def figures(window_rows):
    return len(window_rows), round(sum(row["total_price"] for row in window_rows), 2)


@pytest.mark.parametrize(
    ("preceding", "slice_rows"), [(90, 100), (90, 1), (3, 7), (0, 5)]
)
def test_rolling_by_rows_matches_brute_force(spark, purchases, preceding, slice_rows):
    sorted_rows = sorted(
        purchases, key=lambda row: (row["event_date"] or day(-1), row["order_id"])
    )
    expected = []
    for n, row in enumerate(sorted_rows):
        history = [
            other
            for other in sorted_rows[: n + 1]
            if other["customer_id"] == row["customer_id"]
        ]
        expected.append((row["order_id"], *figures(history[-preceding - 1 :])))
    result = rolling.rolling_value_by_rows(
        orders(spark, *purchases), preceding, slice_rows
    )
    assert values(result, "order_id", "rolling_orders", "rolling_value") == sorted(
        expected
    )


def test_rolling_by_days_matches_brute_force(spark, purchases):
    def get_window_rows(row):
        history = [
            o
            for o in purchases
            if o["customer_id"] == row["customer_id"] and o["event_date"]
        ]
        return [
            o for o in history if 0 <= (row["event_date"] - o["event_date"]).days < 90
        ]

    expected = [
        (
            row["order_id"],
            *(figures(get_window_rows(row)) if row["event_date"] else (None, None)),
        )
        for row in purchases
    ]
    result = rolling.rolling_value_by_days(orders(spark, *purchases))
    assert values(result, "order_id", "rolling_orders", "rolling_value") == expected


@pytest.mark.parametrize("broadcast_bytes", [0, 10**6])
def test_enrichment_keeps_unmatched_orders_fans_out_and_fills_defaults(
    spark, broadcast_bytes
):
    customers = [{"customer_id": "twice", "customer_name": ""}] * 2 + [
        {"customer_id": "nameless"}
    ]
    silver = orders(
        spark, *(order(customer_id=c) for c in ("twice", "nameless", "Twice"))
    )
    enriched = enrichment.enrich_with_customers(
        silver, table(spark, CUSTOMER, customers), "found", broadcast_bytes
    )
    assert values(
        enriched, "customer_id", "customer_name", "loyalty_tier", "found"
    ) == [
        ("Twice", "Unknown", "Standard", False),
        ("nameless", "Unknown", "Standard", True),
        ("twice", "", "Standard", True),
        ("twice", "", "Standard", True),
    ]
    assert (
        dict(enrichment.compute_match_metrics(enriched).collect())["match_rate"] == 50
    )
    assert (
        dict(enrichment.compute_match_metrics(enriched, "found").collect())[
            "match_rate"
        ]
        == 75
    )
    assert (
        values(enrichment.compute_match_metrics(enriched.limit(0)), "metric_value")
        == [0] * 4
    )


def test_masking_follows_unicode_categories(spark):
    ids = table(
        spark,
        "n int, customer_id string",
        enumerate(["Cu-001", "Éß ٣\U0001d400中", None]),
    )
    masked = [
        row["customer_id"] for row in collect_records(access.mask_columns(ids), "n")
    ]
    assert masked == ["Xx-nnn", "Xx nX中", None]


def test_grants_match_exactly_without_duplicating_rows(spark):
    orders_df = orders(
        spark,
        order("A"),
        order("A"),
        order("B", region="Africa"),
        order("C", region=None),
    )
    grants = table(
        spark,
        REGION_GRANT,
        [("u", "Europe"), ("u", "Europe"), ("u", None), ("v", "africa")],
    )
    assert values(access.filter_by_user_grants(orders_df, grants, "u"), "order_id") == [
        "A",
        "A",
    ]
    assert access.filter_by_user_grants(orders_df, grants, "v").count() == 0
    assert (
        values(access.join_user_grants(orders_df, grants), "user_id", "order_id")
        == [("u", "A")] * 2
    )
