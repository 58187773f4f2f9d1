"""Clean bronze records into silver orders, with one complete, consistent row per order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    desc,
    lit,
    struct,
    when,
)

from orderlake.operators.ranking import first_per_key, first_per_key_sifted
from orderlake.schemas import ORDER

#: Defaults for nulls. Ids are filled too, so all orders without an id count as one order.
FILL_VALUES = {
    "order_id": "UNKNOWN",
    "customer_id": "UNKNOWN",
    "product_id": "UNKNOWN",
    "product_name": "Unknown Product",
    "quantity": 0,
    "unit_price": 0.0,
    "total_price": 0.0,
    "region": "Unknown Region",
}

MEASURES = ("quantity", "unit_price", "total_price")

#: An error in a total is material if it exceeds half a cent.
MATERIAL_ERROR_THRESHOLD = 0.005

#: Above this row count, it is cheaper to detect duplicate ids before shuffling full rows.
BLOOM_FILTER_ROW_THRESHOLD = 1_000_000


def cast_measures(orders: DataFrame) -> DataFrame:
    """Cast quantity and prices to their schema types. Values that cannot be cast become null."""
    return orders.withColumns({m: col(m).try_cast(ORDER[m].dataType) for m in MEASURES})


def fill_nulls(orders: DataFrame) -> DataFrame:
    """Fill nulls from :data:`FILL_VALUES`, leaving empty strings, timestamps and other columns as is."""
    return orders.withColumns(
        {c: coalesce(c, lit(default)) for c, default in FILL_VALUES.items()}
    )


def deduplicate_orders(
    bronze: DataFrame, within: Sequence[str] = (), bronze_rows: int = 0
) -> DataFrame:
    """Fill nulls and keep the latest ingested row per ``order_id`` and ``within`` columns.

    Ties on ingestion time are broken by the remaining columns in ascending order, so the result
    does not depend on row order or partitioning. For a large stored table, pass its row count as
    ``bronze_rows`` to avoid shuffling orders that have no duplicates.
    """
    latest_first = desc("ingestion_timestamp")
    keys = ["order_id", *within]
    tiebreak_cols = [
        name for name in bronze.columns if name not in (*keys, "ingestion_timestamp")
    ]
    filled = fill_nulls(cast_measures(bronze))
    deduplicate = (
        first_per_key_sifted
        if bronze_rows > BLOOM_FILTER_ROW_THRESHOLD
        else first_per_key
    )
    return deduplicate(
        filled, keys, [latest_first, *map(asc_nulls_last, tiebreak_cols)]
    )


def calculated_total() -> Column:
    """Return quantity times unit price as an unrounded double."""
    return col("quantity") * col("unit_price")


def has_total_mismatch(tolerance: float = 0.0) -> Column:
    """Check if ``total_price`` differs from the calculated total by more than ``tolerance``."""
    return F.abs(calculated_total() - col("total_price")) > tolerance


def flag_prices(orders: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Add ``calculated_total`` and ``price_valid`` for inspecting totals before they are repaired."""
    return orders.withColumns(
        {
            "calculated_total": calculated_total(),
            "price_valid": ~has_total_mismatch(tolerance),
        }
    )


def repair_totals(orders: DataFrame, tolerance: float = 0.0) -> DataFrame:
    """Recalculate mismatched totals. A null-filled quantity or unit price gives a total of zero."""
    repaired_total = calculated_total()
    if tolerance:
        repaired_total = when(has_total_mismatch(tolerance), repaired_total).otherwise(
            col("total_price")
        )
    return orders.withColumn("total_price", repaired_total)


def clean_orders(
    bronze: DataFrame,
    tolerance: float = 0.0,
    within: Sequence[str] = (),
    bronze_rows: int = 0,
) -> DataFrame:
    """Fill nulls, keep the latest record for each order and repair its total."""
    return repair_totals(deduplicate_orders(bronze, within, bronze_rows), tolerance)


def count_distinct_orders(bronze: DataFrame) -> int:
    """Count the rows :func:`clean_orders` would keep, using only the order ids."""
    return fill_nulls(bronze).select("order_id").distinct().count()


def compute_cleaning_metrics(bronze: DataFrame) -> DataFrame:
    """Return one row of metrics on the records :func:`clean_orders` removes and repairs."""
    bronze_stats = bronze.agg(
        struct(
            count("*").alias("rows"),
            count_if(col("order_id").isNull()).alias("without_id"),
        )
    ).scalar()
    silver_stats = deduplicate_orders(bronze).agg(
        count("*").alias("silver_rows"),
        count_if(has_total_mismatch()).alias("invalid_prices"),
        count_if(has_total_mismatch(MATERIAL_ERROR_THRESHOLD)).alias(
            "material_price_errors"
        ),
    )
    return silver_stats.select(
        bronze_stats["rows"].alias("bronze_rows"),
        "silver_rows",
        (bronze_stats["rows"] - col("silver_rows")).alias("removed_rows"),
        bronze_stats["without_id"].alias("rows_without_id"),
        "invalid_prices",
        "material_price_errors",
    )
