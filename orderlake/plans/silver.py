"""Build and update the silver table."""

from __future__ import annotations

import logging
from contextlib import nullcontext
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count, count_if

from orderlake.functions.times import end_of_utc_day, utc_date
from orderlake.operators import cleaning
from orderlake.operators.constraints import split_by_constraints
from orderlake.operators.joins import lookup_join
from orderlake.operators.ranking import with_global_row_number
from orderlake.scratch import staged
from orderlake.sources.lake import Lake

log = logging.getLogger(__name__)

#: Compact immediately when a merge exceeds both this row count and this fraction of the table. Its
#: keys soon get too large to broadcast, so every read would shuffle until the next maintenance run.
FOLD_ABOVE_ROWS = 200_000
COMPACTION_THRESHOLD_RATIO = 0.02


class SilverRunResult(NamedTuple):
    """Row counts from one run of the silver job."""

    bronze_rows: int = 0
    deduplicated_rows: int = 0
    invalid_totals: int = 0
    rows_inserted: int = 0
    rows_updated: int = 0


def refresh_silver(
    lake: Lake,
    bronze: DataFrame | None = None,
    run_at: datetime | None = None,
    reset: bool = False,
    label: str = "",
    newer_by: str | None = None,
) -> SilverRunResult:
    """Clean ``bronze`` (default: the lake's bronze table) and upsert it into silver by order id.

    Silver is created if it is missing and overwritten if ``reset`` is set. New bronze columns are
    added to its schema. ``label`` and ``newer_by`` work as in :meth:`VersionedTable.merge`.
    """
    bronze = lake.bronze.read() if bronze is None else bronze
    silver = lake.silver
    if label in silver.merged_labels() and not reset:
        return SilverRunResult()

    observation = Observation()
    bronze_rows = bronze.count()
    deduplicated = cleaning.deduplicate_orders(bronze, bronze_rows=bronze_rows).observe(
        observation,
        count("*").alias("kept"),
        count_if(cleaning.has_total_mismatch()).alias("invalid"),
    )
    orders = cleaning.repair_totals(deduplicated)
    overwrite = reset or not silver.exists()
    # Constraint checks and the comparison with existing rows scan the source more than once.
    needs_staging = silver.storage.constraints() or (newer_by and not overwrite)
    with staged(orders) if needs_staging else nullcontext(orders) as cleaned:
        source = quarantine_violations(lake, cleaned, label)
        if overwrite:
            silver.overwrite(source, run_at, label)
            inserted, updated = (
                source.count() if needs_staging else observation.get["kept"]
            ), 0
        else:
            inserted, updated = silver.merge(source, run_at, label, newer_by).first()
    rows_written = inserted + updated
    if (
        rows_written > FOLD_ABOVE_ROWS
        and rows_written > COMPACTION_THRESHOLD_RATIO * silver.storage.read().count()
    ):
        silver.fold()

    result = SilverRunResult(
        bronze_rows,
        observation.get["kept"],
        observation.get["invalid"],
        inserted,
        updated,
    )
    log.info("Silver refreshed: %s", result)
    return result


def quarantine_violations(lake: Lake, orders: DataFrame, label: str = "") -> DataFrame:
    """Return the orders that satisfy silver's constraints; append the rest to ``rejected_orders``.

    One invalid row fails the whole write, which would otherwise block the job indefinitely.
    """
    if not (constraints := lake.silver.storage.constraints()):
        return orders
    valid, invalid = split_by_constraints(orders, constraints)
    if rejected_count := invalid.count():
        lake.rejected_orders.append_batch(invalid, label, ["order_id"])
        log.warning(
            "%d orders break a constraint of silver and were set aside", rejected_count
        )
    return valid


def merge_new_bronze(lake: Lake, run_at: datetime | None = None) -> SilverRunResult:
    """Merge only unprocessed bronze loads into silver, so cost scales with the new data."""
    loads = lake.bronze.current_loads()
    merged_labels = lake.silver.merged_labels()
    labels = [f"bronze_through_{load.number}" for load in loads]
    pending = loads[
        max(
            (n for n, label in enumerate(labels, 1) if label in merged_labels),
            default=0,
        ) :
    ]
    if not pending:
        return SilverRunResult()
    bronze = lake.bronze.read(pending)
    return refresh_silver(
        lake, bronze, run_at, label=labels[-1], newer_by="ingestion_timestamp"
    )


def backfill_daily_versions(lake: Lake, bronze: DataFrame) -> None:
    """Rebuild silver and its version history as if one merge had run per UTC ingestion day.

    All versions are computed in one job, regardless of the number of days.
    """
    dated = bronze.withColumn("ingestion_date", utc_date("ingestion_timestamp"))
    days = with_global_row_number(
        dated.select("ingestion_date").distinct(), ["ingestion_date"]
    )
    versions = days.select(
        "ingestion_date",
        (col("position") - 1).alias("version"),
        end_of_utc_day("ingestion_date").alias("committed_at"),
    )
    versioned_orders = lookup_join(dated, versions, ["ingestion_date"]).drop(
        "ingestion_date"
    )
    changes = cleaning.clean_orders(versioned_orders, within=["version"])
    lake.silver.backfill(changes, latest_version=max(days.count() - 1, 0))
