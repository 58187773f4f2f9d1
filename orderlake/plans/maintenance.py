"""Table maintenance: compaction, clustering, constraints and history retention."""

from __future__ import annotations

import logging
import math
from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, lit

from orderlake.functions.times import as_utc
from orderlake.operators import constraints, layout, skew
from orderlake.scratch import materialize
from orderlake.sources.lake import Lake
from orderlake.sources.tables import LoadTable
from orderlake.sources.versioned import VersionedTable

log = logging.getLogger(__name__)

MAX_FILE_ROWS = 500_000
SILVER_CLUSTERING_COLUMNS = ("region", "event_date")
RETENTION = timedelta(hours=168)

#: Expired changes alone justify a rewrite once they exceed this fraction of the table.
MAX_EXPIRED_SHARE = 0.05

#: Clustering writes one file per core as long as the rows per file stay within this range.
#: Each file is sorted by a single task, so larger files would spill to disk.
CLUSTERED_FILE_ROWS = (50_000, 1_500_000)


def compact(table: LoadTable, max_file_rows: int = MAX_FILE_ROWS) -> DataFrame:
    """Compact a table into at most twice the minimum file count that ``max_file_rows`` allows.

    Small files are coalesced without a shuffle.
    """
    df = table.read()
    min_files = max(1, math.ceil(df.count() / max_file_rows))
    return table.rewrite(df.coalesce(min_files), max_file_rows=max_file_rows)


def cluster(
    table: VersionedTable,
    columns: Sequence[str] = SILVER_CLUSTERING_COLUMNS,
    num_files: int | None = None,
    expire_before: datetime | None = None,
) -> None:
    """Rewrite a table as ``num_files`` large Z-ordered files, dropping expired changes."""
    if num_files is None:
        row_count = table.storage.read().count()
        num_cores = table.storage.spark.sparkContext.defaultParallelism
        max_files, min_files = (
            math.ceil(row_count / file_rows) for file_rows in CLUSTERED_FILE_ROWS
        )
        num_files = max(1, min_files, min(num_cores, max_files))
    expired_count = table.fold(
        expire_before, lambda changes: layout.z_order(changes, columns, num_files)
    )
    table.storage.set_properties(clustered_load=table.storage.current_loads()[0].number)
    log.info(
        "Clustered on %s into up to %d files; %d changes expired",
        columns,
        num_files,
        expired_count,
    )


def expire_history(
    table: VersionedTable, now: datetime | None = None, retention: timedelta = RETENTION
) -> int:
    """Drop changes not needed for time travel within ``retention``, and return their count."""
    expired_count = table.fold(expire_before=as_utc(now) - retention)
    log.info("%d changes expired", expired_count)
    return expired_count


def enforce_constraints(table: VersionedTable, rules: Mapping[str, str]) -> DataFrame:
    """Validate current rows, add the passing rules as constraints, and report on every rule."""
    results = constraints.validate_constraints(table.read(), rules)
    report = materialize(results.withColumn("enforced", col("violations") == 0))
    passing_rules = [row.constraint_name for row in report.filter("enforced").collect()]
    table.storage.add_constraints({name: rules[name] for name in passing_rules})
    log.info("Enforced constraints: %s", table.storage.constraints())
    return report


def maintain_silver(
    lake: Lake,
    now: datetime | None = None,
    rules: Mapping[str, str] = constraints.ORDER_CONSTRAINTS,
    retention: timedelta = RETENTION,
    max_expired_share: float = MAX_EXPIRED_SHARE,
) -> DataFrame:
    """Log silver's history, run compaction, clustering and expiry as needed, and validate it.

    The table is fully rewritten only if it is unclustered, consists mostly of new merges, or has
    more than ``max_expired_share`` of expired changes. Otherwise only small merges are compacted,
    and an unchanged table is not rewritten.

    Returns one row per constraint, with the table's ``file_count`` and ``total_bytes``.
    """
    silver = lake.silver
    for version in silver.history(10).collect():
        log.info("Silver history: %s", version.asDict())
    cutoff = as_utc(now) - retention
    storage = silver.storage
    is_unclustered = (
        storage.properties().get("clustered_load") != storage.current_loads()[0].number
    )
    if (
        is_unclustered
        or silver.is_mostly_merges()
        or silver.expired_share(cutoff) > max_expired_share
    ):
        cluster(silver, expire_before=cutoff)
    else:
        silver.tidy(sort_by=["event_date"])
    log.info(
        "Folders that silver no longer needs: %s", silver.storage.obsolete_folders()
    )
    stats = layout.compute_file_stats(silver.storage.read()).first()
    stat_cols = {
        name: lit(stats[name]).cast("long") for name in ("file_count", "total_bytes")
    }
    return enforce_constraints(silver, rules).withColumns(stat_cols)


def report_skew(lake: Lake, partition_col: str = "event_date") -> DataFrame:
    """Write silver's physical partition skew and return its skew by ``partition_col``."""
    silver = lake.silver.read()
    physical_skew = lake.partition_sizes.overwrite(skew.measure_physical_skew(silver))
    skewed_count, partition_count = physical_skew.agg(
        count_if("skewed"), count("*")
    ).first()
    log.info(
        "%d of the %d partitions in which silver is read are skewed",
        skewed_count,
        partition_count,
    )
    return skew.measure_partition_skew(silver, partition_col)
