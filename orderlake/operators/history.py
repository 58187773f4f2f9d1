"""Versioning and time travel queries over a change table.

Each change is a key's row in one ``version``, written at ``committed_at``. ``replaced_in`` and
``replaced_at`` identify the version that superseded it and are null while it is current. As in
an SCD Type 2 table, a point-in-time read is a filter that is pushed down to the file scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    desc,
    inline,
    lead,
    lit,
    struct,
    xxhash64,
    zeroifnull,
)

from orderlake.functions.times import timestamp_literal
from orderlake.operators.joins import semi_join, null_safe_join, anti_join
from orderlake.operators.sieve import bloom_split_by_keys

VERSION_COLUMNS = ("version", "committed_at", "replaced_in", "replaced_at")


def with_version_columns(
    df: DataFrame, version: Column, committed_at: Column
) -> DataFrame:
    """Add the version columns, marking every row as current."""
    return df.withColumns(
        {
            "version": version.cast("long"),
            "committed_at": committed_at,
            "replaced_in": lit(None).cast("long"),
            "replaced_at": lit(None).cast("timestamp"),
        }
    )


def link_versions(changes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Link each change to its key's next version. Assumes at most one row per key and version."""
    key_window = Window.partitionBy(xxhash64(*keys), *keys).orderBy("version")
    return changes.withColumns(
        {
            "replaced_in": lead("version").over(key_window),
            "replaced_at": lead("committed_at").over(key_window),
        }
    )


def add_versions(
    changes: DataFrame, new_changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Append newer, unlinked changes to a change table, relinking only the affected keys."""
    candidates_df, non_candidates_df = bloom_split_by_keys(changes, new_changes, keys)
    affected_df = semi_join(candidates_df, new_changes, keys).unionByName(
        new_changes, allowMissingColumns=True
    )
    unaffected_df = non_candidates_df.union(anti_join(candidates_df, new_changes, keys))
    return unaffected_df.unionByName(
        link_versions(affected_df, keys), allowMissingColumns=True
    )


def drop_superseded_changes(
    changes: DataFrame, new_changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop changes whose key has a later version in the unlinked ``new_changes``.

    Only the key and version columns of ``new_changes`` are read, and filters on the result are
    pushed down to every file.
    """
    max_versions_df = new_changes.groupBy(*keys).agg(F.max("version").alias("_newest"))
    not_superseded = col("_newest").isNull() | (col("version") >= col("_newest"))
    return (
        null_safe_join(changes, max_versions_df, keys, "left")
        .filter(not_superseded)
        .drop("_newest")
    )


def current_rows(changes: DataFrame) -> DataFrame:
    """Return the latest change for each key."""
    return changes.filter(col("replaced_in").isNull())


def as_of_version(changes: DataFrame, version: int) -> DataFrame:
    """Return the latest change for each key up to and including ``version``."""
    replaced_in = col("replaced_in")
    is_committed = col("version") <= version
    return changes.filter(
        is_committed & (replaced_in.isNull() | (replaced_in > version))
    )


def as_of_time(changes: DataFrame, timestamp: datetime) -> DataFrame:
    """Return the latest change for each key committed at or before ``timestamp``."""
    return filter_retained_changes(changes, timestamp).filter(
        col("committed_at") <= timestamp_literal(timestamp)
    )


def filter_retained_changes(changes: DataFrame, cutoff: datetime) -> DataFrame:
    """Return the changes visible to reads as of ``cutoff`` or later."""
    replaced_at = col("replaced_at")
    return changes.filter(
        replaced_at.isNull() | (replaced_at > timestamp_literal(cutoff))
    )


def summarize_versions(
    changes: DataFrame, limit: int = 10, after: datetime | None = None
) -> DataFrame:
    """Return inserted, updated and total row counts for the latest ``limit`` versions.

    If ``after`` is given, only versions committed after that time are included.
    """
    change_events = inline(
        array(
            struct("version", "committed_at", lit(True).alias("written")),
            struct(
                col("replaced_in").alias("version"),
                col("replaced_at").alias("committed_at"),
                lit(False).alias("written"),
            ),
        )
    )
    updated_count = count_if(~col("written"))
    inserted_count = count_if("written") - updated_count
    version_counts_df = (
        changes.select(change_events)
        .filter(col("version").isNotNull())
        .groupBy("version", "committed_at")
        .agg(inserted_count.alias("rows_inserted"), updated_count.alias("rows_updated"))
    )
    current_row_count = version_counts_df.agg(F.sum("rows_inserted")).scalar()
    if after:
        version_counts_df = version_counts_df.filter(
            col("committed_at") > timestamp_literal(after)
        )
    latest_versions_df = version_counts_df.orderBy(desc("version")).limit(limit)
    later_versions_window = Window.orderBy(desc("version")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    inserted_later = zeroifnull(F.sum("rows_inserted").over(later_versions_window))
    return latest_versions_df.withColumn(
        "total_rows", current_row_count - inserted_later
    )
