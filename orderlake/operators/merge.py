"""Upserts between DataFrames that have one row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, lit

from orderlake.operators.joins import semi_join, null_safe_join, anti_join
from orderlake.operators.sieve import bloom_split_by_keys


def upsert(
    target_df: DataFrame,
    source_df: DataFrame,
    keys: Sequence[str],
    newer_by: str | None = None,
) -> DataFrame:
    """Overwrite matched target rows in full, including nulls, and insert unmatched source rows.

    Columns missing from either side are filled with nulls. The source always takes precedence
    unless ``newer_by`` names an ordering column, in which case stale source rows are dropped.
    """
    if newer_by:
        source_df = drop_stale_rows(source_df, target_df, keys, newer_by)
    return anti_join(target_df, source_df, keys).unionByName(
        source_df, allowMissingColumns=True
    )


def drop_stale_rows(
    source_df: DataFrame, target_df: DataFrame, keys: Sequence[str], newer_by: str
) -> DataFrame:
    """Drop source rows whose key has a strictly newer row in the target."""
    target_versions_df = target_df.select(*keys, col(newer_by).alias("_stored"))
    is_stale = coalesce(col("_stored") > col(newer_by), lit(False))
    return (
        null_safe_join(source_df, target_versions_df, keys, "left")
        .filter(~is_stale)
        .drop("_stored")
    )


def compute_merge_counts(
    target_df: DataFrame, source_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row with the ``rows_inserted`` and ``rows_updated`` counts for an upsert."""
    candidates_df = bloom_split_by_keys(
        target_df.select(*keys), source_df, keys
    ).candidates
    matched_keys_df = semi_join(candidates_df, source_df, keys).distinct()
    source_count = source_df.agg(count("*")).scalar()
    return matched_keys_df.agg(count("*").alias("rows_updated")).select(
        (source_count - col("rows_updated")).alias("rows_inserted"), "rows_updated"
    )
