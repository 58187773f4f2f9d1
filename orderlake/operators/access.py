"""Column masking and row-level filters for serving. These do not restrict access to storage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlake.functions.text import mask
from orderlake.operators.joins import lookup_join


def mask_columns(df: DataFrame, columns: Sequence[str] = ("customer_id",)) -> DataFrame:
    """Mask letters and digits in the given string columns, preserving their format."""
    return df.withColumns({name: mask(name) for name in columns})


def filter_by_user_grants(
    df: DataFrame, grants: DataFrame, user_id: str, join_key: str = "region"
) -> DataFrame:
    """Return rows whose ``join_key`` value is granted to the user. Nulls never match."""
    user_grants = grants.filter(col("user_id") == user_id).select(join_key).distinct()
    return lookup_join(df, user_grants, [join_key], "semi")


def join_user_grants(
    df: DataFrame, grants: DataFrame, join_key: str = "region"
) -> DataFrame:
    """Return the rows visible to each user, with ``user_id`` as the first column."""
    user_grants = grants.select("user_id", join_key).distinct()
    return lookup_join(df, user_grants, [join_key], "inner").select(
        "user_id", *df.columns
    )
