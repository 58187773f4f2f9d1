"""Helpers for accessing tables by catalog name or path and for publishing views."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession


class ViewName(NamedTuple):
    """A qualified view name, with the ``location`` used to create its namespace if missing."""

    namespace: str
    view: str
    location: str

    def __str__(self) -> str:
        return f"{quote(self.namespace)}.{quote(self.view)}"


def quote(identifier: str) -> str:
    """Backtick-quote an identifier or path for use in SQL."""
    return "`" + identifier.replace("`", "``") + "`"


def create_namespace(spark: SparkSession, namespace: str, location: str) -> None:
    """Create a database if it does not exist, storing its managed tables under ``location``."""
    escaped_location = location.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {quote(namespace)} LOCATION '{escaped_location}'"
    )


def read_table(
    spark: SparkSession, name_or_path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read a table by path if ``name_or_path`` contains a slash, otherwise by catalog name."""
    return (
        spark.read.load(name_or_path, file_format)
        if "/" in name_or_path
        else spark.table(name_or_path)
    )


def write_table(
    df: DataFrame,
    name_or_path: str,
    mode: str = "errorifexists",
    file_format: str = "parquet",
    partition_by: Sequence[str] = (),
) -> None:
    """Write a table by path or catalog name with the given save mode, creating it if needed."""
    save = df.write.save if "/" in name_or_path else df.write.saveAsTable
    save(name_or_path, file_format, mode, list(partition_by) or None)


def publish_view(spark: SparkSession, name: ViewName, query: str) -> None:
    """Create or replace a permanent view, creating its namespace if needed."""
    create_namespace(spark, name.namespace, name.location)
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
