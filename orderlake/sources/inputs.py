"""Readers for input tables and in-memory records."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterable, Mapping
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from orderlake import files
from orderlake.schemas import INPUT_TABLES

# Spark's default minimum split size when it splits files to use idle cores.
_MIN_SPLIT_BYTES = 4 << 20


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with the table's declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(f"{data_dir}/{name}.parquet")


def split_by_source_file(df: DataFrame) -> dict[str, DataFrame]:
    """Return a DataFrame per file of an append-only Parquet table, keyed by a stable URI hash."""
    reader = df.sparkSession.read.schema(df.schema)
    return {
        hashlib.sha256(uri.encode()).hexdigest(): reader.parquet(
            files.escape_glob(unquote(uri))
        )
        for uri in sorted(df.inputFiles())
    }


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a file scan with few input splits before expensive per-row processing.

    A scan that already uses more than half of the cores is returned unchanged to avoid a shuffle.
    """
    spark, uris = df.sparkSession, df.inputFiles()
    parallelism = spark.sparkContext.defaultParallelism
    if 2 * len(uris) > parallelism:
        return df
    num_splits = sum(
        math.ceil(files.size(spark, unquote(uri)) / _MIN_SPLIT_BYTES) for uri in uris
    )
    return df.repartition(parallelism) if 0 < 2 * num_splits <= parallelism else df


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def read_records(
    spark: SparkSession,
    records: Iterable[Mapping],
    schema: StructType | str | None = None,
) -> DataFrame:
    """Create a DataFrame from a few records. Without a schema, nested dicts become structs."""
    records = list(records)
    if schema is not None:
        return spark.createDataFrame(records, schema)
    return spark.createDataFrame(pa.Table.from_struct_array(pa.array(records)))
