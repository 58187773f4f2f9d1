"""Document schema conventions and intermediate-result helpers shared by the corpus operators.

A corpus has an integer ``doc_id`` column and a ``text`` column. Null text is treated as empty.

* Row-level operators return every row, regardless of its id. They overwrite any existing column
  with the same name as their output, and preserve all other columns.
* Cross-document operators return one result per id and ignore other columns. They drop rows with
  a null id and deduplicate the rest by id, keeping the lexicographically greatest text.
"""

from __future__ import annotations

from collections.abc import Callable
from contextlib import contextmanager
from typing import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, desc, lit, struct, to_json
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from orderlake.operators.joins import lookup_join
from orderlake.operators.ranking import first_per_key
from orderlake.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def text_or_empty(column: str = "text") -> Column:
    """Cast the column to string, replacing nulls with an empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one full row per non-null ``doc_id``. Text is shuffled only if duplicates exist."""
    valid_docs = docs.where(col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().where("count > 1").isEmpty():
        return valid_docs
    row_structs = valid_docs.select("doc_id", "text", struct("*").alias("row"))
    return first_per_key(
        row_structs, ["doc_id"], [desc("text"), to_json("row")]
    ).select("row.*")


def select_doc_texts(docs: DataFrame) -> DataFrame:
    """Select non-null ``doc_id`` and ``text`` columns, deduplicated by id."""
    doc_id = col("doc_id").cast("long")
    return deduplicate_by_id(docs.select(doc_id, text_or_empty().alias("text")))


def exclude_doc_ids(docs: DataFrame, excluded_docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and anti-join ``excluded_docs`` on ``doc_id``, keeping all columns."""
    excluded_ids = materialize(excluded_docs.select("doc_id").distinct())
    row_structs = deduplicate_by_id(docs).select("doc_id", struct("*").alias("row"))
    return lookup_join(row_structs, excluded_ids, ["doc_id"], "anti").select("row.*")


def skew_join_aggregate(
    df: DataFrame, agg_df: DataFrame, join_key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to a per-key aggregate so that hot keys can be split across tasks.

    A direct join would reuse the aggregate's partitioning. Materializing the aggregate first makes
    both sides plain shuffles, so adaptive query execution (AQE) can split skewed partitions.
    """
    return df.join(materialize(agg_df), join_key, how)


def map_texts(
    column: str, result_type: str, func_factory: Callable[[], Callable[[str], object]]
) -> Column:
    """Apply a function to each text in an Arrow UDF. ``func_factory`` builds it once per task."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        func = func_factory()
        for texts in batches:
            yield pa.array([func(text.as_py()) for text in texts], arrow_type)

    return arrow_udf(map_batches, spark_type)(text_or_empty(column))


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup at the end of each job.

    Steps that materialize their results never reuse these files, which would otherwise fill
    executor disks until the next garbage collection.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
