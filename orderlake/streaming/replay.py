"""Replay a stored table through a streaming job for backfills or testing."""

from __future__ import annotations

from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    lit,
    percentile_approx,
    timestamp_micros,
    unix_micros,
)
from pyspark.sql.streaming import StreamingQuery

from orderlake.files import PARQUET_CODEC
from orderlake.scratch import new_scratch_dir

_MIN_FILE_ROWS = 5000


class FileBackedTopic:
    """A simulated topic backed by a Parquet directory that is read as a stream."""

    def __init__(self, template_df: DataFrame):
        self._spark = template_df.sparkSession
        self._schema = template_df.schema
        self._folder = new_scratch_dir(self._spark, "inbox")

    def deliver(self, df: DataFrame, max_file_rows: int = 0) -> None:
        """Append rows to the topic. Files are read in parallel, like topic partitions."""
        writer = df.write.mode("append").option("maxRecordsPerFile", max_file_rows)
        writer.parquet(self._folder, compression=PARQUET_CODEC)

    def stream(self) -> DataFrame:
        """Return a stream of all existing and future rows. Call :meth:`deliver` first."""
        return self._spark.readStream.schema(self._schema).parquet(self._folder)


def replay(
    df: DataFrame,
    arrival_col: str,
    start_query: Callable[[DataFrame], StreamingQuery],
    num_batches: int = 3,
) -> None:
    """Replay ``df`` in similarly sized batches, ordered by the non-null ``arrival_col`` timestamp.

    ``start_query`` must start a query that processes all available data and stops. It is called
    once per batch and resumes from its checkpoint. Rows with equal timestamps share a batch.
    """
    fractions = [i / num_batches for i in range(num_batches)]
    quantiles = percentile_approx(unix_micros(arrival_col), fractions, 100)
    row_count, batch_starts = df.agg(count("*"), quantiles).first()
    cutoffs = [
        timestamp_micros(lit(micros)) for micros in sorted(set(batch_starts or []))[1:]
    ]
    cutoff_filters = [
        lit(False),
        *(col(arrival_col) < cutoff for cutoff in cutoffs),
        lit(True),
    ]

    rows_per_core = (
        row_count // num_batches // df.sparkSession.sparkContext.defaultParallelism
    )
    topic = FileBackedTopic(df)
    for before_start, before_end in pairwise(cutoff_filters):
        topic.deliver(
            df.filter(before_end & ~before_start), max(_MIN_FILE_ROWS, rows_per_core)
        )
        start_query(topic.stream()).awaitTermination()
