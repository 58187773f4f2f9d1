"""Shared streaming helpers for triggers and exactly-once table updates.

No job uses a watermark, because late rows must never be dropped. Jobs keep their state in tables
instead of a state store, which would grow without bound.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from orderlake.functions.times import as_utc
from orderlake.sources.versioned import VersionedTable

#: Default trigger interval. An interval of ``None`` processes all available data and then stops.
DEFAULT_INTERVAL = "2 minutes"

_QUERY_ID_PROPERTY = "sql.streaming.queryId"


def create_stream_writer(
    stream: DataFrame, checkpoint: str, interval: str | None
) -> DataStreamWriter:
    """Create a stream writer with the given checkpoint location and trigger interval."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=interval)


def for_each_batch(
    stream: DataFrame,
    handler: Callable[[DataFrame, str], None],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Call ``handler(batch_df, label)`` for every micro-batch.

    The label is an idempotency key: unique across batches and streams, and stable on replay. A
    table that commits each label once therefore receives every row exactly once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            _QUERY_ID_PROPERTY
        )
        handler(batch_df, f"{query_id}_{batch_id}")

    return (
        create_stream_writer(stream, checkpoint, interval)
        .foreachBatch(process_batch)
        .start()
    )


def merge_partial_aggregates(
    table: VersionedTable,
    partial_aggs: DataFrame,
    combine: Callable[[DataFrame], DataFrame],
    label: str,
) -> None:
    """Merge a batch's partial aggregates into a keyed table, rewriting only the affected keys.

    ``partial_aggs`` is read twice, so it should be materialized. ``combine`` reduces the existing
    and new rows for those keys to one row per key.
    """
    df = partial_aggs
    if table.exists():
        df = df.unionByName(table.read_keys(partial_aggs).select(partial_aggs.columns))
    table.merge(combine(df), label=label)
    if table.storage.is_fragmented():
        table.tidy(expire_before=as_utc())
