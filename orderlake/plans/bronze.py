"""Ingest order files into the bronze layer."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField

from orderlake.functions.times import timestamp_literal
from orderlake.operators import parsing
from orderlake.scratch import materialize
from orderlake.sources import landing
from orderlake.sources.lake import Lake


def load_order_files(
    lake: Lake,
    source_dir: str,
    run_at: datetime | None = None,
    pattern: str = landing.ORDER_FILE_PATTERN,
    extra_fields: Sequence[StructField] = (),
) -> DataFrame:
    """Overwrite bronze with one row per non-blank line of the matching files, and return it."""
    lines = landing.read_lines(lake.spark, source_dir, pattern)
    orders = parsing.decode_orders(
        lines, timestamp_literal(run_at), extra_fields=extra_fields
    )
    return lake.bronze.overwrite(orders)


def validate_feed(lake: Lake, messages: DataFrame) -> DataFrame:
    """Quarantine malformed lines and return the line counts per file. Each line is parsed once."""
    lines = materialize(parsing.classify_lines(messages))
    malformed = lines.filter(col("body").isNotNull())
    lake.malformed_lines.overwrite(
        malformed.select("message_id", "source_file", "body")
    )
    return parsing.build_parse_report(lines)
