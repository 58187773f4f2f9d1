"""Column expressions for arrays of spans, each with a ``start`` and an exclusive ``end``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    coalesce,
    get,
    lit,
    sort_array,
)

from orderlake.functions.json_fields import bind_once

SPANS_SCHEMA = "array<struct<start:long,end:long>>"


def total_length(spans: Column) -> Column:
    """Return the sum of the span lengths."""
    zero = lit(0).cast("long")
    return aggregate(
        spans, zero, lambda total, span: total + span["end"] - span["start"]
    )


def merged(spans: Column) -> Column:
    """Merge overlapping and adjacent spans, and return them in sorted order.

    With starts and ends sorted independently, a gap occurs where a start exceeds the previous end.
    """

    def merge_boundaries(boundaries: Column) -> Column:
        starts, ends = boundaries[0], boundaries[1]
        merged_starts = F.filter(
            starts, lambda start, i: coalesce(start > get(ends, i - 1), lit(True))
        )
        merged_ends = F.filter(
            ends, lambda end, i: coalesce(end < get(starts, i + 1), lit(True))
        )
        return arrays_zip(merged_starts, merged_ends).cast(SPANS_SCHEMA)

    boundaries = array(sort_array(spans["start"]), sort_array(spans["end"]))
    return bind_once(boundaries, merge_boundaries)
