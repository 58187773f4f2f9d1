"""Timestamp utilities and UTC date arithmetic, independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_from_unix_date,
    lit,
    overlay,
    pmod,
    replace,
    substring,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROSECOND = timedelta(microseconds=1)

_DATE_PATTERN = r"\d{4}-\d\d-\d\d"
_TIME_PATTERN = r"[T ]\d\d:\d\d(?::\d\d(?:[.,]\d+)?)?"
_OFFSET_PATTERN = r"(?:Z|[+-]\d\d(?::?\d\d)?)"


def as_utc(dt: datetime | None = None) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be UTC; ``None`` means now."""
    if dt is None:
        return datetime.now(UTC)
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def timestamp_literal(dt: datetime | None = None) -> Column:
    """Return a timestamp literal for ``dt``, normalized with :func:`as_utc`."""
    return timestamp_micros(lit((as_utc(dt) - _EPOCH) // _MICROSECOND))


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 date with optional time, fractional seconds and offset; UTC by default.

    Anything else returns null, including partial dates and time-only values that a cast accepts.
    """
    with_offset = (
        when(text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}\z"), concat(text, lit("Z")))
        .when(text.rlike(rf"\A{_DATE_PATTERN}{_TIME_PATTERN}{_OFFSET_PATTERN}\z"), text)
        .when(text.rlike(rf"\A{_DATE_PATTERN}\z"), concat(text, lit("T00:00Z")))
    )
    # Insert missing seconds, because a cast only accepts an offset after the seconds field.
    seconds_padding = when(substring(text, 17, 1) == ":", "").otherwise(":00")
    normalized = overlay(with_offset, seconds_padding, 17, 0)
    return replace(normalized, lit(","), lit(".")).try_cast("timestamp")


def floor_time(timestamp: Column | str, interval: timedelta) -> Column:
    """Round ``timestamp`` down to the start of its UTC-aligned ``interval``."""
    micros = unix_micros(timestamp)
    return timestamp_micros(micros - pmod(micros, lit(interval // _MICROSECOND)))


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    one_day = timedelta(days=1)
    epoch_days = unix_seconds(floor_time(timestamp, one_day)) / one_day.total_seconds()
    return date_from_unix_date(epoch_days.cast("int"))


def end_of_utc_day(day: Column | str) -> Column:
    """Return the exclusive end of ``day``, which is 00:00 UTC on the following day."""
    return timestamp_seconds((unix_date(day).cast("long") + 1) * 86_400)


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time from ``start`` to ``end`` in fractional minutes."""
    return (unix_micros(end) - unix_micros(start)) / 60_000_000
