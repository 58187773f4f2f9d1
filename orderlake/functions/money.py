"""Arithmetic on monetary amounts, which are stored as doubles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, lit, try_divide, when

#: Tolerance for floating-point error when orders and their refunds net to zero.
ZERO_TOLERANCE = 1e-6

_MONEY_DECIMAL_TYPE = "decimal(24,2)"


def money_sum(amount: Column | str) -> Column:
    """Sum amounts, returning exactly 0 if the total is within ``ZERO_TOLERANCE`` of zero."""
    total = F.sum(amount)
    return when(F.abs(total) <= ZERO_TOLERANCE, 0.0).otherwise(total)


def money_mean(amount: Column | str) -> Column:
    """Average amounts, returning exactly 0 if the total is within ``ZERO_TOLERANCE`` of zero."""
    return try_divide(money_sum(amount), count(amount))


def round_to_cents(amount: Column | str) -> Column:
    """Round an amount to cents. Use this for ranking so summation order cannot break ties."""
    return F.round(amount, 2)


def format_money(amount: Column | str) -> Column:
    """Format an amount to two decimals, with no thousands separator, exponent or negative zero."""
    return round_to_cents(amount).cast(_MONEY_DECIMAL_TYPE).cast("string")


def format_money_share(amount: Column | str, divisor: Column) -> Column:
    """Divide the cent-rounded amount as a decimal and format it, rounding half away from zero."""
    cents = (round_to_cents(amount).cast(_MONEY_DECIMAL_TYPE) * 100).cast(
        "decimal(24,0)"
    )
    share_cents = F.round(try_divide(cents, divisor.cast("decimal(13,0)")))
    return (share_cents / 100).cast(_MONEY_DECIMAL_TYPE).cast("string")


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, or 0 if ``total`` is 0 or either is null."""
    return coalesce(try_divide(part * 100.0, total), lit(0.0))
