"""Build and write the gold tables."""

from __future__ import annotations

import functools
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_from_unix_date,
    lit,
    unix_date,
    zeroifnull,
)

from orderlake.functions.money import money_sum
from orderlake.operators import gold
from orderlake.plans.tasks import run_concurrently
from orderlake.sources.lake import Lake
from orderlake.sources.tables import Table

log = logging.getLogger(__name__)


class GoldTable(NamedTuple):
    """A gold table, its transformation from silver, and its order count and revenue columns."""

    table: Table
    build: Callable[[DataFrame], DataFrame]
    orders: str
    revenue: str


def get_gold_tables(lake: Lake) -> dict[str, GoldTable]:
    """Return the lake's four gold tables, keyed by name."""
    return {
        "daily_revenue": GoldTable(
            lake.daily_revenue, gold.daily_revenue, "order_count", "revenue"
        ),
        "top_products": GoldTable(
            lake.top_products, gold.top_products, "order_count", "revenue"
        ),
        "customer_ltv": GoldTable(
            lake.customer_ltv, gold.customer_ltv, "total_orders", "lifetime_value"
        ),
        "regional_performance": GoldTable(
            lake.regional_performance,
            gold.regional_performance,
            "total_orders",
            "total_revenue",
        ),
    }


def refresh_gold(lake: Lake, reset: bool = False, only: Sequence[str] = ()) -> None:
    """Rebuild all gold tables from silver, or just those listed in ``only``.

    Gold keeps no state between runs, so it is overwritten regardless of ``reset``.
    """
    log.info("%s the gold layer", "Resetting" if reset else "Refreshing")
    silver = lake.silver.read()
    writes = [
        functools.partial(spec.table.overwrite, spec.build(silver))
        for name, spec in get_gold_tables(lake).items()
        if name in only or not only
    ]
    run_concurrently(lake.spark, writes)


def compute_gold_totals(lake: Lake) -> DataFrame:
    """Compute row, order and revenue totals per gold table, for reconciliation with silver."""
    totals = (
        spec.table.read().agg(
            lit(name).alias("table_name"),
            count("*").alias("row_count"),
            zeroifnull(F.sum(spec.orders)).alias("orders"),
            zeroifnull(money_sum(spec.revenue)).alias("revenue"),
        )
        for name, spec in get_gold_tables(lake).items()
    )
    return functools.reduce(DataFrame.unionByName, totals)


def update_daily_revenue(lake: Lake, changed_orders: DataFrame) -> DataFrame:
    """Incrementally update daily revenue, given the distinct order ids merged into silver.

    Only dates that appear in any version of those orders are recomputed, which reads few files
    when silver is clustered by date. The result matches a full rebuild.
    """
    silver, table = lake.silver, lake.daily_revenue
    if not table.exists():
        return table.overwrite(gold.daily_revenue(silver.read()))

    versions = silver.changes_of(changed_orders)
    event_date = col("event_date")
    epoch_days = [
        row[0] for row in versions.select(unix_date(event_date)).distinct().collect()
    ]
    dates = [date_from_unix_date(lit(day)) for day in epoch_days if day is not None]
    is_affected = event_date.isin(dates) | (event_date.isNull() & (None in epoch_days))

    unchanged = table.read().filter(~is_affected.eqNullSafe(True))
    recomputed = gold.daily_revenue(silver.read().filter(is_affected))
    return table.overwrite(unchanged.unionByName(recomputed).hint("rebalance"))
