"""Config-driven aggregations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, when, zeroifnull

from orderlake.functions.money import money_sum, round_to_cents
from orderlake.operators.ranking import top

_FUNCTIONS = {
    "count": count,
    "sum": lambda value: zeroifnull(F.sum(value)),
    "money_sum": lambda value: zeroifnull(money_sum(value)),
    "avg": avg,
    "min": F.min,
    "max": F.max,
}

#: Built-in aggregation definitions, in the same format as a JSON config file.
STANDARD_AGGREGATIONS = {
    "daily_revenue": {
        "dimensions": ["region", "event_date"],
        "metrics": [
            {"name": "revenue", "function": "money_sum", "of": "total_price"},
            {"name": "order_count", "function": "count"},
        ],
    },
    "top_products": {
        "dimensions": ["product_id", "product_name"],
        "metrics": [
            {"name": "revenue", "function": "money_sum", "of": "total_price"},
            {"name": "units_sold", "function": "sum", "of": "quantity"},
        ],
        "top_n": 10,
    },
    "customer_value": {
        "dimensions": ["customer_id"],
        "metrics": [
            {"name": "lifetime_value", "function": "money_sum", "of": "total_price"},
            {"name": "order_count", "function": "count"},
            {
                "name": "value_90_days",
                "function": "money_sum",
                "of": "total_price",
                "days": 90,
            },
            {"name": "orders_90_days", "function": "count", "days": 90},
        ],
    },
}


@dataclass(frozen=True)
class Metric:
    """An aggregate ``function`` over the SQL expression ``of``, with optional lookback ``days``."""

    name: str
    function: str
    of: str = "1"
    days: int | None = None

    def column(self, report_date: date | None) -> Column:
        """Build the aggregate expression. A lookback window ends on ``report_date``, inclusive."""
        if self.function not in _FUNCTIONS:
            raise ValueError(
                f"{self.name}: the function must be one of {sorted(_FUNCTIONS)}"
            )
        value = expr(self.of)
        if self.days is not None:
            if report_date is None:
                raise ValueError(f"{self.name} has a window and needs a report date")
            start_date = report_date - timedelta(days=self.days - 1)
            value = when(col("event_date").between(start_date, report_date), value)
        return _FUNCTIONS[self.function](value).alias(self.name)


@dataclass(frozen=True)
class Aggregation:
    """Metrics grouped by dimensions, optionally limited to the ``top_n`` by the first metric."""

    dimensions: Sequence[str]
    metrics: Sequence[Metric]
    top_n: int | None = None

    @classmethod
    def from_config(cls, config: Mapping) -> Aggregation:
        """Build an aggregation from a config entry; see :data:`STANDARD_AGGREGATIONS`."""
        return cls(
            **{**config, "metrics": [Metric(**metric) for metric in config["metrics"]]}
        )

    def apply(self, orders: DataFrame, report_date: date | None = None) -> DataFrame:
        """Aggregate ``orders`` in a single pass, even if metrics use different lookback windows."""
        agg_exprs = (metric.column(report_date) for metric in self.metrics)
        aggregated_df = orders.groupBy(*self.dimensions).agg(*agg_exprs)
        if self.top_n is None:
            return aggregated_df
        return top(
            aggregated_df,
            [round_to_cents(self.metrics[0].name).desc(), *self.dimensions],
            self.top_n,
        )
