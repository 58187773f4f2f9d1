"""Views and saved datasets for the sales dashboard."""

from __future__ import annotations

import functools
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit

from orderlake.functions.money import money_sum
from orderlake.operators import serving
from orderlake.plans.gold import get_gold_tables
from orderlake.plans.tasks import run_concurrently
from orderlake.sources.lake import Lake

#: Each order table has exactly one of these revenue columns.
REVENUE_COLUMNS = frozenset(
    {"total_price", "revenue", "lifetime_value", "total_revenue"}
)

#: Spark SQL definitions of the permanent views. Placeholders refer to the gold tables.
SALES_VIEWS = {
    "sales_total_revenue": """
        SELECT sum(total_revenue) AS total_revenue, sum(total_orders) AS total_orders,
               sum(unique_customers) AS unique_customers
        FROM {regional_performance}
    """,
    "sales_regional_performance": """
        SELECT * EXCEPT (max_single_order, avg_orders_per_customer)
        FROM {regional_performance}
        ORDER BY round(total_revenue, 2) DESC, region
    """,
    "sales_daily_revenue": """
        SELECT event_date, * EXCEPT (event_date, max_order_value, min_order_value)
        FROM {daily_revenue}
        ORDER BY event_date DESC NULLS LAST, region
    """,
    "sales_top_products": """
        SELECT * EXCEPT (avg_unit_price, daily_rank)
        FROM {top_products}
        ORDER BY round(revenue, 2) DESC, product_id, product_name, event_date NULLS LAST
        LIMIT 20
    """,
    "sales_customer_ltv": """
        SELECT * EXCEPT (first_order_date, last_order_date, days_as_customer, orders_per_month)
        FROM {customer_ltv}
        ORDER BY round(lifetime_value, 2) DESC, customer_id, region
        LIMIT 20
    """,
}


def publish_views(lake: Lake) -> None:
    """Register the gold tables as temporary ``gold_*`` views and publish :data:`SALES_VIEWS`.

    The views reference the tables by catalog name, so they reflect later refreshes.
    """
    lake.publish_tables()
    sources = {
        name: lake.catalog_name(f"gold.{name}") for name in get_gold_tables(lake)
    }

    def create_temp_view(name: str) -> None:
        lake.spark.sql(
            f"CREATE OR REPLACE TEMP VIEW gold_{name} AS SELECT * FROM {sources[name]}"
        )

    def publish_view(name: str) -> None:
        lake.publish(name, SALES_VIEWS[name].format(**sources))

    tasks = [functools.partial(create_temp_view, name) for name in sources]
    run_concurrently(
        lake.spark,
        tasks + [functools.partial(publish_view, name) for name in SALES_VIEWS],
    )


def ask(silver: DataFrame, sql_query: str, **parameters: object) -> DataFrame:
    """Run a SQL query with ``silver`` registered as the temporary view ``silver_orders``.

    ``parameters`` are bound as values to the query's ``:name`` markers.
    """
    silver.createOrReplaceTempView("silver_orders")
    return silver.sparkSession.sql(sql_query, args=parameters)


def read_published_tables(lake: Lake) -> DataFrame:
    """Return each order table's row count, columns and revenue.

    The tables are read from a new session, using only their catalog names.
    """
    session = lake.spark.newSession()

    def summarize_table(name: str) -> tuple:
        df = session.sql(f"SELECT * FROM {lake.catalog_name(name)}")
        (revenue_col,) = REVENUE_COLUMNS.intersection(df.columns)
        row_count, revenue = df.agg(count("*"), money_sum(revenue_col)).first()
        return name, row_count, sorted(df.columns), revenue or 0.0

    schema = (
        "table_name string, row_count long, column_names array<string>, revenue double"
    )
    tasks = [functools.partial(summarize_table, name) for name in lake.order_tables()]
    return lake.spark.createDataFrame(run_concurrently(lake.spark, tasks), schema)


def totals_dataset(lake: Lake) -> DataFrame:
    """Return total revenue and order count."""
    return serving.compute_kpi_totals(lake.regional_performance.read()).select(
        lit(1).cast("long").alias("position"),
        lit(None).cast("string").alias("label"),
        col("total_revenue").alias("revenue"),
        col("total_orders").alias("orders"),
    )


def regions_dataset(lake: Lake) -> DataFrame:
    """Return regions ranked by revenue."""
    return serving.regional_ranking(lake.regional_performance.read()).selectExpr(
        "position",
        "region AS label",
        "total_revenue AS revenue",
        "total_orders AS orders",
    )


def products_dataset(lake: Lake) -> DataFrame:
    """Return the top ten (product, day) rows."""
    return serving.best_product_days(lake.top_products.read(), 10).selectExpr(
        "position", "product_name AS label", "revenue", "CAST(NULL AS BIGINT) AS orders"
    )


DATASETS = {
    "totals": totals_dataset,
    "regions": regions_dataset,
    "products": products_dataset,
}


def union_datasets(lake: Lake, names: Sequence[str] = tuple(DATASETS)) -> DataFrame:
    """Union the named datasets (all by default), tagging each row with its ``dataset`` name."""
    dfs = (
        DATASETS[name](lake).select(lit(name).alias("dataset"), "*") for name in names
    )
    return functools.reduce(DataFrame.unionByName, dfs)
