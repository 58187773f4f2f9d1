"""The three end-to-end entry points. Their tasks pass data to each other only through storage."""

from __future__ import annotations

import functools
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from orderlake.functions.times import as_utc
from orderlake.plans import (
    bronze,
    dashboard,
    enrichment,
    gold,
    knowledge,
    maintenance,
    quality,
)
from orderlake.plans.governance import append_to_audit_log
from orderlake.plans.silver import merge_new_bronze, refresh_silver
from orderlake.plans.tasks import Stopped, Task, never, run_tasks
from orderlake.plans.tickets import build_training_set
from orderlake.sources.lake import Lake
from orderlake.sources.tables import LoadTable, Table
from orderlake.sources.versioned import VersionedTable
from orderlake.streaming.ingest import append_new_messages

StoredTable = Table | LoadTable | VersionedTable


def refresh_layers(
    lake: Lake,
    customers: DataFrame,
    run_at: datetime | None = None,
    reset: bool = False,
) -> None:
    """Refresh silver, gold and enriched from bronze. ``reset`` discards all earlier orders."""
    refresh_silver(lake, run_at=run_at, reset=reset)
    gold.refresh_gold(lake, reset)
    enrichment.refresh_enriched(lake, customers, reset)


def run_sales_chain(
    lake: Lake,
    landing_dir: str,
    customers: DataFrame,
    run_at: datetime | None = None,
    reset: bool = False,
) -> DataFrame:
    """Run the pipeline from order files to dashboard; return one row of row counts and KPIs."""
    bronze.load_order_files(lake, landing_dir, run_at)
    refresh_layers(lake, customers, run_at, reset)
    dashboard.publish_views(lake)

    match_metrics = lake.enrichment_metrics.read()
    summary_metrics = {
        "bronze_rows": lake.bronze.read().agg(count("*")),
        "silver_rows": lake.silver.read().agg(count("*")),
        "gold_rows": gold.compute_gold_totals(lake).agg(F.sum("row_count")),
        "enriched_rows": lake.enriched_orders.read().agg(count("*")),
        "match_rate": match_metrics.filter("metric_name = 'match_rate'").select(
            "metric_value"
        ),
    }
    return lake.view("sales_total_revenue").select(
        *(metric.scalar().alias(name) for name, metric in summary_metrics.items()),
        "total_revenue",
        "total_orders",
    )


def run_order_workflow(
    lake: Lake,
    messages: DataFrame,
    customers: DataFrame,
    run_at: datetime,
    should_stop: Callable[[], bool] = never,
) -> DataFrame:
    """Process new streaming ``messages`` through all layers, the quality report and maintenance.

    ``run_at`` identifies the run: calling again with the same timestamp resumes a failed or
    stopped run without duplicating appends. Returns the row count of each stored table.
    """
    run_name = _run_name("orders", run_at)
    derived_tasks = ["gold", "enrichment"]
    tasks = {
        "bronze": Task(lambda: append_new_messages(lake, messages)),
        "silver": Task(lambda: merge_new_bronze(lake, run_at), ["bronze"]),
        "gold": Task(lambda: gold.refresh_gold(lake), ["silver"]),
        "enrichment": Task(
            lambda: enrichment.refresh_enriched(lake, customers), ["silver"]
        ),
        "quality": Task(
            lambda: quality.run_quality_report(lake, run_at), derived_tasks
        ),
        "maintenance": Task(
            lambda: maintenance.maintain_silver(lake, run_at), derived_tasks
        ),
    }
    run_tasks(lake.spark, tasks, lake.checkpoint(run_name), should_stop)
    lake.publish_tables()
    return count_table_rows(
        {
            "bronze": lake.bronze,
            **get_order_tables(lake),
            "enrichment_metrics": lake.enrichment_metrics,
            "dq_reports": lake.dq_reports,
        }
    )


@dataclass(frozen=True)
class AssistantInputs:
    """Inputs to the assistant workflow. ``call_loads`` maps labels to batches of model calls."""

    documents: DataFrame
    passages: DataFrame
    questions: DataFrame
    tickets: DataFrame
    call_loads: Mapping[str, DataFrame]


def run_assistant_workflow(
    lake: Lake,
    inputs: AssistantInputs,
    run_at: datetime,
    only_task: str | None = None,
    should_stop: Callable[[], bool] = never,
) -> DataFrame:
    """Run the assistant's data tasks, each named after its output table, or just ``only_task``.

    Silver and gold must already exist. Restarts work as in :func:`run_order_workflow`.
    """

    def audit_calls() -> None:
        for label, calls in inputs.call_loads.items():
            if should_stop():
                raise Stopped(f"Stopped before auditing {label}")
            append_to_audit_log(lake, calls, label)

    tasks = {
        "document_chunks": Task(
            lambda: knowledge.build_knowledge_base(lake, inputs.documents)
        ),
        "passage_index": Task(
            lambda: knowledge.build_passage_index(lake, inputs.passages),
            ["document_chunks"],
        ),
        "evaluation_dataset": Task(
            lambda: knowledge.run_evaluation(
                lake, inputs.questions, inputs.passages, run_at
            ),
            ["passage_index"],
        ),
        "model_audit_log": Task(audit_calls, ["evaluation_dataset"]),
        "dq_reports": Task(lambda: quality.run_quality_report(lake, run_at)),
        "ticket_pairs": Task(lambda: build_training_set(lake, inputs.tickets)),
    }
    if only_task:
        tasks = {only_task: Task(tasks[only_task].run)}
    run_tasks(
        lake.spark, tasks, lake.checkpoint(_run_name("assistant", run_at)), should_stop
    )
    return count_table_rows({name: getattr(lake, name) for name in tasks})


def get_order_tables(lake: Lake) -> dict[str, StoredTable]:
    """Return the order tables downstream of bronze, keyed by name."""
    gold_tables = {
        name: entry.table for name, entry in gold.get_gold_tables(lake).items()
    }
    return {
        "silver": lake.silver,
        **gold_tables,
        "enriched_orders": lake.enriched_orders,
    }


def count_table_rows(tables: Mapping[str, StoredTable]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each stored table."""
    row_counts = (
        table.read().agg(lit(name).alias("table_name"), count("*").alias("row_count"))
        for name, table in tables.items()
    )
    return functools.reduce(DataFrame.unionByName, row_counts)


def _run_name(workflow: str, run_at: datetime) -> str:
    return f"{workflow}_{as_utc(run_at):%Y%m%d_%H%M%S}"
