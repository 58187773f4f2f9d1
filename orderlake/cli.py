"""Command-line interface: ``python -m orderlake <job> ...``."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import os
import pkgutil
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from orderlake import queries
from orderlake.functions.times import as_utc
from orderlake.plans import maintenance, quality, workflows
from orderlake.plans.enrichment import extract_customers
from orderlake.schemas import ORDER_MESSAGE
from orderlake.session import build_session
from orderlake.sources import catalog
from orderlake.sources.database import Database
from orderlake.sources.inputs import split_by_source_file, read_input
from orderlake.sources.lake import Lake
from orderlake.streaming import ingest, orders
from orderlake.streaming.batches import DEFAULT_INTERVAL

Query = Callable[[SparkSession, str], DataFrame]


def available_queries() -> dict[str, Query]:
    """Return the predefined queries in :mod:`orderlake.queries`, keyed by name."""
    queries_by_name = {}
    for module_info in pkgutil.iter_modules(queries.__path__):
        module = importlib.import_module(f"{queries.__name__}.{module_info.name}")
        for name, func in inspect.getmembers(module, inspect.isfunction):
            is_exported = func.__module__ == module.__name__ and not name.startswith(
                "_"
            )
            if is_exported and module_info.name != "common":
                queries_by_name[name] = func
    return queries_by_name


def _list_queries(_: argparse.Namespace) -> None:
    """List the predefined queries."""
    for name, query in sorted(available_queries().items()):
        print(f"{name:34}{inspect.getdoc(query)}")


def _query(options: argparse.Namespace) -> DataFrame:
    """Run a predefined query on a directory of input tables."""
    return available_queries()[options.name](_create_session(options), options.data_dir)


def _sales_chain(options: argparse.Namespace) -> DataFrame:
    """Process order files through bronze, silver, gold and enrichment into dashboard views."""
    lake = _create_lake(options)
    customers = _load_customers(lake, options.customers)
    return workflows.run_sales_chain(
        lake, options.landing, customers, options.run_at, options.reset
    )


def _order_workflow(options: argparse.Namespace) -> DataFrame:
    """Process new order messages through all layers and run the quality report and maintenance."""
    lake = _create_lake(options)
    messages = _read_message_stream(lake, options.messages)
    customers = _load_customers(lake, options.customers)
    return workflows.run_order_workflow(lake, messages, customers, options.run_at)


def _assistant_workflow(options: argparse.Namespace) -> DataFrame:
    """Build the knowledge base, index, evaluation, quality report, training set and audit log."""
    lake = _create_lake(options)
    names = (
        "kb_documents",
        "kb_passages",
        "eval_questions",
        "support_tickets",
        "model_calls",
    )
    *tables, model_calls = (
        read_input(lake.spark, options.data_dir, name) for name in names
    )
    inputs = workflows.AssistantInputs(*tables, split_by_source_file(model_calls))
    return workflows.run_assistant_workflow(lake, inputs, options.run_at, options.only)


def _quality_report(options: argparse.Namespace) -> DataFrame:
    """Run data quality checks on the silver table and append the report."""
    return quality.run_quality_report(
        _create_lake(options), options.run_at, sample_size=options.sample
    )


def _maintain(options: argparse.Namespace) -> DataFrame:
    """Run compaction, clustering, retention and validation on the silver table."""
    return maintenance.maintain_silver(_create_lake(options), options.run_at)


def _drop_constraint(options: argparse.Namespace) -> None:
    """Drop a constraint from the silver table."""
    _create_lake(options).silver.storage.drop_constraint(options.constraint)


def _publish(options: argparse.Namespace) -> None:
    """Register the stored order tables in the catalog."""
    _create_lake(options).publish_tables()


def _watch_files(options: argparse.Namespace) -> None:
    """Continuously ingest JSON files from a landing directory."""
    ingest.start_file_ingest(
        _create_lake(options), options.landing, options.interval
    ).awaitTermination()


def _live(options: argparse.Namespace) -> None:
    """Stream order messages into bronze, silver, daily revenue and feed health metrics."""
    lake = _create_lake(options)
    messages = _read_message_stream(lake, options.messages)
    health_query = ingest.start_health_monitor(lake, messages, options.interval)
    revenue_query = orders.start_live_revenue(lake, messages, options.interval)
    if options.interval:
        lake.spark.streams.awaitAnyTermination()
    else:
        health_query.awaitTermination()
        revenue_query.awaitTermination()


def _create_session(options: argparse.Namespace) -> SparkSession:
    return build_session(f"orderlake {options.job}", options.master)


def _create_lake(options: argparse.Namespace) -> Lake:
    return Lake(_create_session(options), options.root, options.namespace)


def _read_message_stream(lake: Lake, path: str) -> DataFrame:
    return lake.spark.readStream.schema(ORDER_MESSAGE).parquet(path)


def _load_customers(lake: Lake, source: str) -> DataFrame:
    if not source.startswith("jdbc:"):
        return catalog.read_table(lake.spark, source)
    credentials = os.environ.get("ORDERLAKE_DB_USER"), os.environ.get(
        "ORDERLAKE_DB_PASSWORD"
    )
    return extract_customers(lake, Database(source, *credentials))


def _moment(text: str) -> datetime:
    return as_utc(None if text == "now" else datetime.fromisoformat(text))


def _interval(text: str) -> str | None:
    return None if text == "once" else text


_OPTIONS = {
    "name": {"help": "the query; see the job 'queries'"},
    "constraint": {"help": "the name of the constraint"},
    "--data-dir": {"required": True, "help": "folder of the input tables"},
    "--root": {"required": True, "help": "storage root of the lake"},
    "--namespace": {"default": "sales", "help": "catalog database for the views"},
    "--run-at": {
        "type": _moment,
        "default": "now",
        "help": "ISO time; repeat it to resume a run",
    },
    "--landing": {"required": True, "help": "folder of the order files"},
    "--messages": {
        "required": True,
        "help": "growing Parquet folder of order messages",
    },
    "--customers": {
        "required": True,
        "help": "path, table name or JDBC URL of the customers",
    },
    "--reset": {
        "action": "store_true",
        "help": "discard earlier orders instead of merging",
    },
    "--only": {"help": "run just the task that writes this table"},
    "--sample": {"type": int, "help": "check about this many orders instead of all"},
    "--interval": {
        "type": _interval,
        "default": DEFAULT_INTERVAL,
        "help": "trigger, or 'once'",
    },
    "--output": {"help": "new path or table name for the result; shown if omitted"},
    "--master": {"help": "Spark master, unless spark-submit sets it"},
}

_LAKE_OPTIONS = ("--root", "--namespace")

_JOBS = {
    "queries": (_list_queries, ()),
    "query": (_query, ("name", "--data-dir")),
    "sales-chain": (
        _sales_chain,
        (*_LAKE_OPTIONS, "--run-at", "--landing", "--customers", "--reset"),
    ),
    "order-workflow": (
        _order_workflow,
        (*_LAKE_OPTIONS, "--run-at", "--messages", "--customers"),
    ),
    "assistant-workflow": (
        _assistant_workflow,
        (*_LAKE_OPTIONS, "--run-at", "--data-dir", "--only"),
    ),
    "quality-report": (_quality_report, (*_LAKE_OPTIONS, "--run-at", "--sample")),
    "maintain": (_maintain, (*_LAKE_OPTIONS, "--run-at")),
    "drop-constraint": (_drop_constraint, (*_LAKE_OPTIONS, "constraint")),
    "publish": (_publish, _LAKE_OPTIONS),
    "watch-files": (_watch_files, (*_LAKE_OPTIONS, "--landing", "--interval")),
    "live": (_live, (*_LAKE_OPTIONS, "--messages", "--interval")),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments, run the selected job, and show or write its result."""
    parser = argparse.ArgumentParser(prog="orderlake")
    subparsers = parser.add_subparsers(dest="job", required=True)
    for name, (handler, option_names) in _JOBS.items():
        job_parser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for option in (*option_names, "--output", "--master"):
            job_parser.add_argument(option, **_OPTIONS[option])
    options = parser.parse_args(argv)
    if options.job == "query" and options.name not in available_queries():
        parser.error(f"there is no query named {options.name}")

    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderlake").setLevel(logging.INFO)
    result = _JOBS[options.job][0](options)
    if result is not None and options.output:
        catalog.write_table(result, options.output)
    elif result is not None:
        result.show(truncate=80)
