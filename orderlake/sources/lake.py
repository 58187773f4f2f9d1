"""Data lake layout: all tables that the jobs maintain under one root directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orderlake import files
from orderlake.scratch import new_scratch_dir
from orderlake.sources import catalog
from orderlake.sources.inferred import InferredSchemaTable
from orderlake.sources.registry import ModelRegistry
from orderlake.sources.tables import LoadTable, Publishable, StreamSink, Table
from orderlake.sources.versioned import VersionedTable


class Lake:
    """Handles to all tables under ``root``. Each table is created on first write.

    ``namespace`` is the catalog database in which the lake's views are published. Order tables
    are published to one database per layer, e.g. ``sales_silver.orders``.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str = "sales"):
        self.spark = spark
        self.root = root = files.qualify_path(spark, root).rstrip("/")
        self.namespace = namespace

        self.bronze = LoadTable(spark, f"{root}/bronze/orders")
        self.topic_orders = StreamSink(spark, f"{root}/bronze/topic_orders")
        self.file_orders = InferredSchemaTable(spark, f"{root}/bronze/file_orders")
        self.checked_orders = LoadTable(spark, f"{root}/bronze/checked_orders")
        self.malformed_lines = Table(spark, f"{root}/bronze/malformed_lines")

        self.silver = VersionedTable(spark, f"{root}/silver/orders", ["order_id"])
        self.valid_orders = Table(spark, f"{root}/silver/valid_orders")
        self.quarantined_orders = Table(spark, f"{root}/silver/quarantined_orders")
        self.rejected_orders = LoadTable(spark, f"{root}/silver/rejected_orders")

        self.daily_revenue = Table(spark, f"{root}/gold/daily_revenue")
        self.top_products = Table(spark, f"{root}/gold/top_products")
        self.customer_ltv = Table(spark, f"{root}/gold/customer_ltv")
        self.regional_performance = Table(spark, f"{root}/gold/regional_performance")
        self.customer_sketches = Table(spark, f"{root}/gold/customer_sketches")

        self.customers = Table(spark, f"{root}/enriched/customers")
        self.enriched_orders = Table(spark, f"{root}/enriched/orders")
        self.enrichment_metrics = Table(spark, f"{root}/enriched/metrics")
        self.enriched_messages = LoadTable(spark, f"{root}/enriched/messages")

        self.dq_reports = LoadTable(spark, f"{root}/quality/dq_reports")
        self.dq_alerts = LoadTable(spark, f"{root}/quality/dq_alerts")
        self.daily_reports = Table(spark, f"{root}/quality/daily_reports")
        self.daily_alerts = Table(spark, f"{root}/quality/daily_alerts")
        self.order_findings = LoadTable(spark, f"{root}/quality/order_findings")
        self.partition_sizes = Table(spark, f"{root}/quality/partition_sizes")
        self.ingest_health = VersionedTable(
            spark, f"{root}/quality/ingest_health", ["interval_start"]
        )
        self.ingest_batches = LoadTable(spark, f"{root}/quality/ingest_batches")

        self.document_chunks = Table(spark, f"{root}/documents/document_chunks")
        self.chunk_vectors = Table(spark, f"{root}/documents/chunk_vectors")
        self.searchable_chunks = Table(spark, f"{root}/documents/searchable_chunks")
        self.term_weights = Table(spark, f"{root}/documents/term_weights")
        self.passage_index = Table(spark, f"{root}/documents/passage_index")
        self.passage_centres = Table(spark, f"{root}/documents/passage_centres")
        self.evaluation_dataset = Table(
            spark, f"{root}/documents/evaluation_dataset", "json"
        )
        self.evaluation_runs = LoadTable(spark, f"{root}/documents/evaluation_runs")
        self.answer_evaluations = LoadTable(
            spark, f"{root}/documents/answer_evaluations"
        )

        self.support_tickets = Table(spark, f"{root}/ml/support_tickets")
        self.ticket_pairs = Table(spark, f"{root}/ml/ticket_pairs")
        self.responses = Table(spark, f"{root}/ml/responses")
        self.models = ModelRegistry(spark, f"{root}/ml/models")

        self.model_audit_log = LoadTable(spark, f"{root}/governance/model_audit_log")
        self.guarded_calls = LoadTable(spark, f"{root}/governance/guarded_calls")
        self.counted_requests = LoadTable(spark, f"{root}/governance/counted_requests")
        self.rate_usage = VersionedTable(
            spark, f"{root}/governance/rate_usage", ["model_name", "minute_start"]
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> Lake:
        """Create an empty lake with a unique namespace in the shared scratch directory."""
        root = new_scratch_dir(spark, "lake")
        return cls(spark, root, namespace=root.rsplit("/", 1)[1])

    def profile(self, table_name: str) -> Table:
        """Return the table that stores the column profile of ``table_name``."""
        return Table(self.spark, f"{self.root}/quality/profile_of_{table_name}")

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a streaming query."""
        return f"{self.root}/checkpoints/{stream_name}"

    def order_tables(self) -> dict[str, Publishable]:
        """Return the order tables, keyed by ``<layer>.<table>``."""
        return {
            "bronze.orders": self.bronze,
            "silver.orders": self.silver,
            "gold.daily_revenue": self.daily_revenue,
            "gold.top_products": self.top_products,
            "gold.customer_ltv": self.customer_ltv,
            "gold.regional_performance": self.regional_performance,
            "enriched.orders": self.enriched_orders,
        }

    def catalog_name(self, name: str) -> catalog.ViewName:
        """Return the qualified catalog name of a view or one of the :meth:`order_tables`."""
        *layer, view = name.split(".")
        namespace = "_".join([self.namespace, *layer])
        return catalog.ViewName(namespace, view, f"{self.root}/catalog/{namespace}")

    def publish_tables(self, *table_names: str) -> None:
        """Register existing order tables in the catalog so any SQL session can query them.

        If ``table_names`` are given, register only those tables.
        """
        for name, table in self.order_tables().items():
            if (name in table_names or not table_names) and table.exists():
                table.publish(self.catalog_name(name))

    def publish(self, name: str, query: str) -> None:
        """Create or replace a permanent view, creating the lake's namespace if needed."""
        catalog.publish_view(self.spark, self.catalog_name(name), query)

    def view(self, name: str) -> DataFrame:
        """Read a published view or table by name."""
        return self.spark.table(str(self.catalog_name(name)))
