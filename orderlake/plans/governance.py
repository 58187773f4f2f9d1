"""Write and read the audit log of model calls."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlake.operators import access, audit
from orderlake.sources.lake import Lake


def append_to_audit_log(lake: Lake, calls: DataFrame, label: str = "") -> None:
    """Screen calls and append their audit records. The append is idempotent if ``label`` is set."""
    lake.model_audit_log.append(audit.build_audit_records(calls), label)


def read_audit_log_for_viewer(lake: Lake, grants: DataFrame, viewer: str) -> DataFrame:
    """Return the audit records whose metadata ``region`` is granted to ``viewer``."""
    records = lake.model_audit_log.read().withColumn(
        "region", col("metadata")["region"]
    )
    return access.filter_by_user_grants(records, grants, viewer)
