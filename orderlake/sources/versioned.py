"""A keyed table that stores every merge as a numbered version."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit

from orderlake.functions.times import as_utc, timestamp_literal
from orderlake.operators import history
from orderlake.operators.joins import semi_join
from orderlake.operators.layout import cluster_by_columns
from orderlake.operators.merge import compute_merge_counts, drop_stale_rows
from orderlake.operators.ranking import first_per_key
from orderlake.sources.catalog import quote
from orderlake.sources.tables import Load, LoadTable, Publishable

# Maximum number of lookup keys to push down to the scan as an IN filter.
_MAX_IN_LIST_KEYS = 200


class VersionedTable(Publishable):
    """A change table (see :mod:`orderlake.operators.history`) stored as a :class:`LoadTable`.

    Uses merge-on-read: a merge writes only its own rows, regardless of table size. Reads filter
    out rows superseded by merges since the last :meth:`fold`, and :meth:`tidy` compacts those
    merges. Every load is labelled ``<version>-<merge label>``.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.storage = LoadTable(spark, f"{path}/changes", lookup_columns=self.keys[:1])

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return self.storage.exists()

    def latest_version(self) -> int:
        """Return the latest version number, or -1 if there is none."""
        loads = self.storage.loads()
        return int(loads[-1].label.partition("-")[0]) if loads else -1

    def merged_labels(self) -> set[str]:
        """Return the non-empty labels of all committed merges."""
        return {load.label.partition("-")[2] for load in self.storage.loads()} - {""}

    def read(self) -> DataFrame:
        """Read the current snapshot, with one row per key."""
        return self._visible(history.current_rows).drop(*history.VERSION_COLUMNS)

    def read_keys(self, keys_df: DataFrame) -> DataFrame:
        """Read the current rows for the keys in ``keys_df``, filtering out others at the scan."""
        changes = history.current_rows(self.changes_of(keys_df))
        latest_df = first_per_key(changes, self.keys, [desc("version")])
        return latest_df.drop(*history.VERSION_COLUMNS)

    def changes_of(self, keys_df: DataFrame) -> DataFrame:
        """Read all stored changes for the keys in ``keys_df``. Small lookups skip most files."""
        changes = self.storage.read()
        key_col = col(self.keys[0])
        key_values = [
            row[0] for row in keys_df.select(key_col).take(_MAX_IN_LIST_KEYS + 1)
        ]
        if len(key_values) <= _MAX_IN_LIST_KEYS and None not in key_values:
            changes = changes.filter(key_col.isin(key_values))
        return semi_join(changes, keys_df, self.keys)

    def as_sql(self) -> str:
        """Return a SQL query equivalent to :meth:`read`."""
        loads = self.storage.current_loads()
        data_columns = (
            self.storage.read(loads[-1:]).drop(*history.VERSION_COLUMNS).columns
        )
        select_list = ", ".join(map(quote, data_columns))
        keys = list(map(quote, self.keys))
        anti_join_sql = ""
        if merge_loads := loads[1:]:
            join_condition = " AND ".join(
                f"changes.{key} <=> newest.{key}" for key in keys
            )
            anti_join_sql = f"""
                LEFT ANTI JOIN (
                    SELECT {", ".join(keys)}, max(version) AS version
                    FROM ({self.storage.as_sql(merge_loads)}) GROUP BY ALL
                ) AS newest ON {join_condition} AND changes.version < newest.version"""
        changes_sql = f"({self.storage.as_sql(loads)}) AS changes"
        return f"SELECT {select_list} FROM {changes_sql} {anti_join_sql} WHERE replaced_in IS NULL"

    def as_of_version(self, version: int) -> DataFrame:
        """Read the snapshot as of ``version``, with each row's version and commit time."""
        oldest_version = self.storage.properties().get("oldest_version", 0)
        if version < oldest_version:
            raise LookupError(
                f"Version {version} is not kept; the oldest is {oldest_version}"
            )
        return self._visible(lambda changes: history.as_of_version(changes, version))

    def as_of_time(self, timestamp: datetime) -> DataFrame:
        """Read the snapshot as of ``timestamp``, with each row's version and commit time."""
        retention_cutoff = self._horizon()
        if retention_cutoff and as_utc(timestamp) < retention_cutoff:
            raise LookupError(f"History before {retention_cutoff} has expired")
        return self._visible(lambda changes: history.as_of_time(changes, timestamp))

    def changes(self) -> DataFrame:
        """Read the full change table."""
        base_load, *merge_loads = self._stored_loads()
        base_df = self.storage.read([base_load])
        if not merge_loads:
            return base_df
        return history.add_versions(base_df, self.storage.read(merge_loads), self.keys)

    def history(self, max_versions: int = 10) -> DataFrame:
        """Return the latest unexpired versions with their inserted and updated row counts."""
        return history.summarize_versions(
            self.changes(), max_versions, after=self._horizon()
        )

    def overwrite(
        self, df: DataFrame, committed_at: datetime | None = None, label: str = ""
    ) -> None:
        """Overwrite the table and its history with ``df`` as version 0."""
        self._replace(
            history.with_version_columns(df, lit(0), timestamp_literal(committed_at)),
            f"0-{label}",
        )

    def backfill(self, changes: DataFrame, latest_version: int) -> None:
        """Replace all history with ``changes``, which must have ``version`` and ``committed_at``."""
        self._replace(history.link_versions(changes, self.keys), str(latest_version))

    def merge(
        self,
        source_df: DataFrame,
        committed_at: datetime | None = None,
        label: str = "",
        newer_by: str | None = None,
    ) -> DataFrame:
        """Upsert ``source_df``, which must have one row per key, as the next version.

        New source columns are added to the schema. If ``newer_by`` is set, existing rows that are
        newer in that column are retained. The merge is skipped if ``label`` is already committed.
        Returns a lazy single-row DataFrame with ``rows_inserted`` and ``rows_updated``.
        """
        if label in self.merged_labels():
            self._renew_view()
            return compute_merge_counts(
                source_df.limit(0), source_df.limit(0), self.keys
            )
        version = self.latest_version() + 1
        target_df = self.storage.read() if self.exists() else source_df.limit(0)
        if newer_by and _has_out_of_order_rows(target_df, source_df, newer_by):
            source_df = drop_stale_rows(
                source_df, self.read_keys(source_df), self.keys, newer_by
            )
        changes = history.with_version_columns(
            source_df, lit(version), timestamp_literal(committed_at)
        )
        appended_df = self.storage.append(changes, f"{version}-{label}")
        self._renew_view()
        return compute_merge_counts(target_df, appended_df, self.keys)

    def is_mostly_merges(self) -> bool:
        """Return whether merges since the last :meth:`fold` total at least the base load's size."""
        return self.storage.small_loads() == self.storage.current_loads()

    def tidy(
        self, expire_before: datetime | None = None, sort_by: Sequence[str] = ()
    ) -> None:
        """Compact small merges into one load, or :meth:`fold` once they reach the base load's size.

        Either way, the cost is proportional to the merged data rather than the table size. The
        new files are clustered by ``sort_by``, which defaults to the key columns.
        """
        cluster_columns = sort_by or self.keys
        if self.is_mostly_merges():
            self.fold(
                expire_before,
                lambda changes: cluster_by_columns(changes, cluster_columns),
            )
        else:
            self.storage.gather(cluster_columns, str(self.latest_version()))
            self._renew_view()

    def expired_share(self, cutoff: datetime) -> float:
        """Return the fraction of stored changes not needed for reads as of ``cutoff`` or later."""
        total_count = self.storage.read().count()
        return (
            total_count
            - history.filter_retained_changes(self.changes(), cutoff).count()
        ) / max(total_count, 1)

    def fold(
        self,
        expire_before: datetime | None = None,
        layout: Callable[[DataFrame], DataFrame] | None = None,
    ) -> int:
        """Compact the whole table into one load so that reads are plain scans again.

        Drops changes not needed for reads as of ``expire_before`` or later, and returns the number
        dropped. ``layout`` controls the file layout. Skips the write if there is nothing to do.
        """
        is_compacted = len(self.storage.current_loads()) == 1
        if (
            is_compacted
            and not layout
            and not (expire_before and self.expired_share(expire_before))
        ):
            return 0
        changes = self.changes()
        stored_df = self.storage.read()
        version = str(self.latest_version())
        if expire_before:
            self._move_horizon(stored_df, as_utc(expire_before))
            changes = history.filter_retained_changes(changes, expire_before)
        retained_df = self.storage.rewrite(
            layout(changes) if layout else changes, version
        )
        self._renew_view()
        return stored_df.count() - retained_df.count()

    def _stored_loads(self) -> list[Load]:
        """Return the base load followed by later merge loads, whose versions are not yet linked."""
        if not (loads := self.storage.current_loads()):
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return loads

    def _visible(self, snapshot_filter: Callable[[DataFrame], DataFrame]) -> DataFrame:
        loads = self._stored_loads()
        df = snapshot_filter(self.storage.read(loads))
        if merge_loads := loads[1:]:
            df = history.drop_superseded_changes(
                df, snapshot_filter(self.storage.read(merge_loads)), self.keys
            )
        data_columns = [
            name for name in df.columns if name not in history.VERSION_COLUMNS
        ]
        return df.select(*data_columns, "version", "committed_at")

    def _replace(self, changes: DataFrame, label: str) -> None:
        self.storage.overwrite(changes, label)
        self._renew_view()
        if self._horizon():
            self.storage.set_properties(horizon=None, oldest_version=0)

    def _horizon(self) -> datetime | None:
        retention_cutoff = self.storage.properties().get("horizon")
        return datetime.fromisoformat(retention_cutoff) if retention_cutoff else None

    def _move_horizon(self, stored_df: DataFrame, cutoff: datetime) -> None:
        """Advance the retention cutoff so that older reads fail rather than return partial data."""
        version_df = stored_df.filter(
            col("committed_at") <= timestamp_literal(cutoff)
        ).agg(F.max("version"))
        oldest_version = version_df.first()[0]
        if oldest_version is not None and cutoff >= (self._horizon() or cutoff):
            self.storage.set_properties(
                horizon=cutoff.isoformat(), oldest_version=oldest_version
            )


def _has_out_of_order_rows(
    target_df: DataFrame, source_df: DataFrame, newer_by: str
) -> bool:
    """Return whether any target row is newer than the oldest source row.

    For in-order batches, file statistics rule this out, which avoids a key lookup.
    """
    return not target_df.filter(
        col(newer_by) > source_df.agg(F.min(newer_by)).scalar()
    ).isEmpty()
