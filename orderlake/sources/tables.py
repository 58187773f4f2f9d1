"""Parquet table types written by the jobs. Each assumes a single writer at a time."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from orderlake import files
from orderlake.operators.constraints import require_constraints
from orderlake.operators.layout import cluster_by_columns
from orderlake.sources import catalog

#: Frequently written tables compact their small loads once the total load count exceeds this.
MAX_LOADS = 32

_LOAD_DIR_PATTERN = re.compile(r"(\d+)-(replace|append|rewrite|gather)(\d*)-([\w-]*)")


class Publishable(ABC):
    """Base class for tables that can be published as a catalog view, refreshed on every write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    @abstractmethod
    def as_sql(self) -> str:
        """Return a SQL query that selects the current rows."""

    def publish(self, name: catalog.ViewName) -> None:
        """Publish the table as a view and persist the name so that later writers refresh it."""
        files.write_metadata(self.spark, f"{self.path}/_published.json", name._asdict())
        self._renew_view()

    def _renew_view(self) -> None:
        if name := files.read_metadata(self.spark, f"{self.path}/_published.json"):
            catalog.publish_view(self.spark, catalog.ViewName(**name), self.as_sql())


class StreamSink(NamedTuple):
    """Output directory of a streaming file sink, whose commit log is managed by Spark."""

    spark: SparkSession
    path: str

    def read(self, schema: StructType | None = None) -> DataFrame:
        """Read the committed rows. ``schema`` is required if there are none yet."""
        return self.spark.read.load(self.path, "parquet", schema)


class Table(Publishable):
    """A derived table that is fully overwritten on each job run.

    Each run writes a new numbered directory that becomes visible only once complete, so
    concurrent readers are unaffected and a failed run leaves the previous data intact.
    """

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        super().__init__(spark, path)
        self.file_format = file_format

    def folder(self) -> str | None:
        """Return the directory of the latest committed write, or ``None`` if there is none."""
        newest_first = reversed(_list_numbered_dirs(self.spark, self.path))
        return next(
            (f for f in newest_first if files.exists(self.spark, _get_schema_path(f))),
            None,
        )

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return self.folder() is not None

    def obsolete_folders(self) -> list[str]:
        """List directories from superseded or failed writes that are safe to delete."""
        current_dir = self.folder() or ""
        return [
            folder
            for folder in _list_numbered_dirs(self.spark, self.path)
            if folder < current_dir
        ]

    def read(self) -> DataFrame:
        """Read the table using the schema saved at write time."""
        folder = self._written_folder()
        schema_json = files.read_metadata(self.spark, _get_schema_path(folder))
        return self._read(folder, StructType.fromJson(schema_json))

    def overwrite(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Overwrite the data and schema, then read them back. ``df`` may depend on this table."""
        existing_dirs = _list_numbered_dirs(self.spark, self.path)
        folder = f"{self.path}/{int(_basename(existing_dirs[-1])) + 1 if existing_dirs else 0:010d}"
        writer = df.write.format(self.file_format).partitionBy(*partition_by)
        if self.file_format == "json":
            writer = writer.option("ignoreNullFields", False)
        elif self.file_format == "parquet":
            writer = writer.option("compression", files.PARQUET_CODEC)
        writer.save(folder)
        # Save the schema: JSON files do not store types, and an empty partitioned table has no files.
        files.write_metadata(
            self.spark, _get_schema_path(folder), df.schema.jsonValue()
        )
        self._renew_view()
        return self._read(folder, df.schema)

    def as_sql(self) -> str:
        """Return a SQL query that selects the current rows."""
        return (
            f"SELECT * FROM {self.file_format}.{catalog.quote(self._written_folder())}"
        )

    def _written_folder(self) -> str:
        if not (folder := self.folder()):
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        return folder

    def _read(self, folder: str, schema: StructType) -> DataFrame:
        return self.spark.read.load(folder, self.file_format, schema).select(
            schema.names
        )


class Load(NamedTuple):
    """A committed write to a :class:`LoadTable`, covering loads ``first`` through ``number``."""

    path: str
    number: int
    kind: str
    label: str
    first: int


class LoadTable(Publishable):
    """An incrementally loaded table that stores each write in a new numbered directory.

    A directory is committed once it has Spark's ``_SUCCESS`` marker, so partial writes are never
    visible. A labelled load is stored at most once, which makes retries and replayed
    micro-batches idempotent. Nothing is ever deleted; see :meth:`obsolete_folders`.

    Rewritten files get Bloom filters on ``lookup_columns`` so that point lookups can skip them.
    """

    def __init__(
        self, spark: SparkSession, path: str, lookup_columns: Sequence[str] = ()
    ):
        super().__init__(spark, path)
        self._lookup_columns = lookup_columns
        self._complete: set[str] = set()
        self._schemas: dict[str, StructType] = {}

    def loads(self) -> list[Load]:
        """List the committed loads from the last overwrite onwards, oldest first."""
        loads = []
        for load in map(_parse_load_dir, filter(self._is_complete, self._folders())):
            if load.kind == "replace":
                loads.clear()
            loads.append(load)
        return loads

    def current_loads(self) -> list[Load]:
        """List the active loads, which together contain each current row exactly once."""
        active_loads = []
        for load in self.loads():
            while active_loads and active_loads[-1].number >= load.first:
                active_loads.pop()
            active_loads.append(load)
        return active_loads

    def small_loads(self) -> list[Load]:
        """List the loads to compact, starting at the first no larger than all later ones combined.

        Compacting only these keeps both the load count and write amplification logarithmic in
        the table size.
        """
        loads = self.current_loads()
        sizes = [files.size(self.spark, load.path) for load in loads]
        start_indices = (
            i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])
        )
        return loads[next(start_indices, len(loads)) :]

    def is_fragmented(self) -> bool:
        """Return whether a read must open more than :data:`MAX_LOADS` directories."""
        return len(self.current_loads()) > MAX_LOADS

    def obsolete_folders(self) -> list[str]:
        """List directories from superseded or failed writes that are safe to delete."""
        active_dirs = [load.path for load in self.current_loads()]
        older_dirs = (
            path for path in self._folders() if active_dirs and path < active_dirs[-1]
        )
        return sorted(set(older_dirs) - set(active_dirs))

    def exists(self) -> bool:
        """Return whether the table has a committed write."""
        return bool(self.loads())

    def read(self, loads: Sequence[Load] | None = None) -> DataFrame:
        """Read the current rows or the given loads. Columns added later are null in older rows."""
        loads = self.current_loads() if loads is None else loads
        if not loads:
            raise FileNotFoundError(f"Nothing has been written to {self.path}")
        schema = self._schema_of(loads[-1])
        return self.spark.read.schema(schema).parquet(*(load.path for load in loads))

    def overwrite(self, df: DataFrame, label: str = "") -> DataFrame:
        """Overwrite the data and schema, then read them back."""
        require_constraints(df, self.constraints())
        return self._write(df, "replace", label)

    def append(self, df: DataFrame, label: str = "") -> DataFrame:
        """Append with schema evolution, creating the table if needed; return the stored load."""
        loads = self.loads()
        matching_loads = [load for load in loads if label and load.label == label]
        if matching_loads:
            return self.read(matching_loads[:1])
        if loads:
            df = _align_to_schema(df, self._schema_of(loads[-1]))
        require_constraints(df, self.constraints())
        return self._write(df, "append", label)

    def rewrite(
        self, df: DataFrame, label: str = "", max_file_rows: int = 0
    ) -> DataFrame:
        """Rewrite the table with a new file layout, preserving its load history."""
        return self._write(df, "rewrite", label, max_file_rows)

    def gather(self, sort_by: Sequence[str], label: str = "") -> None:
        """Compact the :meth:`small_loads` into one load, leaving larger loads untouched."""
        if small_loads := self.small_loads():
            self._write(
                cluster_by_columns(self.read(small_loads), sort_by),
                f"gather{small_loads[0].first}",
                label,
            )

    def append_batch(
        self, df: DataFrame, label: str, sort_by: Sequence[str]
    ) -> DataFrame:
        """Call :meth:`append`, then compact if fragmented. Intended for frequent writers."""
        appended_df = self.append(df, label)
        if self.is_fragmented():
            self.gather(sort_by)
        return appended_df

    def as_sql(self, loads: Sequence[Load] | None = None) -> str:
        """Return a SQL query for the current rows or the given loads, with all current columns."""
        active_loads = self.current_loads()
        table_columns = self.read(active_loads[-1:]).columns

        def build_select(load: Load) -> str:
            load_columns = self._schema_of(load).names
            select_exprs = (
                ("" if name in load_columns else "NULL AS ") + catalog.quote(name)
                for name in table_columns
            )
            return f"SELECT {', '.join(select_exprs)} FROM parquet.{catalog.quote(load.path)}"

        return " UNION ALL ".join(map(build_select, loads or active_loads))

    def properties(self) -> dict:
        """Return the table properties."""
        return files.read_metadata(self.spark, f"{self.path}/_properties.json")

    def set_properties(self, **properties: object) -> None:
        """Add or update table properties."""
        merged = {**self.properties(), **properties}
        files.write_metadata(self.spark, f"{self.path}/_properties.json", merged)

    def constraints(self) -> dict[str, str]:
        """Return the named SQL predicates that every new row must satisfy."""
        return self.properties().get("constraints", {})

    def add_constraints(self, constraints: Mapping[str, str]) -> None:
        """Enforce ``constraints`` on future writes. The caller must validate existing rows."""
        self.set_properties(constraints={**self.constraints(), **constraints})

    def drop_constraint(self, name: str) -> None:
        """Remove the named constraint."""
        constraints = self.constraints()
        del constraints[name]
        self.set_properties(constraints=constraints)

    def _folders(self) -> list[str]:
        return _list_numbered_dirs(self.spark, self.path)

    def _is_complete(self, folder: str) -> bool:
        """Check for ``_SUCCESS``. Hits are cached because committed directories are immutable."""
        if folder not in self._complete and files.exists(
            self.spark, f"{folder}/_SUCCESS"
        ):
            self._complete.add(folder)
        return folder in self._complete

    def _schema_of(self, load: Load) -> StructType:
        """Return a load's schema. It includes all earlier columns, so no schema merge is needed."""
        if _basename(load.path) not in self._schemas:
            self._schemas[_basename(load.path)] = self.spark.read.parquet(
                load.path
            ).schema
        return self._schemas[_basename(load.path)]

    def _write(
        self, df: DataFrame, kind: str, label: str, max_file_rows: int = 0
    ) -> DataFrame:
        existing_dirs = self._folders()
        dir_name = f"{_parse_load_dir(existing_dirs[-1]).number + 1 if existing_dirs else 0:010d}-{kind}-{label}"
        if not _LOAD_DIR_PATTERN.fullmatch(dir_name):
            raise ValueError(
                f"A label may hold letters, digits, '_' and '-', not {label!r}"
            )
        load = _parse_load_dir(f"{self.path}/{dir_name}")
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
        )
        if load.kind in ("rewrite", "gather"):
            for column in self._lookup_columns:
                writer.option(f"parquet.bloom.filter.enabled#{column}", True)
                writer.option("parquet.bloom.filter.adaptive.enabled", True)
        writer.option("compression", files.PARQUET_CODEC)
        writer.option("maxRecordsPerFile", max_file_rows).parquet(load.path)
        self._schemas[dir_name] = df.schema
        self._renew_view()
        return self.read([load])


def _parse_load_dir(folder: str) -> Load:
    number, kind, first, label = _LOAD_DIR_PATTERN.fullmatch(_basename(folder)).groups()
    return Load(
        folder,
        int(number),
        kind,
        label,
        int(number if kind == "append" else first or 0),
    )


def _list_numbered_dirs(spark: SparkSession, path: str) -> list[str]:
    return files.glob(spark, f"{path}/[0-9]*")


def _get_schema_path(folder: str) -> str:
    return f"{folder}/_schema.json"


def _basename(path: str) -> str:
    return path.rsplit("/", 1)[-1]


def _align_to_schema(df: DataFrame, table_schema: StructType) -> DataFrame:
    """Align ``df`` to ``table_schema``, null-filling missing columns and placing new ones last."""
    input_columns = {name.lower() for name in df.columns}
    table_columns = {name.lower() for name in table_schema.names}
    padded_df = df.withColumns(
        {
            f.name: lit(None).cast(f.dataType)
            for f in table_schema
            if f.name.lower() not in input_columns
        }
    )
    new_fields = [
        field for field in df.schema if field.name.lower() not in table_columns
    ]
    return padded_df.to(StructType([*table_schema, *new_fields]).toNullable())
