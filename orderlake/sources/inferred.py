"""A table of JSON records with schema inference and schema evolution on append."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    lit,
    map_filter,
    transform_values,
    try_parse_json,
    when,
)
from pyspark.sql.types import StringType, VariantType

from orderlake.functions.json_fields import json_kind, parse_map
from orderlake.scratch import staged
from orderlake.sources.inputs import create_empty_df
from orderlake.sources.tables import LoadTable

# Holds raw values that do not round-trip through their column type, such as 2 in a double column.
_RAW_VALUES_COLUMN = "_as_sent"

# Maps each case-sensitive field name to its history of [column, type] pairs, widest type last.
FieldTypeHistory = dict[str, list[list[str]]]


class InferredSchemaTable:
    """Stores each top-level field as a bigint, double, boolean, string or (if nested) variant.

    On a type conflict, the field is widened to double if all its types are numeric, otherwise to
    string. Widened values go to a new physical column, so no file is rewritten and no data is lost.
    A field name that is not a valid identifier, or differs from another only in case, is mapped to
    a sanitized, unique column name. The schema is persisted in the table properties.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.storage = LoadTable(spark, path)

    def columns(self) -> dict[str, str]:
        """Map each field that has had a non-null value to its column name."""
        return {field: history[0][0] for field, history in self._fields().items()}

    def read(self) -> DataFrame:
        """Read all rows, with each field resolved to its current type."""
        df = self._stored()

        def resolve_field(field: str, history: list[list[str]]) -> Column:
            if history[-1][1] == "string":
                return _text(field, history)
            return coalesce(*(col_name for col_name, _ in history))

        return df.select(
            [
                resolve_field(*entry).alias(entry[1][0][0])
                for entry in self._fields().items()
            ]
        )

    def texts(self, field_names: Sequence[str]) -> DataFrame:
        """Read the given fields as their raw string values. Field names must match exactly."""
        fields = self._fields()
        return self._stored().select(
            [_text(name, fields.get(name, [])).alias(name) for name in field_names]
        )

    def append(self, lines_df: DataFrame, label: str = "") -> None:
        """Append one row per ``body``. Anything but a valid JSON object yields an all-null row."""
        body = col("body")
        json_types = transform_values(
            parse_map(body, VariantType()), lambda _, v: json_kind(v)
        )
        parsed_df = lines_df.select(
            parse_map(body, StringType()).alias("texts"), json_types.alias("kinds")
        )
        with staged(parsed_df) as staged_df:
            fields = _widen_field_types(self._fields(), _infer_field_types(staged_df))
            if fields != self._fields():
                self.storage.set_properties(fields=fields)
            self.storage.append(staged_df.select(_build_typed_columns(fields)), label)

    def _fields(self) -> FieldTypeHistory:
        return self.storage.properties().get("fields", {})

    def _stored(self) -> DataFrame:
        """Read the physical table. Columns that are registered but not yet written read as null."""
        column_defs = (
            f"`{name}` {dtype}"
            for history in self._fields().values()
            for name, dtype in history
        )
        empty_df = create_empty_df(
            self.storage.spark,
            ", ".join([f"{_RAW_VALUES_COLUMN} map<string,string>", *column_defs]),
        )
        return (
            self.storage.read().unionByName(empty_df, True)
            if self.storage.exists()
            else empty_df
        )


def _infer_field_types(parsed_df: DataFrame) -> dict[str, list[str]]:
    field_name = col("name")
    json_type = coalesce(col("kinds")[field_name], lit("string"))
    spark_type = when(json_type.isin("struct", "array"), "variant").otherwise(json_type)
    values_df = parsed_df.select(
        "kinds", explode("texts").alias("name", "text")
    ).dropna(subset="text")
    return dict(values_df.groupBy(field_name).agg(collect_set(spark_type)).collect())


def _widen_field_types(
    fields: FieldTypeHistory, inferred_types: dict[str, list[str]]
) -> FieldTypeHistory:
    used_names = {
        col_name.lower() for history in fields.values() for col_name, _ in history
    }
    # Process lowercase identifiers first so they keep their names in a collision.
    for field in sorted(
        inferred_types, key=lambda name: (not re.fullmatch("[a-z0-9_]+", name), name)
    ):
        history = fields.setdefault(field, [])
        types = {*inferred_types[field], *(dtype for _, dtype in history)}
        common_type = "double" if types <= {"bigint", "double"} else "string"
        widest_type = common_type if len(types) > 1 else types.pop()
        if not history or history[-1][1] != widest_type:
            base_name = re.sub(
                r"^(?![A-Za-z])", "field_", re.sub(r"[^A-Za-z0-9]", "_", field)
            )
            candidates = (f"{base_name}_{n}" if n > 1 else base_name for n in count(1))
            col_name = next(
                name for name in candidates if name.lower() not in used_names
            )
            used_names.add(col_name.lower())
            history.append([col_name, widest_type])
    return fields


def _build_typed_columns(fields: FieldTypeHistory) -> list[Column]:
    columns, raw_entries = [], []
    for field, (*_, (col_name, dtype)) in fields.items():
        raw_value = col("texts")[field]
        typed_value = (
            try_parse_json(raw_value)
            if dtype == "variant"
            else raw_value.try_cast(dtype)
        )
        columns.append(typed_value.alias(col_name))
        if dtype != "string":
            raw_entries += [
                lit(field),
                when(~typed_value.cast("string").eqNullSafe(raw_value), raw_value),
            ]
    raw_map = create_map(*raw_entries).cast("map<string,string>")
    return [
        *columns,
        map_filter(raw_map, lambda _, v: v.isNotNull()).alias(_RAW_VALUES_COLUMN),
    ]


def _text(field: str, history: list[list[str]]) -> Column:
    return coalesce(
        col(_RAW_VALUES_COLUMN)[field],
        *(col(name).cast("string") for name, _ in history),
    )
