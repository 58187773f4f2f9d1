"""Strict JSON parsing where a type mismatch in one field does not affect the others."""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    concat_ws,
    from_json,
    get,
    is_variant_null,
    lit,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    FractionalType,
    IntegralType,
    MapType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "damage",
}

# Envelope key, randomized so that the input cannot forge it.
_SENTINEL_KEY = f"k{secrets.token_hex(8)}"

# Variant types for integers. Integers beyond 64 bits are decimals of at least 19 digits.
_INTEGER_TYPE_PATTERN = r"^(BIGINT|DECIMAL\((19|[23]\d),0\))"
_NUMERIC_TYPE_PATTERN = "^(BIGINT|DECIMAL|DOUBLE)"

# Matches the start of an array, object, boolean or float that Spark coerced to a string.
_MAYBE_NON_STRING_PATTERN = r'(?md)^(["\[{]|true|false|-?\d++[.eE])'


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating an expensive ``value`` once even if ``func`` reuses it."""
    return transform(array(value), func)[0]


def parse_json_strict(text: Column, data_type: DataType) -> Column:
    """Parse ``text`` if it is exactly one JSON value of ``data_type``; otherwise return null.

    On its own, ``from_json`` ignores trailing content and recovers from some syntax errors.
    Wrapping the input in an envelope forces it to read to the end and report any recovery. Input
    that closes the envelope early is detected because it adds a key or drops the trailing sentinel.
    """
    wrapped = concat(
        lit(f'{{"{_SENTINEL_KEY}":{{"values":['),
        text,
        lit(f'],"{_SENTINEL_KEY}":[]}}}}'),
    )
    payload_type = MapType(StringType(), ArrayType(data_type))
    envelope_schema = (
        StructType().add(_SENTINEL_KEY, payload_type).add("damage", StringType())
    )

    def unwrap_value(parsed: Column) -> Column:
        payload = parsed[_SENTINEL_KEY]
        is_intact = (
            (size(payload) == 2)
            & payload[_SENTINEL_KEY].isNotNull()
            & parsed["damage"].isNull()
        )
        return when(
            is_intact & (size(payload["values"]) == 1), get(payload["values"], 0)
        )

    return bind_once(
        from_json(wrapped, envelope_schema, _STRICT_JSON_OPTIONS), unwrap_value
    )


def parse_fields(text: Column, names: list[str]) -> Column:
    """Parse the named fields of a JSON object into a struct of variants; null for non-objects."""
    return parse_json_strict(
        text, StructType([StructField(n, VariantType()) for n in names])
    )


def parse_record(text: Column, schema: StructType) -> Column:
    """Parse a JSON object into a struct using :func:`variant_to_type` rules; null for non-objects.

    Nearly all records match the schema and are parsed once. The rest fall back to a second
    parse that checks the JSON type of every field.
    """

    def cast_fields(variants: Column) -> Column:
        fields = (
            variant_to_type(variants[f.name], f.dataType).alias(f.name) for f in schema
        )
        return when(variants.isNotNull(), struct(*fields))

    def validate_or_reparse(record: Column) -> Column:
        strings = (record[f.name] for f in schema if isinstance(f.dataType, StringType))
        well_typed = record.isNotNull() & ~concat_ws("\n", *strings).rlike(
            _MAYBE_NON_STRING_PATTERN
        )
        fallback = bind_once(parse_fields(text, schema.names), cast_fields)
        return when(well_typed, record).otherwise(fallback)

    return bind_once(parse_json_strict(text, schema), validate_or_reparse)


def parse_map(text: Column, value_type: DataType) -> Column:
    """Parse all top-level fields of a JSON object into a map; null for non-objects."""
    return parse_json_strict(text, MapType(StringType(), value_type))


def has_value(value: Column) -> Column:
    """Return whether a variant is neither SQL null nor JSON null."""
    return value.isNotNull() & ~is_variant_null(value)


def json_kind(value: Column) -> Column:
    """Classify a variant as bigint, double, boolean, struct, array or string; null if JSON null."""
    schema = schema_of_variant(value)
    return (
        when(schema == "STRING", "string")
        .when(schema == "BIGINT", "bigint")
        .when(schema.rlike(_NUMERIC_TYPE_PATTERN), "double")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema.startswith("OBJECT"), "struct")
        .when(schema.startswith("ARRAY"), "array")
    )


def variant_to_type(value: Column, data_type: DataType) -> Column:
    """Cast a variant to ``data_type``, or return null if its JSON type does not match.

    Quoted numbers are not coerced to numbers, nor fractional values to integers. The one exception
    is that integers are cast to strings for string fields, since ids are often sent unquoted.
    """
    schema = schema_of_variant(value)
    if isinstance(data_type, StringType):
        is_compatible = (schema == "STRING") | schema.rlike(_INTEGER_TYPE_PATTERN)
    elif isinstance(data_type, IntegralType):
        is_compatible = schema == "BIGINT"
    elif isinstance(data_type, FractionalType):
        is_compatible = schema.rlike(_NUMERIC_TYPE_PATTERN)
    elif isinstance(data_type, BooleanType):
        is_compatible = schema == "BOOLEAN"
    else:
        return value.try_cast(data_type)
    return when(is_compatible, value.try_cast(data_type))
