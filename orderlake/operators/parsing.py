"""Parse raw JSON into bronze orders, and report parse statistics and the inferred schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bool_and,
    col,
    count,
    count_if,
    explode_outer,
    map_keys,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from orderlake.functions import json_fields
from orderlake.functions.text import is_blank
from orderlake.functions.times import parse_iso_timestamp, utc_date
from orderlake.schemas import ORDER, RAW_ORDER


def decode_orders(
    messages: DataFrame,
    ingested_at: Column,
    body_column: str = "body",
    keep: Sequence[str] = (),
    extra_fields: Sequence[StructField] = (),
) -> DataFrame:
    """Parse each line or message into one bronze row, for batch or streaming input.

    Missing, mistyped and unparseable fields are null, as are all fields if the body is not a
    single complete JSON object. ``keep`` lists message columns to pass through, and
    ``extra_fields`` lists JSON fields to parse in addition to the nine in ``RAW_ORDER``.
    """
    schema = StructType([*RAW_ORDER, *extra_fields])
    order = json_fields.parse_record(col(body_column).cast("string"), schema)
    return (
        messages.select(
            *keep, ingested_at.alias("ingestion_timestamp"), order.alias("_order")
        )
        .select("*", "_order.*")
        .withColumn("order_timestamp", parse_iso_timestamp(col("order_timestamp")))
        .withColumn("event_date", utc_date("order_timestamp"))
        .select(*keep, *ORDER.names, *(field.name for field in extra_fields))
    )


def classify_lines(messages: DataFrame) -> DataFrame:
    """Flag each message's parse outcome. The ``body`` is retained only if it is malformed."""
    parsed = json_fields.parse_fields(col("body"), ["order_id", "order_timestamp"])
    order, blank = col("_order"), is_blank("body")
    order_id = json_fields.variant_to_type(order.order_id, StringType())
    timestamp = parse_iso_timestamp(order.order_timestamp.try_cast("string"))
    return messages.withColumn("_order", parsed).select(
        "message_id",
        "source_file",
        blank.alias("is_blank"),
        order.isNotNull().alias("is_object"),
        (order.isNotNull() & order_id.isNull()).alias("missing_order_id"),
        (json_fields.has_value(order.order_timestamp) & timestamp.isNull()).alias(
            "bad_timestamp"
        ),
        when(~blank & order.isNull(), col("body")).alias("body"),
    )


def build_parse_report(classified: DataFrame) -> DataFrame:
    """Aggregate the output of :func:`classify_lines` into line counts per ``source_file``."""
    return classified.groupBy("source_file").agg(
        count("*").alias("lines"),
        count_if("is_blank").alias("blank_lines"),
        count("body").alias("malformed_lines"),
        count_if("is_object").alias("parsed_lines"),
        count_if("missing_order_id").alias("missing_order_ids"),
        count_if("bad_timestamp").alias("bad_timestamps"),
    )


def infer_fields(messages: DataFrame) -> DataFrame:
    """Infer each top-level JSON field's type, with its non-null count and first non-null time."""
    parsed = messages.select(
        "received_at", json_fields.parse_map(col("body"), VariantType()).alias("fields")
    )
    exploded = parsed.select(
        "*", explode_outer(array_distinct(map_keys("fields"))).alias("field_name")
    )
    json_type = json_fields.json_kind(col("fields")[col("field_name")])
    type_stats = (
        exploded.filter(col("field_name").isNotNull())
        .groupBy("field_name", json_type.alias("kind"))
        .agg(count("*").alias("lines"), F.min("received_at").alias("first_seen"))
    )
    has_value = col("kind").isNotNull()
    common_type = (
        when(count("kind") == 1, F.max("kind"))
        .when(bool_and(col("kind").isin("bigint", "double")), "double")
        .otherwise("string")
    )
    return type_stats.groupBy("field_name").agg(
        common_type.alias("inferred_type"),
        F.sum(when(has_value, col("lines")).otherwise(0)).alias("filled_lines"),
        F.min(when(has_value, col("first_seen"))).alias("first_seen"),
        col("field_name").isin(RAW_ORDER.names).alias("declared"),
    )
