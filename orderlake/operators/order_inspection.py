"""LLM-based detection of data errors and anomalies in individual orders."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_compact,
    col,
    regexp_extract,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import ArrayType, StringType

from orderlake.functions.json_fields import parse_json_strict
from orderlake.functions.text import render
from orderlake.operators.generation import LanguageModel, generate_responses
from orderlake.operators.quality import SALES_REGIONS

INSPECTION_PROMPT = (
    "You check sales orders for data errors and anomalies. Reply with a JSON array that names "
    "each issue in a few words, or with [] if there is none.\n{order}"
)


def inspect_orders(
    orders: DataFrame, model: LanguageModel, max_tokens: int = 500
) -> DataFrame:
    """Return the ``issues`` reported by the model and its raw ``response`` for each order.

    ``issues`` is null if the call failed or the response contains no JSON array.
    """
    as_json = to_json(
        struct(*orders.columns), {"ignoreNullFields": "false", "timeZone": "UTC"}
    )
    prompts = orders.select(
        "order_id", render(INSPECTION_PROMPT, order=as_json).alias("prompt")
    )
    # Extract the array first, since models often wrap JSON in prose or code fences.
    json_array = regexp_extract("response", r"(?s)\[.*\]", 0)
    issues = array_compact(parse_json_strict(json_array, ArrayType(StringType())))
    return generate_responses(prompts, model, max_tokens).select(
        "order_id", when(~col("failed"), issues).alias("issues"), "response"
    )


def checklist_model(prompt: str | None, max_tokens: int) -> str:
    """Answer an inspection prompt using fixed validation rules, as a stub model for dry runs."""
    order = json.loads(prompt.rpartition("\n")[2])
    date = order["event_date"]
    checks = {
        "quantity is not positive": order["quantity"] <= 0,
        "price is not positive": order["unit_price"] <= 0,
        "customer or product is unknown": "UNKNOWN"
        in (order["customer_id"], order["product_id"]),
        "region is not a sales region": order["region"] not in SALES_REGIONS,
        "date is missing or in the future": date is None
        or date > order["ingestion_timestamp"],
    }
    return json.dumps([issue for issue, failed in checks.items() if failed])
