"""Build training datasets from support tickets."""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    col,
    concat_ws,
    count,
    desc,
    explode,
    forall,
    isnotnull,
    lit,
    lower,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, StringType, StructType

from orderlake.functions.json_fields import parse_json_strict, bind_once
from orderlake.functions.text import null_to_empty, render
from orderlake.operators.ranking import with_global_row_number, with_running_totals
from orderlake.scratch import staged

LABELS = ("category", "priority", "sentiment")

# Prompt and response templates for the instruction pairs.
PROMPT_LABELS = (
    "Ticket Category: {category}\nPriority: {priority}\nSentiment: {sentiment}\n\n"
)
PROMPT_TASK = "Conversation:\n{transcript}\n\nClassify this ticket and provide recommended response:"
RESPONSE_TEMPLATE = (
    "Category: {category}\nPriority: {priority}\nRecommended Action: Handle {lower_category} "
    "with {lower_priority} priority. Customer sentiment: {sentiment}."
)

_CONVERSATION_SCHEMA = ArrayType(
    StructType().add("role", StringType()).add("text", StringType())
)


def turns(conversation: Column) -> Column:
    """Parse a conversation into (role, text) turns; null unless it is a valid JSON array of objects."""
    parsed = parse_json_strict(conversation, _CONVERSATION_SCHEMA)
    return bind_once(parsed, lambda arr: when(forall(arr, isnotnull), arr))


def ticket_text() -> Column:
    """Concatenate the subject and conversation text, skipping null or unparseable parts."""
    return concat_ws("\n", "subject", turns(col("conversation"))["text"])


def compute_label_distribution(
    tickets: DataFrame, labels: Sequence[str] = LABELS[:2]
) -> DataFrame:
    """Count tickets per non-null value of each label, with the frequency rank as ``position``."""
    counts = (
        tickets.unpivot([], list(labels), "label_name", "label_value")
        .dropna()
        .groupBy("label_name", "label_value")
        .agg(count("*").alias("ticket_count"), lit(1).alias("values"))
    )
    order_by = [desc("ticket_count"), "label_value"]
    return with_running_totals(counts, ["label_name"], order_by, ["values"]).select(
        "label_name",
        "label_value",
        "ticket_count",
        col("values_so_far").alias("position"),
    )


def build_instruction_pairs(
    tickets: DataFrame, include_labels: bool = True
) -> DataFrame:
    """Build a ``prompt`` and ``response`` for each fully labelled ticket with a valid conversation.

    By default the prompt includes the labels that appear in the response. Disable
    ``include_labels`` to make a model infer them from the conversation.
    """
    # Exploding drops malformed conversations in one parse; a filter would parse the JSON twice.
    parsed_turns = explode(array_compact(array(turns(col("conversation")))))
    lines = transform(
        "turns",
        lambda turn: render(
            "{role}: {text}",
            role=null_to_empty(turn.role),
            text=null_to_empty(turn.text),
        ),
    )
    template = PROMPT_LABELS + PROMPT_TASK if include_labels else PROMPT_TASK
    response = render(
        RESPONSE_TEMPLATE,
        lower_category=lower("category"),
        lower_priority=lower("priority"),
    )
    return (
        tickets.dropna(subset=LABELS)
        .withColumn("turns", parsed_turns)
        .select(
            "ticket_no",
            render(template, transcript=array_join(lines, "\n")).alias("prompt"),
            response.alias("response"),
        )
    )


def with_split(
    df: DataFrame, key: str = "ticket_no", train_fraction: float = 0.8
) -> DataFrame:
    """Add ``split``: 'train' for the first rows ordered by the unique ``key``, else 'validation'.

    Only the keys are sorted, to find the split boundary; the full rows are not shuffled.
    """
    with staged(df.select(key)) as keys:
        train_count = math.floor(Fraction(str(train_fraction)) * keys.count())
        boundary = (
            with_global_row_number(keys, [key])
            .filter(col("position") == train_count)
            .first()
        )
    is_training = col(key) <= boundary[key] if boundary else lit(False)
    return df.withColumn("split", when(is_training, "train").otherwise("validation"))
