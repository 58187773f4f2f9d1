"""Text classification for tickets.

The model is naive Bayes with binary word features. Training only aggregates counts, so it takes a
fixed number of passes at any scale and needs no random initialization. The model is stored as a
table and applied with a join, so there is no limit on vocabulary size or number of classes.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    avg,
    col,
    count,
    count_if,
    desc,
    explode,
    log,
    log1p,
    monotonically_increasing_id,
    rint,
    struct,
    when,
)

from orderlake.functions.encoders import terms
from orderlake.operators.joins import lookup_join
from orderlake.operators.tickets import ticket_text
from orderlake.scratch import materialize

HYPERPARAMETERS = {"min_tickets_per_word": 3, "smoothing": 1.0}

# Sentinel token added to every ticket. Its rows in the model hold the class priors.
_TICKET_SENTINEL_TOKEN = "<ticket>"


class Classifier(NamedTuple):
    """``evidence`` holds the log-likelihood contribution of each ``word`` per class ``value``."""

    label: str
    evidence: DataFrame


def with_words(tickets: DataFrame) -> DataFrame:
    """Replace subject and conversation with their distinct ``words``, the model's only features."""
    words = array_append(array_distinct(terms(ticket_text())), _TICKET_SENTINEL_TOKEN)
    return tickets.withColumn("words", words).drop("subject", "conversation")


def get_majority_class(train_df: DataFrame, label: str) -> str | None:
    """Return the most frequent class (the smallest on ties), or None if no ticket is labelled."""
    counts = train_df.filter(col(label).isNotNull()).groupBy(label).count()
    return (counts.orderBy(desc("count"), label).first() or [None])[0]


def train_classifier(train_df: DataFrame, label: str) -> Classifier:
    """Fit a model on the ``words`` column of tickets with a non-null label."""
    labelled = train_df.filter(col(label).isNotNull())
    occurrences = labelled.select(
        explode("words").alias("word"), col(label).alias("value")
    )
    word_window = Window.partitionBy("word")
    is_sentinel = col("word") == _TICKET_SENTINEL_TOKEN
    counts = materialize(
        occurrences.groupBy("word", "value")
        .count()
        .withColumn("with_word", F.sum("count").over(word_window))
        .withColumn("is_first", col("value") == F.min("value").over(word_window))
        .filter(
            is_sentinel | (col("with_word") >= HYPERPARAMETERS["min_tickets_per_word"])
        )
    )
    smoothing = HYPERPARAMETERS["smoothing"]
    vocab_size = counts.filter("is_first").count()
    unseen_log_prob = log(smoothing / (F.sum("count") + smoothing * vocab_size))
    class_baselines = counts.groupBy("value").agg(
        _to_fixed_point(unseen_log_prob).alias("per_word")
    )
    log_prior = when(is_sentinel, log("count")).otherwise(0.0)
    weight = _to_fixed_point(log1p(col("count") / smoothing) + log_prior)
    weights = counts.select("word", "value", "is_first", weight.alias("gain"))
    return Classifier(
        label, materialize(lookup_join(weights, class_baselines, ["value"]))
    )


def predict(model: Classifier, tickets: DataFrame) -> DataFrame:
    """Add ``predicted_<label>`` to tickets that have ``words``. Ties go to the smallest class value."""
    tickets_with_id = materialize(
        tickets.withColumn("_ticket", monotonically_increasing_id())
    )
    words = tickets_with_id.select("_ticket", explode("words").alias("word"))
    known_word_count = F.sum("known").over(Window.partitionBy("_ticket"))
    predictions = (
        lookup_join(words, model.evidence, ["word"], "inner")
        .groupBy("_ticket", "value", "per_word")
        .agg(F.sum("gain").alias("gain"), count_if("is_first").alias("known"))
        .withColumn("cost", -(col("gain") + known_word_count * col("per_word")))
        .groupBy("_ticket")
        .agg(F.min(struct("cost", "value"))["value"].alias(f"predicted_{model.label}"))
    )
    return tickets_with_id.join(predictions, "_ticket").drop("_ticket")


def _to_fixed_point(log_value: Column) -> Column:
    """Convert to fixed point so that sums and ties do not depend on row order or partitioning."""
    return rint(log_value * 2**32).cast("long")


def compute_accuracy_by_split(
    predictions: DataFrame, label: str, majority_class: str
) -> DataFrame:
    """Return the labelled ticket count, model accuracy and majority-class baseline per split."""
    true_label = col(label)
    return (
        predictions.filter(true_label.isNotNull())
        .groupBy("split")
        .agg(
            count("*").alias("tickets"),
            avg((true_label == col(f"predicted_{label}")).cast("int")).alias(
                "accuracy"
            ),
            avg((true_label == majority_class).cast("int")).alias("baseline_accuracy"),
        )
    )
