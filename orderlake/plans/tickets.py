"""Ticket jobs: the instruction-tuning set and the label classifiers."""

from __future__ import annotations

import functools
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from orderlake.operators import classification, tickets
from orderlake.operators.classification import Classifier
from orderlake.plans.tasks import run_concurrently
from orderlake.scratch import materialize
from orderlake.sources.lake import Lake

log = logging.getLogger(__name__)

SPLITS = ("train", "validation")


def build_training_set(
    lake: Lake,
    raw_tickets: DataFrame,
    train_fraction: float = 0.8,
    include_labels: bool = True,
) -> DataFrame:
    """Write the exported tickets, then their instruction pairs partitioned by split."""
    stored_tickets = lake.support_tickets.overwrite(raw_tickets)
    pairs = tickets.build_instruction_pairs(stored_tickets, include_labels)
    split_pairs = tickets.with_split(pairs, "ticket_no", train_fraction)
    stored_pairs = lake.ticket_pairs.overwrite(
        split_pairs.select("ticket_no", "split", "prompt", "response"),
        partition_by=["split"],
    )
    train_count, validation_count = (
        stored_pairs.filter(col("split") == name).count() for name in SPLITS
    )
    unusable_count = stored_tickets.count() - train_count - validation_count
    message = "Stored %d training and %d validation pairs; %d tickets are unusable"
    log.info(message, train_count, validation_count, unusable_count)
    return stored_pairs


def classifier_name(label: str) -> str:
    """Return the registered model name for a label."""
    return f"ticket_{label}"


def train_classifiers(
    lake: Lake,
    raw_tickets: DataFrame,
    labels: Sequence[str],
    train_fraction: float = 0.8,
) -> DataFrame:
    """Train and register a model per label on the earliest tickets; return the scored holdout set.

    A label with no values in the training split gets no model, and its predictions are null.
    """
    tokenized = classification.with_words(
        tickets.with_split(raw_tickets, "ticket_no", train_fraction)
    )
    dataset = materialize(tokenized.select("ticket_no", "split", "words", *labels))
    models = run_concurrently(
        lake.spark,
        [functools.partial(_train_and_register, lake, dataset, x) for x in labels],
    )
    scored = dataset.filter(col("split") == "validation")
    for label, model in zip(labels, models, strict=True):
        if model is None:
            scored = scored.withColumn(f"predicted_{label}", lit(None).cast("string"))
        else:
            scored = classification.predict(model, scored)
    return scored.drop("split", "words")


def triage_tickets(
    lake: Lake, new_tickets: DataFrame, labels: Sequence[str]
) -> DataFrame:
    """Predict labels for new tickets with the latest registered models."""
    scored = classification.with_words(new_tickets)
    for label in labels:
        scored = classification.predict(load_classifier(lake, label), scored)
    return scored.drop("words")


def load_classifier(lake: Lake, label: str, version: int | None = None) -> Classifier:
    """Load the registered model for a label, defaulting to the latest version."""
    path = lake.models.path(classifier_name(label), version)
    return Classifier(label, lake.spark.read.parquet(path))


def _train_and_register(lake: Lake, worded: DataFrame, label: str) -> Classifier | None:
    """Train a model on tokenized tickets, register it with per-split accuracy, and reload it."""
    train_df = worded.filter(col("split") == "train")
    majority_class = classification.get_majority_class(train_df, label)
    if majority_class is None:
        log.warning("No training ticket has a %s", label)
        return None
    model = classification.train_classifier(train_df, label)
    predictions = classification.predict(model, worded)
    accuracy = classification.compute_accuracy_by_split(
        predictions, label, majority_class
    )
    metrics = {row.pop("split"): row for row in accuracy.toArrow().to_pylist()}
    parameters = {
        "kind": "naive Bayes",
        "label": label,
        **classification.HYPERPARAMETERS,
    }
    name = classifier_name(label)
    version = lake.models.register(
        name, model.evidence.write.parquet, parameters, metrics
    )
    log.info("Registered %s version %d: %s", name, version, metrics)
    return load_classifier(lake, label, version)
