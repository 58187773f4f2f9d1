"""Test ticket training data and classifiers. The conversations defined here are synthetic."""

import json

import numpy as np
import pytest
from pyspark.sql.functions import col

from orderlake.operators import tickets
from orderlake.plans import tickets as jobs
from orderlake.queries import tickets as queries
from orderlake.schemas import TICKET
from orderlake.sources.inputs import read_input
from tests.rows import collect_records, table, values


def ticket(number, text="Help", **changes):
    return {
        "ticket_no": number,
        "category": "Billing Issue",
        "priority": "High",
        "sentiment": "Neutral",
        "conversation": json.dumps([{"role": "customer", "text": text}]),
        **changes,
    }


def test_conversation_must_be_valid_json_array_of_objects(spark):
    valid_cases = {
        "[]": "",
        ' [{"role":"agent","text":"a\\nb","extra":[1]}, {"text":null}, {}] ': "agent: a\nb\n: \n: ",
    }
    invalid_cases = [
        None,
        "",
        "null",
        "{}",
        "[{}",
        "[{}] x",
        "[{}],[{}]",
        "[null]",
        '[{},"x"]',
        "[[{}]]",
    ]
    invalid_cases.append('[{"role":"a","text":"b"}]],"x":[1')
    rows = [
        ticket(n, conversation=text)
        for n, text in enumerate([*valid_cases, *invalid_cases])
    ]
    tickets_df = table(spark, TICKET, [*rows, ticket(99, sentiment=None)])
    pairs = values(
        tickets.build_instruction_pairs(tickets_df, include_labels=False),
        "ticket_no",
        "prompt",
    )
    expected_prompts = [
        tickets.PROMPT_TASK.format(transcript=text) for text in valid_cases.values()
    ]
    assert pairs == list(enumerate(expected_prompts))


@pytest.mark.parametrize(
    ("count", "share", "train"),
    [(0, 0.8, 0), (1, 0.8, 0), (7, 0.8, 5), (100, 0.29, 29)],
)
def test_split_assigns_lowest_keys_to_training_set(
    spark, many_partitions, count, share, train
):
    df = spark.range(count).select(
        (500 - col("id") ** 2).cast("long").alias("ticket_no")
    )
    splits = [
        row["split"]
        for row in collect_records(
            tickets.with_split(df, "ticket_no", share), "ticket_no"
        )
    ]
    assert splits == ["train"] * train + ["validation"] * (count - train)


def test_build_training_set_logs_row_counts(spark, lake, caplog):
    tickets_df = table(
        spark, TICKET, [*map(ticket, range(7)), ticket(7, category=None)]
    )
    with caplog.at_level("INFO", "orderlake"):
        jobs.build_training_set(lake, tickets_df)
    assert "5 training and 2 validation pairs; 1 tickets are unusable" in caplog.text
    assert (lake.support_tickets.read().count(), lake.ticket_pairs.read().count()) == (
        8,
        7,
    )


def accuracy(rows, label_col):
    return np.mean(
        [
            row[label_col] == row[f"predicted_{label_col}"]
            for row in rows
            if row[label_col]
        ]
    )


def test_categories_are_predicted_for_held_out_tickets(spark, data_dir):
    labelled_ticket_numbers = values(
        read_input(spark, data_dir, "support_tickets").dropna(subset="category"),
        "ticket_no",
    )
    rows = collect_records(
        queries.ticket_classifier_train(spark, data_dir), "ticket_no"
    )
    assert [row["ticket_no"] for row in rows] == labelled_ticket_numbers[
        len(labelled_ticket_numbers) * 4 // 5 :
    ]
    assert accuracy(rows, "category") >= 0.85


def test_priority_and_sentiment_are_predicted_for_latest_tickets(spark, data_dir):
    ticket_numbers = values(read_input(spark, data_dir, "support_tickets"), "ticket_no")
    rows = collect_records(queries.ticket_triage_predict(spark, data_dir), "ticket_no")
    assert [row["ticket_no"] for row in rows] == ticket_numbers[
        len(ticket_numbers) * 4 // 5 :
    ]
    assert all(row["predicted_priority"] and row["predicted_sentiment"] for row in rows)
    assert min(accuracy(rows, "priority"), accuracy(rows, "sentiment")) >= 0.65


def test_validation_labels_do_not_leak_and_models_are_versioned(spark, lake):
    text_by_label = {"Billing Issue": "wrong invoice", "Complaint": "rude staff"}
    train_rows = [
        ticket(n, text_by_label[label], category=label)
        for n, label in enumerate([*text_by_label] * 4)
    ]
    for validation_label in ("Complaint", "Never Seen"):
        validation_rows = [
            ticket(8, "so rude", category=validation_label),
            ticket(9, conversation="[", category=validation_label),
        ]
        predictions_df = jobs.train_classifiers(
            lake, table(spark, TICKET, train_rows + validation_rows), ["category"]
        )
        assert values(predictions_df, "ticket_no", "predicted_category") == [
            (8, "Complaint"),
            (9, "Billing Issue"),
        ]

    assert lake.models.versions("ticket_category") == [1, 2]
    assert lake.models.record("ticket_category", 1)["metrics"] == {
        "train": {"tickets": 8, "accuracy": 1.0, "baseline_accuracy": 0.5},
        "validation": {"tickets": 2, "accuracy": 0.5, "baseline_accuracy": 0.0},
    }
    incoming_df = table(spark, "subject string, conversation string", [("Rude!", None)])
    assert values(
        jobs.triage_tickets(lake, incoming_df, ["category"]), "predicted_category"
    ) == ["Complaint"]


def test_training_handles_single_class_and_all_null_labels(spark, lake):
    tickets_df = table(
        spark, TICKET, [ticket(n, conversation=None, sentiment=None) for n in range(2)]
    )
    predictions_df = jobs.train_classifiers(lake, tickets_df, ["priority", "sentiment"])
    assert values(predictions_df, "predicted_priority", "predicted_sentiment") == [
        ("High", None)
    ]


def test_training_handles_high_cardinality_labels_and_rare_terms(spark, lake):
    def make_topic_text(topic):
        return " ".join(f"topic{topic}word{n}" for n in range(120))

    rows = [
        ticket(n, make_topic_text(n % 600), category=f"c{n % 600}") for n in range(2250)
    ]
    predictions_df = jobs.train_classifiers(
        lake, table(spark, TICKET, rows), ["category"]
    )
    assert accuracy(collect_records(predictions_df), "category") == 1
