"""Tests for prompts, model calls and scoring. All questions and responses are synthetic."""

import re

import pytest

from orderlake.operators import answering
from orderlake.operators.generation import echo_model
from orderlake.plans import knowledge
from orderlake.queries import retrieval
from orderlake.schemas import QUESTION
from orderlake.sources.inputs import read_input
from tests.compare import run_sql
from tests.rows import collect_records, table, values

HIT_SCHEMA = "question_id long, hit_rank int, title string, content string"


def score_questions(spark, *questions):
    questions_df = table(
        spark, QUESTION, [{"question_id": n, **q} for n, q in enumerate(questions)]
    )
    hits = [(2, None, "Ships in 5 DAYS"), (1, "Éclair Terms", None)]
    hits_df = table(
        spark, HIT_SCHEMA, [(n, *hit) for n in range(len(questions)) for hit in hits]
    )
    return answering.score_answers(questions_df, hits_df)


@pytest.mark.parametrize(
    ("flag", "passing", "failing"),
    [
        (
            "relevant_retrieval",
            [
                {"context_needed": "éCLAIR"},
                {"expected": "5 days"},
                {"context_needed": ""},
            ],
            [{}, {"context_needed": "Unknown"}, {"expected": "Terms"}],
        ),
        (
            "faithfulness",
            [{"expected": " a\u00a0b C d", "response": "." * 300 + "c [error"}],
            [
                {"expected": "a b c d", "response": "d"},
                {"expected": "a", "response": "[Error: a]"},
                {"expected": " ", "response": "a b"},
                {"expected": "a"},
            ],
        ),
        (
            "answer_relevance",
            [{"query": " Why so?", "response": "why not"}, {"response": "x" * 21}],
            [
                {"query": "Why so?", "response": "so?"},
                {"query": "", "response": "📦" * 20},
                {},
            ],
        ),
    ],
)
def test_scoring_flags(spark, flag, passing, failing):
    actual = [
        row[flag]
        for row in collect_records(
            score_questions(spark, *passing, *failing), "question_id"
        )
    ]
    assert actual == [True] * len(passing) + [False] * len(failing)


def test_export_round_trips_through_json_and_overwrites_previous_export(spark, lake):
    knowledge.export_evaluation(lake, score_questions(spark, {}, {}, {}))
    edge_case = {
        "query": 'two\r\nlines, "é📦"\u2028',
        "expected": "",
        "response": "x" * 300,
    }
    first, second = collect_records(
        knowledge.export_evaluation(lake, score_questions(spark, edge_case, {})),
        "question_id",
    )
    assert list(first.values()) == [
        0,
        edge_case["query"],
        "Éclair Terms\n\nUnknown",
        "",
        "x" * 200,
    ]
    assert (second["ground_truth"], second["response"]) == (None, "No response")


def test_summary_metrics_are_zero_without_questions(spark):
    assert set(answering.summarize_evaluation(score_questions(spark)).first()) == {0}


def test_question_without_hits_gets_empty_context(spark):
    prompts_df = answering.build_prompts(
        table(spark, QUESTION, [{"question_id": 1}]), table(spark, HIT_SCHEMA, [])
    )
    assert values(prompts_df, "style", "hit_count") == [
        ("answer", 0),
        ("evaluation", 0),
    ]
    assert all(
        p.endswith("Context:\n\n\nQuestion: \n\nAnswer:")
        for p in values(prompts_df, "prompt")
    )


@pytest.mark.parametrize("calls_per_task", [1, 3])
def test_each_prompt_is_sent_once_and_failures_do_not_stop_the_job(
    spark, lake, calls_per_task
):
    call_count = spark.sparkContext.accumulator(0)

    def counting_model(prompt, max_tokens):
        call_count.add(1)
        return echo_model(prompt, max_tokens)

    prompts_df = table(
        spark, "n int, prompt string", enumerate(["a b\tc\u00a0d\ne", " \r\n", None])
    )
    responses_df = knowledge.generate_and_store_responses(
        lake, prompts_df, counting_model, 2, calls_per_task
    )
    failure = ("[Error: empty prompt]", True)
    assert values(responses_df, "n", "response", "failed") == [
        (0, "c\u00a0d e", False),
        (1, *failure),
        (2, *failure),
    ]
    assert min(values(responses_df, "latency_ms")) >= 0
    assert call_count.value == 3


def test_every_logged_request_gets_one_response(spark, data_dir):
    prompts = dict(
        values(read_input(spark, data_dir, "model_calls"), "request_id", "input_prompt")
    )
    words_by_id = {
        n: [w for w in re.split("[ \t\r\n]", text or "") if w]
        for n, text in prompts.items()
    }
    expected = [
        (n, " ".join(words[-500:]) or "[Error: empty prompt]")
        for n, words in words_by_id.items()
    ]
    actual = values(
        retrieval.generate_responses(spark, data_dir), "request_id", "response"
    )
    assert actual == expected


def test_questions_are_answered_from_their_retrieval_prompts(spark, small_data_dir):
    sql = f"FROM ({retrieval.RETRIEVAL_PROMPTS_SQL}) WHERE style = 'answer' ORDER BY question_id"
    prompts = run_sql(sql, small_data_dir).to_pylist()
    answers = values(
        retrieval.answer_questions(spark, small_data_dir), "question_id", "response"
    )
    assert answers == [
        (row["question_id"], echo_model(row["prompt"], 500)) for row in prompts
    ]
