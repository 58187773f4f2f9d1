"""Build RAG prompts from retrieved passages and score model responses.

``hits`` has columns question_id, hit_rank, title and content, with at most k rows per question.
"""

from __future__ import annotations

from collections.abc import Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    inline,
    least,
    length,
    lit,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
)

from orderlake.functions.text import (
    contains_ignoring_case,
    null_to_empty,
    render,
    words,
)
from orderlake.operators.generation import ERROR_MARKER


class PromptStyle(NamedTuple):
    """Prompt settings: maximum number of hits, passage template and opening instruction."""

    hits: int
    passage: str
    opening: str


# Prompt templates.
PROMPT_STYLES = {
    "answer": PromptStyle(
        hits=3,
        passage="Document: {title}\n{content}",
        opening="Based on the following context, answer the question. \n",
    ),
    "evaluation": PromptStyle(
        hits=5,
        passage="[{title}]: {content}",
        opening="Based on the following context from our knowledge base, answer the question.\n",
    ),
}
PROMPT_BODY = (
    "If the context doesn't contain enough information, say so.\n\n"
    "Context:\n{context}\n\nQuestion: {query}\n\nAnswer:"
)

RESPONSE_PREVIEW_LENGTH = 200
RESPONSE_LENGTH_THRESHOLD = 20


def build_prompts(
    questions: DataFrame,
    hits: DataFrame,
    styles: Mapping[str, PromptStyle] = PROMPT_STYLES,
) -> DataFrame:
    """Build one ``prompt`` per question and style. Questions without hits get an empty context."""

    def build_prompt(name: str, style: PromptStyle) -> Column:
        def format_passage(hit: Column) -> Column:
            return render(
                style.passage,
                title=null_to_empty(hit.title),
                content=null_to_empty(hit.content),
            )

        passages = transform(F.slice("hits", 1, style.hits), format_passage)
        context = array_join(passages, "\n\n")
        text = render(
            style.opening + PROMPT_BODY, context=context, query=null_to_empty("query")
        )
        hit_count = least(size("hits"), lit(style.hits))
        return struct(
            lit(name).alias("style"), hit_count.alias("hit_count"), text.alias("prompt")
        )

    prompts = array(*(build_prompt(name, style) for name, style in styles.items()))
    return _with_hits(questions, hits).select("question_id", inline(prompts))


def score_answers(
    questions: DataFrame, hits: DataFrame, *extra_cols: Column | str
) -> DataFrame:
    """Score each answer with three substring heuristics that require no model.

    ``relevant_retrieval``: a hit matches the required title or contains the expected answer.
    ``faithfulness``: the response is not an error and has one of the first three expected words.
    ``answer_relevance``: the response has the question's first word or exceeds the length threshold.

    ``extra_cols`` are added to the output and may reference question columns and the ``hits`` array.
    """
    response = null_to_empty("response")

    def is_relevant(hit: Column) -> Column:
        has_title = contains_ignoring_case(hit.title, "context_needed")
        return has_title | contains_ignoring_case(hit.content, "expected")

    def contains_any_leading_word(num_words: int, text_col: str) -> Column:
        first_words = F.slice(words(null_to_empty(text_col)), 1, num_words)
        return exists(first_words, lambda word: contains_ignoring_case(response, word))

    titles = transform("hits", lambda hit: coalesce(hit.title, lit("Unknown")))
    is_long_enough = length(response) > RESPONSE_LENGTH_THRESHOLD
    preview = substring(response, 1, RESPONSE_PREVIEW_LENGTH)
    return _with_hits(questions, hits).select(
        "question_id",
        "query",
        "expected",
        size("hits").alias("retrieved_docs"),
        titles.alias("retrieved_titles"),
        exists("hits", is_relevant).alias("relevant_retrieval"),
        (
            ~response.contains(ERROR_MARKER) & contains_any_leading_word(3, "expected")
        ).alias("faithfulness"),
        (is_long_enough | contains_any_leading_word(1, "query")).alias(
            "answer_relevance"
        ),
        when(response == "", "No response").otherwise(preview).alias("response"),
        *extra_cols,
    )


def summarize_evaluation(scores: DataFrame) -> DataFrame:
    """Return one row with the pass rate of each check. All values are 0 for empty input."""

    def mean_or_zero(name: str) -> Column:
        return coalesce(avg(col(name).cast("int")), lit(0.0))

    return scores.agg(
        count("*").alias("questions"),
        mean_or_zero("relevant_retrieval").alias("retrieval_recall"),
        mean_or_zero("faithfulness").alias("faithfulness"),
        mean_or_zero("answer_relevance").alias("answer_relevance"),
        mean_or_zero("relevant_retrieval").alias("context_recall"),
        mean_or_zero("retrieved_docs").alias("avg_retrieved_docs"),
    )


def evaluation_dataset(scores: DataFrame) -> DataFrame:
    """Format scored questions for external evaluators, using the retrieved titles as context."""
    return scores.select(
        "question_id",
        col("query").alias("question"),
        array_join("retrieved_titles", "\n\n").alias("context"),
        col("expected").alias("ground_truth"),
        "response",
    )


def _with_hits(questions: DataFrame, hits: DataFrame) -> DataFrame:
    """Add a ``hits`` array, sorted by rank, to every question."""
    sorted_hits = sort_array(collect_list(struct("hit_rank", "title", "content")))
    hits_by_question = hits.groupBy("question_id").agg(sorted_hits.alias("hits"))
    joined = questions.join(hits_by_question, "question_id", "left")
    return joined.withColumn("hits", coalesce("hits", array()))
