"""Batch inference over a DataFrame of prompts with a caller-supplied language model."""

from __future__ import annotations

import re
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

#: ``model(prompt, max_tokens)`` returns the response or raises. Each task gets its own copy, so
#: a model object can open its connection lazily and reuse it within the task.
LanguageModel = Callable[[str | None, int], str]

#: Response prefix for a failed call.
ERROR_MARKER = "[Error"

_RESULT_SCHEMA = "response string, failed boolean, latency_ms double"
_RESULT_ARROW_TYPE = pa.struct(
    {"response": pa.string(), "failed": pa.bool_(), "latency_ms": pa.float64()}
)


def generate_responses(
    prompts: DataFrame,
    model: LanguageModel,
    max_tokens: int = 500,
    prompt: str = "prompt",
    calls_per_task: int = 1,
) -> DataFrame:
    """Call the model on each prompt and add ``response``, ``failed`` and ``latency_ms``.

    A failed call does not fail the job. Each task makes up to ``calls_per_task`` concurrent calls,
    which suits a remote model. Every action on the result calls the model again, so materialize
    it before use.
    """

    def call_model(text: str | None) -> tuple[str, bool, float]:
        start_time = time.perf_counter()
        try:
            response, failed = model(text, max_tokens), False
        except Exception as error:
            response, failed = f"{ERROR_MARKER}: {error}]", True
        return response, failed, (time.perf_counter() - start_time) * 1000

    def generate_batch(texts: pa.Array) -> pa.Array:
        with ThreadPoolExecutor(calls_per_task) as pool:
            map_fn = pool.map if calls_per_task > 1 else map
            return pa.array(
                list(map_fn(call_model, texts.to_pylist())), _RESULT_ARROW_TYPE
            )

    # Mark the UDF non-deterministic so that the optimizer never duplicates the call.
    result = arrow_udf(generate_batch, _RESULT_SCHEMA).asNondeterministic()(prompt)
    return prompts.withColumn("_outcome", result).select(*prompts.columns, "_outcome.*")


def echo_model(prompt: str | None, max_tokens: int) -> str:
    """Return the last ``max_tokens`` words of the prompt. Stub model for dry runs."""
    words = re.findall(r"[^ \t\r\n]+", prompt or "")
    if not words:
        raise ValueError("empty prompt")
    return " ".join(words[max(0, len(words) - max_tokens) :])


def quoting_model(prompt: str | None, max_tokens: int) -> str:
    """Return the first line of the prompt's context. Stub model for evaluations."""
    context_match = re.search(r"^Context:\n(.*)", prompt or "", re.MULTILINE)
    if not context_match or not context_match[1]:
        raise ValueError("no context")
    return context_match[1]
