"""Detect benchmark contamination in a training corpus using winnowing.

The corpus and the benchmark are both fingerprinted with the minimum n-gram hash of each word
window. Identical windows produce the same fingerprint, so the fingerprint join has no false
negatives. Each hit is then extended to full windows and verified word by word, so hash collisions
cause no false positives.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    least,
    lit,
    monotonically_increasing_id,
    sort_array,
    struct,
)

from orderlake.llm import fingerprints
from orderlake.llm.corpus import (
    short_lived_shuffles,
    select_doc_texts,
    text_or_empty,
    exclude_doc_ids,
)
from orderlake.llm.fingerprints import ALPHANUMERIC_TABLE
from orderlake.llm.spans import SPANS_SCHEMA, merged
from orderlake.operators.joins import lookup_join
from orderlake.scratch import materialize

WINDOW_WORDS = 10
NGRAM_WORDS = 6


def find_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Return the maximal word spans ``[start, end)`` of each ``doc_id`` that match an ``item_id``.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
    An item matches wherever ``window`` of its consecutive words occur. A shorter item must match
    in full, and an item with no words never matches. The n-gram size ``gram`` trades fingerprint
    count against false candidate hits, and does not affect the result.

    Item ids are cast to string, with nulls as empty strings. Rows that share an id are parts of
    the same item. See :mod:`~orderlake.llm.corpus` for null and duplicate document handling.
    """
    doc_texts = select_doc_texts(docs)
    with short_lived_shuffles(docs.sparkSession):
        items = materialize(_prepare_benchmark_items(benchmark, window, gram))
        # Short items need smaller n-grams. There are at most ``gram`` distinct sizes.
        window_by_gram = dict(items.groupBy("gram").agg(F.min("window")).collect())
        item_fingerprints = _compute_fingerprints(
            items.select("part", "text", "gram"), "part", window_by_gram
        )
        item_fingerprints = materialize(
            item_fingerprints.select("fingerprint", "part").distinct()
        )
        hits = lookup_join(
            _compute_fingerprints(doc_texts, "doc_id", window_by_gram),
            item_fingerprints,
            ["fingerprint"],
            "inner",
        )
        hits = materialize(
            hits.groupBy("doc_id", "part").agg(collect_set("at").alias("hits"))
        )
        item_texts = items.select(
            "part", "item_id", "gram", "window", col("text").alias("item")
        )
        candidate_pairs = lookup_join(
            lookup_join(doc_texts, hits, ["doc_id"], "inner"), item_texts, ["part"]
        )
        schema = "doc_id long, item_id string, start long, end long"
        return materialize(candidate_pairs.mapInArrow(_extend_hits, schema))


def detect_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Return each document's ``n_words``, sorted matching ``item_ids`` and merged ``spans``.

    Both arrays are empty for a clean document. See :func:`find_contaminated_spans` for the
    matching rules.
    """
    matches = (
        find_contaminated_spans(docs, benchmark, window, gram)
        .groupBy("doc_id")
        .agg(
            sort_array(collect_set("item_id")).alias("item_ids"),
            merged(collect_set(struct("start", "end"))).alias("spans"),
        )
    )
    word_counts = select_doc_texts(docs).select(
        "doc_id", _word_count().alias("n_words")
    )
    return word_counts.join(matches, "doc_id", "left").withColumns(
        {
            "item_ids": coalesce("item_ids", array().cast("array<string>")),
            "spans": coalesce("spans", array().cast(SPANS_SCHEMA)),
        }
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    gram: int = NGRAM_WORDS,
) -> DataFrame:
    """Drop documents flagged by :func:`find_contaminated_spans`, preserving all columns."""
    return exclude_doc_ids(docs, find_contaminated_spans(docs, benchmark, window, gram))


def _word_count() -> Column:
    def count_words(texts: pa.Array) -> pa.Array:
        normalized = (
            text.translate(ALPHANUMERIC_TABLE) for text in fingerprints.encoded(texts)
        )
        return pa.array([len(text.split()) for text in normalized], pa.int64())

    return arrow_udf(count_words, "long")("text")


def _prepare_benchmark_items(benchmark: DataFrame, window: int, gram: int) -> DataFrame:
    item_id = text_or_empty("item_id").alias("item_id")
    return (
        benchmark.select(item_id, text_or_empty().alias("text"))
        .distinct()
        .withColumn("window", least(_word_count(), lit(window)))
        .filter("window > 0")
        .withColumn("gram", least("window", lit(gram)))
        .withColumn("part", monotonically_increasing_id())
    )


def _compute_fingerprints(
    texts: DataFrame, key_col: str, window_by_gram: Mapping[int, int]
) -> DataFrame:
    """Fingerprint each text for every n-gram size and its corresponding window size.

    If ``texts`` has a ``gram`` column, each row keeps only the fingerprints for that size.
    """

    def winnow_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in fingerprints.split_batches(batches):
            hashed_words = fingerprints.words(block["text"], ALPHANUMERIC_TABLE)
            for gram, window in window_by_gram.items():
                minimizers = fingerprints.winnow(hashed_words, gram, window)
                columns = [
                    block[key_col].take(minimizers.text),
                    minimizers.position,
                    minimizers.fingerprint,
                ]
                output_batch = pa.record_batch(columns, [key_col, "at", "fingerprint"])
                if "gram" in block.schema.names:
                    output_batch = output_batch.filter(
                        block["gram"].to_numpy()[minimizers.text] == gram
                    )
                yield output_batch

    return texts.mapInArrow(
        winnow_batches, f"{key_col} long, at long, fingerprint long"
    )


def _extend_hits(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Verify the windows around each hit against the benchmark item and merge matches into spans.

    Each window is compared only once, so repetitive text adds no extra cost.
    """
    tokenize_doc = functools.lru_cache(1)(_words)
    for block in fingerprints.split_batches(batches):
        spans = []
        for pair in block.to_pylist():
            doc_words, item_words, window = (
                tokenize_doc(pair["text"]),
                _words(pair["item"]),
                pair["window"],
            )
            item_windows = {
                item_words[i : i + window] for i in range(len(item_words) - window + 1)
            }
            candidate_starts = {
                hit - i
                for hit in pair["hits"]
                for i in range(window - pair["gram"] + 1)
            }
            match_mask = np.zeros(len(doc_words), bool)
            for start in candidate_starts:
                if start >= 0 and doc_words[start : start + window] in item_windows:
                    match_mask[start : start + window] = True
            spans += [
                {
                    "doc_id": pair["doc_id"],
                    "item_id": pair["item_id"],
                    "start": start,
                    "end": end,
                }
                for start, end in zip(*fingerprints.find_true_runs(match_mask))
            ]
        if spans:
            yield pa.RecordBatch.from_pylist(spans)


def _words(text: str) -> tuple[bytes, ...]:
    return tuple(text.encode().translate(ALPHANUMERIC_TABLE).split())
