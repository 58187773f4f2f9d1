"""Exact substring deduplication of long word sequences using suffix automata.

Candidate duplicate passages form the reference set, which is split into shards of bounded size.
A task builds each shard's automaton. Text is run through the automata to compute matching
statistics, and maximal matches that meet the length threshold are removed.

If the measured reference size is within the broadcast threshold, the automata are broadcast and
whole documents are matched without a shuffle. The reference grows with the corpus, so above the
threshold each automaton stays in the task that built it, and only text that can match it is
shuffled there. Both strategies produce the same spans.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from orderlake.llm import fingerprints, passages
from orderlake.llm.corpus import map_texts, short_lived_shuffles, select_doc_texts
from orderlake.llm.spans import SPANS_SCHEMA, merged
from orderlake.llm.suffix_automaton import RepeatAutomaton

MIN_WORDS = 35

#: Building an automaton takes about 600 bytes per word in the shard.
SHARD_WORDS = 100_000

#: Maximum reference size, in words, for broadcasting the automata.
BROADCAST_WORDS = 400_000


def remove_repeated_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    shard_words: int = SHARD_WORDS,
    broadcast_words: int = BROADCAST_WORDS,
) -> DataFrame:
    """Return ``n_words``, the removed word ``spans`` and the remaining ``text`` per ``doc_id``.

    A word is removed if it is part of a sequence of ``min_words`` words that also occurs at another
    position in the input, even in the same document. All occurrences are removed, so every copy of
    a long duplicated text becomes empty. Words are split on ASCII whitespace, compared exactly and
    removed with their trailing whitespace. Nothing is removed from null or short texts. See
    :mod:`~orderlake.llm.corpus` for how irregular rows are handled.
    """
    texts = select_doc_texts(docs)
    windows = passages.Windows(passages.WORDS, min_words)
    with short_lived_shuffles(docs.sparkSession):
        candidates = passages.find_candidate_passages(texts, windows)
        reference = passages.assign_shards(candidates, windows, shard_words)
        if reference.units <= broadcast_words:
            texts_with_spans = _match_with_broadcast(
                texts, reference.distinct, min_words
            )
        else:
            matches = _match_in_shards(reference.distinct, min_words)
            texts_with_spans = passages.with_spans(
                texts, matches.union(reference.later_copies)
            )
    return texts_with_spans.mapInArrow(
        _remove_spans, f"doc_id long, n_words long, spans {SPANS_SCHEMA}, text string"
    )


def _build_automaton(shard: pa.Table) -> RepeatAutomaton:
    words = map(bytes.split, shard["content"].to_pylist())
    return RepeatAutomaton(zip(words, shard["copies"].to_pylist()))


def _find_maximal_matches(
    automaton: RepeatAutomaton, words: Sequence[bytes], min_words: int
) -> list[tuple[int, int]]:
    """Return matches of at least ``min_words`` words that cannot be extended to the right."""
    lengths = np.array(automaton.matching_statistics(words), np.int64)
    last_indices = np.flatnonzero(
        (lengths >= min_words) & (np.diff(lengths, append=0) <= 0)
    )
    return list(
        zip(
            (last_indices + 1 - lengths[last_indices]).tolist(),
            (last_indices + 1).tolist(),
        )
    )


def _match_with_broadcast(
    texts: DataFrame, reference: DataFrame, min_words: int
) -> DataFrame:
    def build_serialized_automaton(shard: pa.Table) -> pa.Table:
        return pa.table({"automaton": [cloudpickle.dumps(_build_automaton(shard))]})

    automata_df = reference.groupBy("shard").applyInArrow(
        build_serialized_automaton, "automaton binary"
    )
    automata_bc = texts.sparkSession.sparkContext.broadcast(
        [row[0] for row in automata_df.collect()]
    )

    def create_matcher():
        automata = [pickle.loads(automaton) for automaton in automata_bc.value]

        def match_text(text: str) -> list[tuple[int, int]]:
            words = text.encode().split()
            return [
                span
                for automaton in automata
                for span in _find_maximal_matches(automaton, words, min_words)
            ]

        return match_text

    texts_with_spans = texts.withColumn(
        "spans", map_texts("text", SPANS_SCHEMA, create_matcher)
    )
    return texts_with_spans.withColumn("spans", merged(col("spans")))


def _match_in_shards(reference: DataFrame, min_words: int) -> DataFrame:
    def match_shard(shard: pa.Table) -> pa.Table:
        automaton = _build_automaton(shard)
        matches = [
            (passage["doc_id"], passage["start"] + start, passage["start"] + end)
            for passage in shard.to_pylist()
            for start, end in _find_maximal_matches(
                automaton, passage["content"].split(), min_words
            )
        ]
        columns = np.array(matches, np.int64).reshape(-1, 3).T
        return pa.table(list(columns), ["doc_id", "start", "end"])

    return reference.groupBy("shard").applyInArrow(match_shard, passages.MATCHES_SCHEMA)


def _remove_spans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in fingerprints.split_batches(batches):
        word_counts, cleaned_texts = [], []
        for text, spans in zip(
            fingerprints.encoded(batch["text"]), batch["spans"].to_pylist()
        ):
            # Append a sentinel word so that the word offsets also cover the end of the text.
            in_word = (
                np.frombuffer(
                    b" %b ." % text.translate(fingerprints.CASE_SENSITIVE_TABLE), "u1"
                )
                != 32
            )
            starts = np.flatnonzero(in_word[1:] > in_word[:-1])
            offsets = [
                0,
                *(starts[span[field]] for span in spans for field in ("start", "end")),
                None,
            ]
            word_counts.append(len(starts) - 1)
            cleaned_texts.append(
                b"".join(
                    text[start:end] for start, end in zip(offsets[::2], offsets[1::2])
                )
            )
        columns = [
            batch["doc_id"],
            pa.array(word_counts),
            batch["spans"],
            pa.array(cleaned_texts).view("string"),
        ]
        yield pa.record_batch(columns, ["doc_id", "n_words", "spans", "text"])
