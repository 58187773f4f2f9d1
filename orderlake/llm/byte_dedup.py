"""Byte-level deduplication of long substrings using run-length Burrows-Wheeler indexes.

Candidate passages are distributed into shards of bounded size. A task indexes each shard,
streams its matching statistics and flags long matches that have an earlier occurrence.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, octet_length

from orderlake.llm import fingerprints, passages
from orderlake.llm.corpus import short_lived_shuffles, select_doc_texts
from orderlake.llm.run_length_index import RunLengthIndex

MIN_BYTES = 100

#: Building an index takes about 150 bytes of memory per byte of shard data.
SHARD_BYTES = 1 << 19


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = MIN_BYTES, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Return ``n_bytes``, the maximal removed ``spans`` and the ``kept`` bytes per ``doc_id``.

    A UTF-8 byte is removed if it lies in a ``min_bytes`` window that also occurs earlier, either in
    a document with a smaller id or in the same document (overlaps count). The first occurrence is
    kept. Spans may split a character, so ``kept`` is binary. Nothing is removed from null or short
    text. See :mod:`~orderlake.llm.corpus` for how null and duplicate ids are handled.
    """
    texts = select_doc_texts(docs)
    windows = passages.Windows(passages.BYTES, min_bytes)

    def find_matches(shard: pa.Table) -> pa.Table:
        return _find_duplicate_windows(shard, min_bytes)

    with short_lived_shuffles(docs.sparkSession):
        candidates = passages.find_candidate_passages(texts, windows)
        shards = passages.assign_shards(candidates, windows, shard_bytes)
        matches = shards.distinct.groupBy("shard").applyInArrow(
            find_matches, passages.MATCHES_SCHEMA
        )
        texts_with_spans = passages.with_spans(
            texts, matches.union(shards.later_copies)
        )
    n_bytes = octet_length("text").cast("long")
    deduped = _remove_spans(col("text").cast("binary"), col("spans"))
    return texts_with_spans.select(
        "doc_id", n_bytes.alias("n_bytes"), "spans", deduped.alias("kept")
    )


def _find_duplicate_windows(shard: pa.Table, min_bytes: int) -> pa.Table:
    """Find spans that occur earlier in the shard, sorting it so its order matches the corpus."""
    shard = shard.sort_by([("doc_id", "ascending"), ("start", "ascending")])
    index = RunLengthIndex(shard["content"].to_pylist())
    starts, ends = fingerprints.find_true_runs(index.occurs_earlier(min_bytes))
    passage_indices = np.searchsorted(index.text_starts, starts, "right") - 1
    offsets = (shard["start"].to_numpy() - index.text_starts)[passage_indices]
    return pa.table(
        {
            "doc_id": shard["doc_id"].take(passage_indices),
            "start": starts + offsets,
            "end": ends + offsets + min_bytes - 1,
        }
    )


def _remove_spans(data: Column, spans: Column) -> Column:
    def remove_batch_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        deduped_texts = []
        for text, doc_spans in zip(texts.to_pylist(), span_lists.to_pylist()):
            bounds = [
                0,
                *(span[key] for span in doc_spans for key in ("start", "end")),
                None,
            ]
            deduped_texts.append(
                b"".join(text[a:b] for a, b in zip(bounds[::2], bounds[1::2]))
            )
        return pa.array(deduped_texts, pa.binary())

    return arrow_udf(remove_batch_spans, "binary")(data, spans)
