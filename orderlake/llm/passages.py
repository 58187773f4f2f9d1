"""Filter a corpus to candidate duplicate passages and partition them into size-bounded shards.

An index of the whole corpus does not fit on one machine. However, identical windows select the same
winnowing anchor, so a window whose anchor occurs once cannot be a duplicate, and all windows with
the same anchor can be sent to one shard. A per-shard index then finds every duplicate. Hashes are
used only for partitioning, never to decide that two windows are equal.

A passage is ``windows`` consecutive windows of ``doc_id``, beginning at ``start``. It carries their
``content`` and a partition key, ``route``, shared by all windows identical to any of them.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    lit,
    pmod,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
)

from orderlake.llm import fingerprints
from orderlake.llm.corpus import skew_join_aggregate
from orderlake.llm.spans import SPANS_SCHEMA, merged
from orderlake.operators.joins import lookup_join
from orderlake.scratch import materialize, staged

#: A document span, from unit ``start`` to ``end``, that is covered by duplicate windows.
MATCHES_SCHEMA = "doc_id long, start long, end long"

_PASSAGES_SCHEMA = (
    "doc_id long, start long, windows long, route long, content binary, copies long"
)
_MAX_WINDOWS = 1024
_REGION_BITS = 12
_RARE_ANCHOR_THRESHOLD = 16
_PARTS_PER_PASSAGE = 4


class Alphabet(NamedTuple):
    """A unit of text, such as words or bytes, defined by its hash, split and join functions."""

    hashed: Callable[[pa.Array], fingerprints.HashedUnits]
    split: Callable[[bytes], Sequence]
    join: Callable[[Sequence], bytes]


WORDS = Alphabet(fingerprints.words, bytes.split, b" ".join)
BYTES = Alphabet(fingerprints.utf8_bytes, bytes, bytes)


@dataclass(frozen=True)
class Windows:
    """Sliding windows of ``length`` consecutive units within a document."""

    alphabet: Alphabet
    length: int

    @property
    def anchor_length(self) -> int:
        """Units per anchor: enough to make chance matches rare, few enough for many windows to share one."""
        return math.ceil(self.length / 3)

    def content(self, units: Sequence, start: int, num_windows: int) -> bytes:
        """Return the text covered by ``num_windows`` consecutive windows from ``start``."""
        return self.alphabet.join(units[start : start + num_windows + self.length - 1])


class DeduplicatedPassages(NamedTuple):
    """Passages with exact duplicates collapsed, so that repeated text does not cause skew.

    ``distinct`` has the first occurrence of each passage and its number of ``copies``; ``units`` is
    its total size. ``later_copies`` lists the other occurrences, using ``MATCHES_SCHEMA``.
    """

    distinct: DataFrame
    later_copies: DataFrame
    units: int


def find_candidate_passages(texts: DataFrame, windows: Windows) -> DeduplicatedPassages:
    """Return passages that cover each potentially duplicated window exactly once.

    A rare anchor is routed by one of the text regions in which it occurs. Neighboring anchors mostly
    pick the same region, which keeps duplicated text in a few long passages. A common anchor is its
    own route, which spreads a large cluster of near-duplicates across many shards.
    """
    with staged(_find_anchors(texts, windows)) as anchors:
        region = xxhash64("doc_id", shiftright("start", _REGION_BITS))
        route = when(col("times") <= _RARE_ANCHOR_THRESHOLD, col("home")).otherwise(
            col("anchor")
        )
        routes = (
            anchors.groupBy("anchor")
            .agg(F.sum("times").alias("times"), F.min(region).alias("home"))
            .filter("times > 1")
            .select("anchor", route.alias("route"))
        )
        sorted_runs = sort_array(collect_list(struct("start", "windows", "route")))
        routed_anchors = skew_join_aggregate(anchors, routes, "anchor")
        runs = materialize(
            routed_anchors.groupBy("doc_id").agg(sorted_runs.alias("runs"))
        )
    return _deduplicate_passages(
        _extract_passages(texts.join(runs, "doc_id"), windows), windows
    )


def assign_shards(
    passages: DeduplicatedPassages, windows: Windows, shard_units: int
) -> DeduplicatedPassages:
    """Add a ``shard`` column to the distinct passages, targeting ``shard_units`` units per shard.

    A single skewed route can exceed this, for example where boilerplate borders varying text. Its
    passages are split and rerouted by more of their content until all routes fit. In the worst case
    this ends at one window per passage, when all of a route's passages are identical.
    """
    distinct, duplicates, total_units = passages
    size = F.sum(col("windows") + windows.length - 1)
    finalized = distinct.limit(0)
    step = windows.length - windows.anchor_length + 1
    while step > 1:
        route_sizes = distinct.groupBy("route").agg(size.alias("size"))
        skewed_routes = materialize(route_sizes.filter(col("size") > shard_units))
        if not (skewed_units := skewed_routes.agg(F.sum("size")).first()[0]):
            break
        step = math.ceil(step / _PARTS_PER_PASSAGE)
        finalized = finalized.unionByName(
            lookup_join(distinct, skewed_routes, ["route"], "anti")
        )
        parts = _split_passages(
            lookup_join(distinct, skewed_routes, ["route"], "semi"), windows, step
        )
        distinct, new_duplicates, new_units = _deduplicate_passages(parts, windows)
        duplicates = duplicates.union(new_duplicates)
        total_units = total_units - skewed_units + new_units
    shard = pmod(xxhash64("route"), lit(total_units // shard_units + 1))
    return DeduplicatedPassages(
        finalized.unionByName(distinct).withColumn("shard", shard),
        duplicates,
        total_units,
    )


def with_spans(texts: DataFrame, matches: DataFrame) -> DataFrame:
    """Add ``spans``: each text's matches, merged into sorted, maximal intervals."""
    spans = merged(collect_list(struct("start", "end")))
    spans_by_doc = materialize(matches.groupBy("doc_id").agg(spans.alias("spans")))
    joined = lookup_join(texts, spans_by_doc, ["doc_id"])
    return joined.withColumn("spans", coalesce("spans", array().cast(SPANS_SCHEMA)))


def _find_anchors(texts: DataFrame, windows: Windows) -> DataFrame:
    """Return runs of windows with the same anchor, and its occurrence count (``times``) in each."""

    def select_anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in fingerprints.split_batches(batches):
            hashed = windows.alphabet.hashed(batch["text"])
            minimizers = fingerprints.winnow(
                hashed, windows.anchor_length, windows.length
            )
            run_starts = fingerprints.find_run_starts(
                minimizers.text, minimizers.fingerprint
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(minimizers.text[run_starts]),
                    "start": minimizers.first_window[run_starts].astype(np.int32),
                    "windows": np.add.reduceat(minimizers.windows, run_starts).astype(
                        np.int32
                    ),
                    "anchor": minimizers.fingerprint[run_starts],
                    "times": np.diff(run_starts, append=len(minimizers.text)).astype(
                        np.int32
                    ),
                }
            )

    return texts.mapInArrow(
        select_anchors, "doc_id long, start int, windows int, anchor long, times int"
    )


def _extract_passages(texts: DataFrame, windows: Windows) -> DataFrame:
    """Merge each text's adjacent ``runs`` with the same route into passages of bounded length."""

    def extract(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in fingerprints.split_batches(batches):
            doc_ids = batch["doc_id"].to_pylist()
            units = [
                windows.alphabet.split(text)
                for text in fingerprints.encoded(batch["text"])
            ]
            row_idx = batch["runs"].value_parent_indices().to_numpy()
            starts, counts, routes = (
                field.to_numpy() for field in batch["runs"].flatten().flatten()
            )
            # Runs are adjacent when the same number of skipped windows precedes them.
            first_idx = fingerprints.find_run_starts(
                row_idx, routes, starts + counts - np.cumsum(counts)
            )
            merged_runs = (
                row_idx[first_idx],
                starts[first_idx],
                np.add.reduceat(counts, first_idx),
                routes[first_idx],
            )
            yield pa.RecordBatch.from_pylist(
                [
                    {
                        "doc_id": doc_ids[i],
                        "start": offset,
                        "windows": (
                            num_windows := min(
                                _MAX_WINDOWS, run_start + run_length - offset
                            )
                        ),
                        "route": route,
                        "content": windows.content(units[i], offset, num_windows),
                        "copies": 1,
                    }
                    for i, run_start, run_length, route in zip(
                        *(column.tolist() for column in merged_runs)
                    )
                    for offset in range(run_start, run_start + run_length, _MAX_WINDOWS)
                ]
            )

    return texts.mapInArrow(extract, _PASSAGES_SCHEMA)


def _split_passages(passages: DataFrame, windows: Windows, step: int) -> DataFrame:
    """Split passages into parts of up to ``step`` windows, routed by the n-gram those share.

    Steps are aligned to the anchor, so a window's routing n-gram depends only on its own content.
    """

    def generate_parts(batch: pa.RecordBatch) -> Iterator[dict]:
        hashed = windows.alphabet.hashed(batch["text"])
        rows = batch.to_pylist()
        minimizers = fingerprints.winnow(hashed, windows.anchor_length, windows.length)
        ngram_hashes = fingerprints.hash_ngrams(
            hashed.hashes, windows.length - step + 1
        ).view(np.int64)
        units = [windows.alphabet.split(row["text"]) for row in rows]
        for i, first, count, anchor, _ in zip(
            *(column.tolist() for column in minimizers)
        ):
            for ngram_start in range(
                first + (anchor - first) % step, first + count + step - 1, step
            ):
                start = max(ngram_start - step + 1, first)
                end = min(ngram_start + 1, first + count)
                yield {
                    "doc_id": rows[i]["doc_id"],
                    "start": rows[i]["start"] + start,
                    "windows": end - start,
                    "route": int(ngram_hashes[hashed.bounds[i] + ngram_start]),
                    "content": windows.content(units[i], start, end - start),
                    "copies": rows[i]["copies"],
                }

    def split_and_deduplicate(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in fingerprints.split_batches(batches):
            yield pa.RecordBatch.from_pylist(
                _deduplicate_within_doc(generate_parts(batch))
            )

    return passages.withColumnRenamed("content", "text").mapInArrow(
        split_and_deduplicate, _PASSAGES_SCHEMA
    )


def _deduplicate_within_doc(parts: Iterable[dict]) -> list[dict]:
    """Deduplicate parts within each document, as periodic text can repeat them hundreds of times.

    Later occurrences get null content, and adjacent ones are merged into one row.
    """
    rows = []
    first_seen = {}
    prev_duplicate_end = None
    for part in parts:
        first = first_seen.setdefault((part["doc_id"], part["content"]), part)
        if first["start"] >= part["start"]:
            rows.append(part)
            prev_duplicate_end = None
            continue
        first["copies"] += part["copies"]
        if prev_duplicate_end == (part["doc_id"], part["start"]):
            rows[-1]["windows"] += part["windows"]
        else:
            rows.append(part | {"content": None})
        prev_duplicate_end = part["doc_id"], part["start"] + part["windows"]
    return rows


def _deduplicate_passages(
    passages: DataFrame, windows: Windows
) -> DeduplicatedPassages:
    passages = materialize(passages)
    distinct = materialize(
        passages.filter("content IS NOT NULL")
        .groupBy("route", "content", "windows")
        .agg(
            F.min(struct("doc_id", "start")).alias("earliest"),
            F.sum("copies").alias("copies"),
        )
        .select("earliest.*", "windows", "route", "content", "copies")
    )
    size = col("windows") + windows.length - 1
    duplicates = passages.join(distinct, ["doc_id", "start"], "anti")
    duplicates = duplicates.select(
        "doc_id", "start", (col("start") + size).alias("end")
    )
    return DeduplicatedPassages(
        distinct, duplicates, distinct.agg(F.sum(size)).first()[0] or 0
    )
