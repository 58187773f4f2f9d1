"""PII detection and redaction using candidate generators and boosted trees.

Strict pattern matches are always redacted. Loose patterns generate many more candidate spans, which
the trees score on format and context features. Candidates are added if they exceed a per-kind
threshold calibrated on held-out examples.
"""

from __future__ import annotations

import functools
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import islice

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when, xxhash64

from orderlake.llm import boosting
from orderlake.llm.corpus import map_texts
from orderlake.llm.pii_candidates import (
    KINDS,
    Span,
    find_candidate_spans,
    features,
    may_contain_pii,
    find_strict_spans,
)
from orderlake.llm.pii_examples import generate_synthetic_examples

#: Minimum precision required for each PII kind on held-out examples.
TARGET_PRECISION = 0.97

#: Maximum number of labelled texts used to fit a detector.
MAX_EXAMPLES = 20_000

Example = tuple[str, Sequence[Span]]

_HOLDOUT_INTERVAL = 4
_SCORING_BATCH_SIZE = 4096
_SPANS_SCHEMA = "array<struct<kind:string,start:long,end:long,strict:boolean>>"


@dataclass(frozen=True)
class PiiDetector:
    """A fitted boosted-tree classifier with a probability threshold for each PII kind."""

    trees: boosting.BoostedTrees
    thresholds: Mapping[str, float]

    def spans(self, text: str) -> list[Span]:
        """Return strict spans and accepted candidates, sorted by kind and start offset.

        A candidate may contain a strict span, but cannot start or end inside one. When candidates
        overlap, the highest-scoring one is selected.
        """
        if not may_contain_pii(text):
            return []
        spans = find_strict_spans(text)
        strict_bounds = {(span.start, span.end) for span in spans}
        interior_mask = bytearray(len(text) + 1)
        for start, end in strict_bounds:
            interior_mask[start + 1 : end] = b"\1" * (end - start - 1)
        candidates = (
            span
            for span in find_candidate_spans(text)
            if not (
                interior_mask[span.start]
                or interior_mask[span.end]
                or (span.start, span.end) in strict_bounds
            )
        )
        above_threshold = []
        selected_mask = bytearray(len(text))
        while batch := list(islice(candidates, _SCORING_BATCH_SIZE)):
            scores = self.trees.probabilities(
                np.array([features(text, span) for span in batch])
            )
            above_threshold += [
                (-p, span)
                for p, span in zip(scores, batch)
                if p > self.thresholds[span.kind]
            ]
        for _, span in sorted(above_threshold):
            if 1 not in selected_mask[span.start : span.end]:
                selected_mask[span.start : span.end] = b"\1" * (span.end - span.start)
                spans.append(span)
        return sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))

    def redact(self, text: str) -> str:
        """Replace each span with a placeholder such as ``[EMAIL]``, merging overlapping spans."""
        parts, cursor = [], 0
        for kind, start, end, _ in sorted(
            self.spans(text), key=lambda span: span.start
        ):
            if start >= cursor:
                parts += [text[cursor:start], f"[{kind.upper()}]"]
            cursor = max(cursor, end)
        return "".join([*parts, text[cursor:]])


def with_pii_spans(docs: DataFrame, detector: PiiDetector | None = None) -> DataFrame:
    """Add ``personal_data``, an array of every :class:`Span` in the text, sorted by kind and start.

    Rows, including duplicates, are scanned independently without a shuffle. Null or empty text
    yields an empty array. An existing ``personal_data`` column is replaced; all others are kept.
    """
    detector = detector or default_detector()
    return docs.withColumn(
        "personal_data", map_texts("text", _SPANS_SCHEMA, lambda: detector.spans)
    )


def redact_pii(column: str = "text", detector: PiiDetector | None = None) -> Column:
    """Return the text column with PII redacted, preserving nulls."""
    detector = detector or default_detector()
    return when(
        col(column).isNotNull(), map_texts(column, "string", lambda: detector.redact)
    )


@functools.cache
def default_detector() -> PiiDetector:
    """Return a detector fitted on synthetic data. Prefer one fitted on the corpus's own labels."""
    return fit_detector(generate_synthetic_examples())


def sample_examples(
    labelled_df: DataFrame, max_examples: int = MAX_EXAMPLES
) -> list[Example]:
    """Collect a deterministic sample of rows with ``text`` and ground-truth ``personal_data``."""
    examples_df = labelled_df.select("text", "personal_data").dropna().distinct()
    sampled_rows = (
        examples_df.orderBy(xxhash64("text", "personal_data"))
        .limit(max_examples)
        .collect()
    )
    return [(text, [Span(*span[:3]) for span in spans]) for text, spans in sampled_rows]


def fit_detector(
    examples: Iterable[Example], precision: float = TARGET_PRECISION
) -> PiiDetector:
    """Fit a detector, holding out every fourth example for threshold calibration."""
    feature_rows, labels, kinds, is_holdout = [], [], [], []
    for index, (text, spans) in enumerate(examples):
        for candidate in find_candidate_spans(text):
            feature_rows.append(features(text, candidate))
            labels.append(candidate in spans)
            kinds.append(candidate.kind)
            is_holdout.append(index % _HOLDOUT_INTERVAL == 0)
    if all(is_holdout):
        raise ValueError("The examples hold too few candidates to fit a detector")
    feature_rows, labels, kinds, is_holdout = map(
        np.array, (feature_rows, labels, kinds, is_holdout)
    )
    trees = boosting.fit(feature_rows[~is_holdout], labels[~is_holdout])
    scores, labels, kinds = (
        trees.probabilities(feature_rows[is_holdout]),
        labels[is_holdout],
        kinds[is_holdout],
    )
    return PiiDetector(
        trees,
        {
            k: _calibrate_threshold(scores[kinds == k], labels[kinds == k], precision)
            for k in KINDS
        },
    )


def _calibrate_threshold(
    scores: np.ndarray, labels: np.ndarray, precision: float
) -> float:
    """Return the lowest threshold of at least 0.5 that meets the target precision."""
    for threshold in [0.5, *np.sort(scores[~labels & (scores > 0.5)])]:
        if labels[scores > threshold].sum() >= precision * (scores > threshold).sum():
            break
    return float(threshold)
