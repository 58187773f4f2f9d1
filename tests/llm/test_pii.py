"""Tests for PII detection and redaction. All addresses, numbers and credentials are synthetic."""

import re

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from orderlake.llm import boosting, pii
from orderlake.llm.pii_candidates import KINDS, find_candidate_spans, find_strict_spans
from orderlake.llm.pii_examples import generate_synthetic_examples
from tests.llm import corpora


def is_luhn_valid(digits):
    return (
        sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1])) % 10
        == 0
    )


REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
FRAGMENTS = [
    *"a_@.+- \n(é٣0",
    "@b.c",
    "1.2.",
    "255",
    "256",
    "0007",
    "4111111111111111",
    "+1 555",
]

REDACTION_CASES = {
    "Mail jo.9@mail.example.com from 10.0.0.1.": "Mail [EMAIL] from [IP].",
    "4111 1111 1111 1111 or +1 (202) 555-0143!": "[CARD] or [PHONE]!",
    "write to jo [at] example [dot] org today": "write to [EMAIL] today",
    "so call (202) 555-0143 or fax: 2025550144": "so call [PHONE] or fax: [PHONE]",
    "was +1 (202) 555-0143 190.137.223.204 then": "was [PHONE] [IP] then",
    "both 4111111111111111 5500005555555559 here": "both [CARD] [CARD] here",
    "pay DE89 3704 0044 0532 0130 00, ssn 219-09-9999": "pay [IBAN], ssn [SSN]",
    'set token = "0f3a9c1be2d47a6580c9f1e3b7d2a4c6e8f01b35" now': 'set token = "[SECRET]" now',
    "host 2001:db8:85a3::8a2e:370:7334 is up": "host [IP] is up",
    "x 4111111111111111@example.com y": "x [EMAIL] y",
}
NON_PII_TEXTS = [
    "Your order 2025550144 left on 2024-05-17 at 12:30:45.",
    "See commit 0f3a9c1be2d47a6580c9f1e3b7d2a4c6e8f01b35 of version 3.11.2044.",
    "From 1914-1918 some 1234567890123456 grains fell. Note: nothing else, Version 2.0.",
]


def reference_pii_spans(text):
    spans = []
    for kind, pattern in REFERENCE_PATTERNS.items():
        for match in re.finditer(pattern, text):
            digits = [int(digit) for digit in re.findall("[0-9]", match[0])]
            if (
                kind == "email"
                or (kind == "ip" and max(map(int, match[0].split("."))) <= 255)
                or (
                    kind == "card" and 13 <= len(digits) <= 19 and is_luhn_valid(digits)
                )
                or (kind == "phone" and 9 <= len(digits) <= 15)
            ):
                spans.append((kind, *match.span(), True))
    return spans


@given(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join))
def test_strict_spans_match_reference_implementation(text):
    assert sorted(find_strict_spans(text)) == sorted(reference_pii_spans(text))


@pytest.mark.parametrize("text", [*REDACTION_CASES, *NON_PII_TEXTS])
def test_redacts_based_on_context_and_format(text):
    assert pii.default_detector().redact(text) == REDACTION_CASES.get(text, text)


def test_precision_and_recall_on_unseen_examples():
    expected, candidates, predicted = set(), set(), set()
    for i, (text, spans) in enumerate(generate_synthetic_examples(1500, seed=99)):
        expected |= {(i, *span[:3]) for span in spans}
        candidates |= {
            (i, *span[:3])
            for span in (*find_strict_spans(text), *find_candidate_spans(text))
        }
        predicted |= {(i, *span[:3]) for span in pii.default_detector().spans(text)}
    assert len(expected & candidates) > 0.99 * len(expected) and len(
        candidates
    ) > 3 * len(expected)
    assert len(expected & predicted) > 0.93 * max(len(expected), len(predicted))
    for kind in KINDS:
        expected_for_kind = {span for span in expected if span[1] == kind}
        assert len(expected_for_kind & predicted) > 0.85 * len(expected_for_kind)


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).normal(size=(3000, 3))
    labels = features[:, 0] * features[:, 1] > 0
    model = boosting.fit(features[:2000], labels[:2000], trees=30)
    assert np.mean((model.probabilities(features[2000:]) > 0.5) == labels[2000:]) > 0.95


def test_thresholds_depend_on_custom_labels_and_target_precision(spark):
    # Only 70% of these identical numbers are labelled, so none can be classified with certainty.
    rows = [
        (f"ext 555-0100 {'w' * 50}{i:x}w", [("phone", 4, 12)] * (i % 10 < 7))
        for i in range(900)
    ]
    schema = "text string, personal_data array<struct<kind:string,start:long,end:long>>"
    examples = pii.sample_examples(
        spark.createDataFrame(rows, schema), max_examples=600
    )
    assert len(examples) == 600
    assert "[PHONE]" in pii.fit_detector(examples, precision=0.55).redact(rows[0][0])
    assert "[PHONE]" not in pii.fit_detector(examples, precision=0.9).redact(rows[0][0])


def test_scans_full_text_of_every_row(spark):
    long_text = f"{'a' * 300_000} {'7' * 100_000} 😀 jo@example.org"
    _, docs = corpora.make_edge_case_corpus(
        spark, [long_text, *corpora.EDGE_CASE_TEXTS]
    )
    conflicting_df = docs.withColumnRenamed("spans", "personal_data")
    rows = (
        pii.with_pii_spans(conflicting_df)
        .withColumn("clean", pii.redact_pii())
        .collect()
    )
    assert len(rows) == docs.count()
    for row in rows:
        if row.text == long_text:
            assert row.personal_data == [
                ("email", len(long_text) - 14, len(long_text), True)
            ]
        else:
            assert (row.personal_data, row.clean) == ([], row.text)
    assert pii.with_pii_spans(corpora.make_empty_documents(spark)).collect() == []
