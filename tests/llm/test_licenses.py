import random
import textwrap

import pytest

from orderlake.llm.license_templates import TEMPLATES, LicenseTemplate
from orderlake.llm.licenses import LicenseScanner, with_licenses
from tests.llm import corpora

MIT_TEXT = TEMPLATES[0].text


@pytest.fixture(scope="module")
def scan():
    return LicenseScanner().scan


def test_identifies_each_template_embedded_in_random_text(scan):
    rng = random.Random(8)
    for template in TEMPLATES * 3:
        comment = textwrap.indent(
            textwrap.fill(template.text.upper(), rng.randint(30, 80)), " * "
        )
        prefix = corpora.generate_text(rng, rng.randrange(150))
        suffix = corpora.generate_text(rng, 150)
        (match,) = scan(f"😀 {prefix}\n{comment}\n{suffix}")
        assert (match.license_id, match.form, match.differences) == (*template[:2], [])
        assert match.start == len(prefix) + 6 and match.saved_bytes > 0


def test_reports_wording_differences(scan):
    (match,) = scan(MIT_TEXT.replace("merge, ", "").replace("sell", "rent out"))
    assert match.license_id == "MIT" and 0.9 < match.agreement < 1
    assert match.differences == [("merge", ""), ("sell", "rent out")]


@pytest.mark.parametrize(
    "text",
    [
        MIT_TEXT.replace("hereby granted", "not granted"),
        MIT_TEXT[:200],
        "Licensed under the Apache License, Version 1.1.",
        "A driving license is a privilege and not a right, under the law.",
    ],
)
def test_license_like_text_produces_no_false_positives(scan, text):
    assert scan(text) == []


def test_finds_all_statements_of_long_text_in_order(scan):
    line = "Code under the MIT License, text under CC BY-NC 4.0, art under CC BY 4.0.\n"
    license_ids = [match.license_id for match in scan(line * 100)]
    assert license_ids == ["MIT", "CC-BY-NC-4.0", "CC-BY-4.0"] * 100


@pytest.mark.parametrize("terms", ["ShareAlike", "NonCommercial-ShareAlike"])
def test_finds_statement_next_to_notice_with_many_near_matches(scan, terms):
    # Synthetic notice: no template has version 3.0, but six have nearly identical wording.
    notice = f"This work is licensed under a Creative Commons Attribution-{terms} 3.0 Unported"
    text = f"{notice} License. Code is released under the MIT License."
    actual = [(match.license_id, text[match.start : match.end]) for match in scan(text)]
    assert actual == [("MIT", "under the MIT License")]


def test_scans_full_text_of_every_row(spark):
    long_text = "word " * 300_000 + "All rights reserved."
    _, docs = corpora.make_edge_case_corpus(
        spark, [long_text, *corpora.EDGE_CASE_TEXTS]
    )
    rows = with_licenses(docs.withColumnRenamed("spans", "licenses")).collect()
    assert [len(row.licenses) for row in rows] == [
        row.text == long_text for row in docs.collect()
    ]
    assert rows[0].licenses[0].end == len(long_text) - 1
    assert with_licenses(corpora.make_empty_documents(spark)).collect() == []


def test_rejects_template_without_matching_cue(spark):
    with pytest.raises(ValueError, match="No cue"):
        with_licenses(
            corpora.make_empty_documents(spark),
            [LicenseTemplate("Own", "text", "Do as you like")],
        )
