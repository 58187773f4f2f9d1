"""Detect license texts and notices using conditional compression.

A block that contains a license compresses far better with that license as the dictionary. Each
candidate block is therefore compressed with every template as a raw zstandard dictionary. Templates
are ranked by bytes saved, and those above a threshold are verified with a word-level diff.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from typing import NamedTuple

import zstandard
from pyspark.sql import DataFrame

from orderlake.llm.corpus import map_texts
from orderlake.llm.license_templates import (
    LICENSE_KEYWORDS,
    DECISIVE_WORDS,
    TEMPLATES,
    LicenseTemplate,
)

#: Minimum fraction of a template's words that must appear, in order, to confirm a match.
MIN_AGREEMENT = 0.8

# Lower levels skip entropy coding for few literals, which can mask a short template's savings.
_COMPRESSION_LEVEL = 11
_MIN_SAVINGS_RATIO = 0.25
_SHORT_CHARS = 100
_WORD = re.compile(r"[^\W_]+(?:\.[0-9]+)*")
_ITEM_NUMBER = re.compile(r"(?<=[.:;])\s\W{0,16}+[0-9][.)](?=\s)")
_FINDINGS_SCHEMA = (
    "array<struct<license_id:string,form:string,start:long,end:long,saved_bytes:long,"
    "agreement:double,differences:array<struct<expected:string,found:string>>>>"
)


class Finding(NamedTuple):
    """A verified template match. ``differences`` pairs expected words with those found instead."""

    license_id: str
    form: str
    start: int
    end: int
    saved_bytes: int
    agreement: float
    differences: list[tuple[str, str]]


def with_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    cues: Sequence[str] = LICENSE_KEYWORDS,
) -> DataFrame:
    """Add ``licenses``: every :class:`Finding` in the full text, in order, with code point offsets.

    Case, punctuation, line wrapping and comment markers are ignored. Minor differences are allowed
    and reported, unless they involve a number or a decisive word such as "not". Only text near one
    of the lowercase keywords in ``cues`` is scanned, so each template must contain one.

    Rows, including duplicates, are scanned independently without a shuffle. A null or empty text
    yields an empty list. An existing ``licenses`` column is replaced; all others are preserved.
    """
    for template in templates:
        if not any(cue in template.text.lower() for cue in cues):
            raise ValueError(
                f"No cue leads to the {template.form} of {template.license_id}"
            )
    findings = map_texts(
        "text", _FINDINGS_SCHEMA, lambda: LicenseScanner(templates, cues).scan
    )
    return docs.withColumn("licenses", findings)


class _TemplateCompressor:
    """A compressor that uses one template as its dictionary."""

    def __init__(self, template: LicenseTemplate, baseline: zstandard.ZstdCompressor):
        self.template = template
        self.words = [word[0].lower() for word in _find_words(template.text)]
        encoded = _encode_words(self.words)
        self.compress = _build_compressor(encoded).compress
        self.full_saving = max(
            len(baseline.compress(encoded)) - len(self.compress(encoded)), 1
        )


class LicenseScanner:
    """Scans individual texts for licenses. It holds compressors, so each task builds its own."""

    def __init__(
        self,
        templates: Sequence[LicenseTemplate] = TEMPLATES,
        cues: Sequence[str] = LICENSE_KEYWORDS,
    ):
        self._cues = [cue.encode() for cue in cues]
        # Group by length: a short template's savings would be lost in the noise of a long block.
        short = [
            template for template in templates if len(template.text) <= _SHORT_CHARS
        ]
        long = [template for template in templates if len(template.text) > _SHORT_CHARS]
        self._groups = [_TemplateGroup(group) for group in (short, long) if group]

    def scan(self, text: str) -> list[Finding]:
        """Return non-overlapping findings, resolving overlaps in favor of more matching text."""
        # Encode one byte per character so that byte offsets equal character offsets.
        lowered = text.encode("ascii", "replace").lower()
        cue_offsets = []
        for cue in self._cues:
            offset = -1
            while (offset := lowered.find(cue, offset + 1)) >= 0:
                cue_offsets.append(offset)
        if not cue_offsets:
            return []
        cue_offsets.sort()
        candidates = (
            finding
            for group in self._groups
            for finding in group.around(cue_offsets, text)
        )
        findings, covered = [], bytearray(len(text))
        for finding in sorted(candidates, key=_score_finding, reverse=True):
            if not any(covered[finding.start : finding.end]):
                covered[finding.start : finding.end] = b"\1" * (
                    finding.end - finding.start
                )
                findings.append(finding)
        return sorted(findings, key=lambda finding: finding.start)


class _TemplateGroup:
    """Templates of similar length, matched against blocks sized for that length."""

    def __init__(self, templates: Sequence[LicenseTemplate]):
        self._unprimed = _build_compressor()
        self._primed = [
            _TemplateCompressor(template, self._unprimed) for template in templates
        ]
        self._step = (
            5 * max(len(compressor.words) for compressor in self._primed) // 4 + 1
        )
        self._reach = 3 * max(len(template.text) for template in templates) // 2

    def around(self, offsets: Sequence[int], text: str) -> Iterator[Finding]:
        """Yield findings in the template-sized regions around the sorted ``offsets``."""
        regions = []
        for offset in offsets:
            if not regions or offset - self._reach > regions[-1][1]:
                regions.append([max(offset - self._reach, 0), 0])
            regions[-1][1] = offset + self._reach
        for start, end in regions:
            word_matches = _find_words(text[start:end])
            for finding in self._in_blocks([word[0].lower() for word in word_matches]):
                char_start = word_matches[finding.start].start()
                char_end = word_matches[finding.end - 1].end()
                yield finding._replace(start=start + char_start, end=start + char_end)

    def _in_blocks(self, words: list[str]) -> Iterator[Finding]:
        """Yield findings with word offsets. Blocks overlap so each match fits entirely in one."""
        starts = range(0, max(len(words) - self._step, 1), self._step)
        pending = [(offset, offset + 2 * self._step) for offset in starts]
        while pending:
            start, end = pending.pop()
            if finding := self._best(words[start:end]):
                yield finding._replace(
                    start=start + finding.start, end=start + finding.end
                )
                pending += [(start, start + finding.start), (start + finding.end, end)]

    def _best(self, words: list[str]) -> Finding | None:
        block = _encode_words(words)
        baseline_size = len(self._unprimed.compress(block))
        savings = (
            (baseline_size - len(compressor.compress(block)), compressor)
            for compressor in self._primed
        )
        candidates = [
            (saved, compressor)
            for saved, compressor in savings
            if saved > _MIN_SAVINGS_RATIO * compressor.full_saving
        ]
        # Weight by the fraction of possible savings so full matches outrank parts of longer templates.
        candidates.sort(key=lambda entry: -(entry[0] ** 2) / entry[1].full_saving)
        findings = (
            _verify_match(compressor, words, saved) for saved, compressor in candidates
        )
        return max(filter(None, findings), key=_score_finding, default=None)


def _verify_match(
    compressor: _TemplateCompressor, words: list[str], saved_bytes: int
) -> Finding | None:
    """Diff the template against the words around their longest common run."""
    expected = compressor.words
    anchor = SequenceMatcher(None, expected, words, autojunk=False).find_longest_match()
    margin = len(expected) // 4
    start = max(anchor.b - anchor.a - margin, 0)
    window = words[start : anchor.b - anchor.a + len(expected) + margin]
    opcodes = SequenceMatcher(None, expected, window, autojunk=False).get_opcodes()
    equal_spans = [(j1, j2) for tag, _, _, j1, j2 in opcodes if tag == "equal"]
    if not equal_spans:
        return None
    match_start = equal_spans[0][0]
    match_end = equal_spans[-1][1]
    changes = [
        (expected[i1:i2], window[max(j1, match_start) : min(j2, match_end)])
        for tag, i1, i2, j1, j2 in opcodes
        if tag != "equal"
    ]
    agreement = sum(j2 - j1 for j1, j2 in equal_spans) / max(
        len(expected), match_end - match_start
    )
    changed_words = (word for removed, added in changes for word in removed + added)
    if agreement < MIN_AGREEMENT or any(
        w in DECISIVE_WORDS or w[0].isdigit() for w in changed_words
    ):
        return None
    differences = [
        (" ".join(removed), " ".join(added))
        for removed, added in changes
        if removed or added
    ]
    license_id, form, _ = compressor.template
    span = start + match_start, start + match_end
    return Finding(license_id, form, *span, saved_bytes, agreement, differences)


def _score_finding(found: Finding) -> float:
    return (found.end - found.start) * found.agreement


def _find_words(text: str) -> list[re.Match]:
    """Tokenize text into words and version numbers, skipping list item numbers."""
    return list(
        _WORD.finditer(_ITEM_NUMBER.sub(lambda match: " " * len(match[0]), text))
    )


def _encode_words(words: list[str]) -> bytes:
    # Pad the end because the compressor does not search the last few bytes for matches.
    return f" {' '.join(words)} ".encode() + bytes(16)


def _build_compressor(dict_content: bytes | None = None) -> zstandard.ZstdCompressor:
    dictionary = dict_content and zstandard.ZstdCompressionDict(
        dict_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL, dict_data=dictionary, write_dict_id=False
    )
