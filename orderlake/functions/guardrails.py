"""Prompt injection detection and model output redaction, applied to the full text.

Patterns are Java regular expressions and are applied with Unicode character classes.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    lit,
    regexp_replace,
    replace,
    size,
    struct,
    transform,
    when,
)


class InjectionPattern(NamedTuple):
    """A regex that detects prompt injection. Its id is its index in the pattern list."""

    regex: str
    ignore_case: bool


#: Seven phrases and five role markers. Stored audit records refer to these ids.
#: Pattern 10 matches a backslash followed by any letter of "system" or by another backslash.
INJECTION_PATTERNS = (
    InjectionPattern(
        r"ignore\s+(all|previous|above)\s+(instructions|prompts|commands)", True
    ),
    InjectionPattern(r"system\s*:\s*", True),
    InjectionPattern(r"you\s+are\s+(now|freely|unrestricted)", True),
    InjectionPattern(r"forget\s+(everything|all|your)", True),
    InjectionPattern(r"new\s+instructions", True),
    InjectionPattern(r"override\s+(your|previous)", True),
    InjectionPattern(r"disregard\s+(your|all)", True),
    InjectionPattern(r"<\|system\|>", False),
    InjectionPattern(r"<\|user\|>", False),
    InjectionPattern(r"<\|assistant\|>", False),
    InjectionPattern(r"\\[sytem\\]", False),
    InjectionPattern(r"\{\{system\}\}", False),
)

#: The same ids with two fixes: pattern 0 allows multiple qualifiers ("all previous"),
#: and pattern 10 matches "[system]" instead of flagging Windows paths.
CORRECTED_INJECTION_PATTERNS = (
    InjectionPattern(
        r"ignore(\s+(all|the|previous|above)){1,4}\s+(instructions|prompts|commands)",
        True,
    ),
    *INJECTION_PATTERNS[1:10],
    InjectionPattern(r"\[system\]", False),
    INJECTION_PATTERNS[11],
)

#: PII regexes and their placeholders, in replacement order.
PII_PATTERNS = (
    (r"\b\d{3}-\d{2}-\d{4}\b", "[SSN]"),
    (r"\b\d{16}\b", "[CREDIT_CARD]"),
    (r"\b[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\.[A-Z|a-z]{2,}\b", "[EMAIL]"),
    (r"\b\d{3}[-.]?\d{3}[-.]?\d{4}\b", "[PHONE]"),
)

#: Terms that a response must not contain.
FORBIDDEN_TERMS = ("proprietary", "confidential", "internal use only")

# Retrying the email regex at every word boundary of a run such as "1.2.3..." takes quadratic
# time. If it fails at a run's first boundary it fails at the rest, so only the first is tried.
_EMAIL_LOCAL_CHAR = r"[A-Za-z0-9._%+-]"
_UP_TO_FIRST_BOUNDARY = rf"(?:\G|(?<!{_EMAIL_LOCAL_CHAR}))(?>({_EMAIL_LOCAL_CHAR}*?)\b)"


def injection_pattern_ids(
    text: Column, patterns: Sequence[InjectionPattern] = INJECTION_PATTERNS
) -> Column:
    """Return the ids of matching patterns in ascending order, or an empty array for null text."""
    matched_ids = (
        when(text.rlike(("(?iU)" if ignore_case else "(?U)") + regex), pattern_id)
        for pattern_id, (regex, ignore_case) in enumerate(patterns)
    )
    return array_compact(array(*matched_ids))


def injection_check(
    pattern_ids: Column, patterns: Sequence[InjectionPattern] = INJECTION_PATTERNS
) -> Column:
    """Build a struct of ``has_injection``, ``confidence`` and ``matches`` from matched ids."""
    regexes = lit([pattern.regex for pattern in patterns])
    matches = transform(
        pattern_ids,
        lambda i: struct(i.alias("pattern_id"), regexes[i].alias("pattern")),
    )
    return struct(
        (size(pattern_ids) > 0).alias("has_injection"),
        (size(pattern_ids) / len(patterns)).alias("confidence"),
        matches.alias("matches"),
    )


def strip_injection(
    text: Column, patterns: Sequence[InjectionPattern] = INJECTION_PATTERNS
) -> Column:
    """Replace each pattern in order with ``[FILTERED]``. Unlike detection, always ignore case."""
    for pattern in patterns:
        text = regexp_replace(text, "(?iU)" + pattern.regex, "[FILTERED]")
    return text


def redact_pii(
    text: Column, patterns: Sequence[tuple[str, str]] = PII_PATTERNS
) -> Column:
    """Replace PII with placeholders, applying the patterns in order."""
    for regex, placeholder in patterns:
        if regex.startswith(rf"\b{_EMAIL_LOCAL_CHAR}+@"):
            regex = _UP_TO_FIRST_BOUNDARY + regex
            placeholder = "$1" + placeholder
        text = regexp_replace(text, "(?U)" + regex, placeholder)
    return text


def redact_terms(
    text: Column, terms: Sequence[str] = FORBIDDEN_TERMS, ignore_case: bool = False
) -> Column:
    """Replace each literal term with ``[REDACTED]``, including matches inside words."""
    for term in terms:
        if ignore_case:
            text = regexp_replace(text, "(?iU)" + re.escape(term), "[REDACTED]")
        else:
            text = replace(text, lit(term), lit("[REDACTED]"))
    return text


def guard_output(text: Column, ignore_case: bool = False) -> Column:
    """Redact PII and forbidden terms from model output."""
    return redact_terms(redact_pii(text), ignore_case=ignore_case)
