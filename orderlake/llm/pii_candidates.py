"""PII candidate generation, and the features that separate PII from false positives.

Every pattern runs in linear time and matches within a single line.
"""

from __future__ import annotations

import ipaddress
import math
import re
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

#: PII kinds that have a strict pattern, and all PII kinds, both in output order.
STRICT_KINDS = ("email", "ip", "card", "phone")
KINDS = (*STRICT_KINDS, "ssn", "iban", "secret")

# Group 1 captures the value. A trailing alternative skips runs in which no match can start.
_STRICT_PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]++(?:\.[0-9]++){3})|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])++)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}

_AT = r"(?:@| ?[\[({]at[\])}] ?)"
_DOT = r"(?:\.| ?[\[({]dot[\])}] ?| dot )"
_LOOSE_PATTERNS = (
    (
        "email",
        re.compile(
            rf"(?<![\w.+-])([\w.+-]{{1,64}}+{_AT}[\w-]++(?:{_DOT}[\w-]++){{1,8}})"
        ),
    ),
    (
        "ip",
        re.compile(r"(?<![\w:])((?:[0-9A-Fa-f]{0,4}:){2,7}[0-9A-Fa-f]{1,4})(?![\w:])"),
    ),
    (
        "iban",
        re.compile(r"\b([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)\b"),
    ),
    (
        "secret",
        re.compile(
            r"(?<![\w+/-])(?=[A-Za-z_+/-]*+[0-9])([\w+/-]{16,}+={0,2})", re.ASCII
        ),
    ),
    ("secret", re.compile(r"""[=:] ?["']?([^\s"',;]{6,}+)""")),
)

_PREFILTER_CHARS = "0123456789@=:[({"
_PREFILTER_PATTERN = re.compile(f"[{re.escape(_PREFILTER_CHARS)}]")
_NUMBER = re.compile(r"\+?\(?[0-9]++(?:\)?[ ./-]?\(?[0-9]++)*+")
_DIGIT_GROUP = re.compile(r"\+?\(?([0-9]+)")
_DIGIT_COUNTS = {"card": range(13, 20), "phone": range(7, 16), "ssn": range(9, 10)}
_MAX_DIGIT_GROUPS = 7

#: Context keywords that indicate each PII kind, and keywords that indicate a non-PII value.
PII_KEYWORDS = {
    "email": "email e-mail mail contact write reach courriel correo",
    "ip": "ip ipv6 address host client server from",
    "card": "card visa mastercard amex credit debit karte carte tarjeta",
    "phone": "phone telephone tel call mobile cell fax telefon téléphone teléfono",
    "ssn": "ssn social security taxpayer",
    "iban": "iban account bank transfer konto compte cuenta",
    "secret": "password passwd pwd secret token key apikey bearer passwort contraseña",
}
NON_PII_KEYWORDS = (
    "order invoice tracking serial isbn part sku ref reference id version build commit checksum"
    " sha hash date time total price population page color name url path type"
)

_PII_KEYWORD_SETS = {
    kind: frozenset(words.split()) for kind, words in PII_KEYWORDS.items()
}
_NON_PII_KEYWORD_SET = frozenset(NON_PII_KEYWORDS.split())
_CONTEXT_CHARS = 48
_NO_KEYWORD_DISTANCE = 9
_DATE = re.compile(r"(19|20)\d\d[./-]\d\d?[./-]\d\d?|\d\d?[./-]\d\d?[./-](19|20)\d\d")
_PHONE_FORMAT = re.compile(
    r"(\+1[ -]?)?(\(\d{3}\) ?|\d{3}[.-])\d{3}[.-]\d{4}|(\+[2-9]\d{0,2} ?|0)\d{1,4}([ -]\d{2,8}){1,4}"
)
_SSN_FORMAT = re.compile(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}")
_KEY_PREFIX = re.compile(r"AKIA|AIza|gh[pousr]_|[ps]k[_-]|xox[abp]-")


class Span(NamedTuple):
    """A PII span over code points ``[start, end)``; ``strict`` marks a validated strict match."""

    kind: str
    start: int
    end: int
    strict: bool = False


def may_contain_pii(text: str) -> bool:
    """Return whether the text contains a prefilter character; no pattern can match without one."""
    return any(character in text for character in _PREFILTER_CHARS)


def find_strict_spans(text: str) -> list[Span]:
    """Return each strict pattern's leftmost non-overlapping matches that pass validation."""
    return [
        Span(kind, *match.span(), strict=True)
        for line_bounds in _iter_candidate_lines(text)
        for kind, pattern in _STRICT_PATTERNS.items()
        for match in pattern.finditer(text, *line_bounds)
        if match[1] and _is_strictly_valid(kind, match[1])
    ]


def find_candidate_spans(text: str) -> Iterator[Span]:
    """Yield all candidate PII spans. Candidates may overlap, and most are false positives."""
    for line_bounds in _iter_candidate_lines(text):
        for kind, pattern in _LOOSE_PATTERNS:
            yield from (
                Span(kind, *match.span(1))
                for match in pattern.finditer(text, *line_bounds)
            )
        for number_match in _NUMBER.finditer(text, *line_bounds):
            yield from _iter_digit_group_spans(
                list(_DIGIT_GROUP.finditer(text, *number_match.span()))
            )


def features(text: str, span: Span) -> list[float]:
    """Return a candidate's feature vector: one-hot kind, format features, then context features."""
    value = text[span.start : span.end]
    left_context = text[max(span.start - _CONTEXT_CHARS, 0) : span.start]
    right_context = text[span.end : span.end + _CONTEXT_CHARS]
    group_lengths = [len(group) for group in re.findall(r"[0-9]+", value)] or [0]
    letter_count = sum(map(str.isalpha, value))
    char_freqs = [count / len(value) for count in Counter(value).values()]
    tokens_nearest_first = re.findall(r"[^\W\d_]+|\d+", left_context.lower())[::-1]

    def get_keyword_distance(keywords: frozenset[str]) -> int:
        return min(
            [
                _NO_KEYWORD_DISTANCE,
                *(
                    i
                    for i, token in enumerate(tokens_nearest_first)
                    if token in keywords
                ),
            ]
        )

    return [
        *(span.kind == kind for kind in KINDS),
        len(value),
        sum(group_lengths),
        len(group_lengths),
        group_lengths[0],
        group_lengths[-1],
        letter_count / len(value),
        -sum(freq * math.log2(freq) for freq in char_freqs) if letter_count else 0,
        value.startswith("+"),
        value.count("(") != value.count(")"),
        "." in value,
        bool(_DATE.search(value)),
        _is_well_formed(span.kind, value),
        get_keyword_distance(_PII_KEYWORD_SETS[span.kind]),
        get_keyword_distance(_NON_PII_KEYWORD_SET),
        bool(re.search(r"""[=:] ?["']?\Z""", left_context)),
        bool(re.search(r"(\w|\d[)./-]+)\Z", left_context)),
        bool(re.search(r"\d\)? \Z", left_context)),
        bool(re.match(r"\w|[)./-]+\d", right_context)),
        bool(re.match(r"\)? \(?\d", right_context)),
    ]


def passes_luhn(digits: str) -> bool:
    """Return whether a card number passes the Luhn checksum."""
    doubled = (sum(divmod(2 * int(digit), 10)) for digit in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def iban_remainder(iban: str) -> int:
    """Return the mod-97 remainder, which is 1 for a valid IBAN."""
    compact = iban.replace(" ", "")
    return (
        int("".join(str(int(character, 36)) for character in compact[4:] + compact[:4]))
        % 97
    )


def _iter_candidate_lines(text: str) -> Iterator[tuple[int, int]]:
    end = 0
    while match := _PREFILTER_PATTERN.search(text, end):
        end = text.find("\n", match.start()) % (len(text) + 1)
        yield text.rfind("\n", 0, match.start()) + 1, end


def _iter_digit_group_spans(groups: list[re.Match]) -> Iterator[Span]:
    """Yield spans for runs of consecutive digit groups, since adjacent numbers match as one."""
    for i, first in enumerate(groups):
        digit_count = 0
        for last in groups[i : i + _MAX_DIGIT_GROUPS]:
            digit_count += len(last[1])
            kinds = (
                kind
                for kind, valid_counts in _DIGIT_COUNTS.items()
                if digit_count in valid_counts
            )
            yield from (Span(kind, first.start(), last.end()) for kind in kinds)


def _is_strictly_valid(kind: str, value: str) -> bool:
    if kind == "ip":
        return all(int(octet.lstrip("0")[:4] or 0) <= 255 for octet in value.split("."))
    digits = re.sub(r"[^0-9]", "", value)
    if kind == "card":
        return 13 <= len(digits) <= 19 and passes_luhn(digits)
    return kind == "email" or 9 <= len(digits) <= 15


def _is_well_formed(kind: str, value: str) -> bool:
    """Return whether the value passes the checksum or format check for its kind."""
    match kind:
        case "card":
            return _is_strictly_valid(kind, value)
        case "iban":
            return iban_remainder(value) == 1
        case "ip":
            try:
                return ipaddress.ip_address(value).packed[0] > 0
            except ValueError:
                return False
        case "email":
            return value[-2:].isalpha()
        case "secret":
            return bool(_KEY_PREFIX.match(value))
    return bool((_PHONE_FORMAT if kind == "phone" else _SSN_FORMAT).fullmatch(value))
