"""Synthetic labelled sentences for fitting a PII detector when no real labels are available.

All values are randomly generated. PII and hard negatives are embedded in filler text, with or
without a context keyword, and are sometimes adjacent to each other.
"""

from __future__ import annotations

import random
import string
from collections.abc import Iterator

from orderlake.llm.pii_candidates import (
    PII_KEYWORDS,
    NON_PII_KEYWORDS,
    Span,
    iban_remainder,
    passes_luhn,
)

# Format placeholders: # is a digit, % a digit from 1 to 5, ~ a hex digit, ^ an uppercase letter,
# * an alphanumeric character, and $ a word.
_PLACEHOLDER_CHARSETS = {
    "#": string.digits,
    "%": "12345",
    "~": "0123456789abcdef",
    "^": string.ascii_uppercase,
    "*": string.ascii_letters + string.digits,
}

# Formats that are PII regardless of context.
_UNAMBIGUOUS_FORMATS = {
    "email": [
        "$ [at] $ [dot] org",
        "$.$(at)$.com",
        "$é.$@$.fr",
        "$ü@$.de",
        "$ {at} $ dot net",
    ],
    "ip": [
        "2001:~~~~:~~~:~~~~:~~:~~~~:~~~~:~~~~",
        "2a0~:~~~~::~~~~:~~",
        "%#.1##.##.1##",
    ],
    "card": [
        "4###############",
        "5### #### #### ####",
        "4###-####-####-####",
        "%###############",
    ],
    "phone": [
        *["(%##) ###-####", "%##-###-####", "%##.###.####", "+1 (###) ###-####"],
        *["+44 %# #### ####", "+33 % ## ## ## ##", "+49 %## #######"],
    ],
    "ssn": ["%##-%#-%###"],
    "iban": [
        "DE## #### #### #### #### ##",
        "GB##^^^^##############",
        "ES## " + "#### " * 4 + "####",
    ],
    "secret": ["AKIA^^^^#^^^^^#^^^^^", "ghp_#" + "*" * 35, "sk-#" + "*" * 31],
}

# Formats that are PII only when preceded by a context keyword.
_CONTEXT_DEPENDENT_FORMATS = {
    "card": ["%###############", "%### #### #### ####"],
    "phone": [
        "%#########",
        "%##-####",
        "0%# #### ####",
        "0% ## ## ## ##",
        "%## ### ###",
    ],
    "ssn": ["%########", "%## %# %###"],
    "secret": ["#" + "~" * 31, "~" * 40, "~" * 64, "*" * 23 + "#", "$##!", "*" * 10],
}

_NON_PII_FORMATS = [
    *[
        "20%#-0%-%#",
        "1#.0%.19##",
        "1#/0%/20%#",
        "20%#-0%-1# 1#:%#:%#",
        "1#:%#:%#",
        "19##-20%#",
    ],
    *[
        "%.##.####",
        "978-%-##-######-#",
        "%## ### ###",
        "%######.##",
        "%.########",
        "$ (at) %.##",
    ],
    *[
        "## ## ### # ##",
        "### #### ## ### ###",
        "19## 20## 19## 20##",
        "^^##############",
    ],
    *[
        "%######",
        "%########",
        "%#########",
        "%###########",
        "################",
        "^^-#######",
    ],
    *[
        "~" * 32,
        "~" * 40,
        "~" * 64,
        "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~",
        "$_$_$_#",
        "$/$/$##",
    ],
    *["$$", "https://$.org/$", "$.$()", "~~:~~:~~"],
]

_PROSE_TEMPLATES = [
    "{cue} {value}",
    "{cue}: {value}",
    "{cue} is {value}",
    "{cue} no. {value}",
]
_ASSIGNMENT_TEMPLATES = [
    '{cue} = "{value}"',
    "{cue}={value}",
    '"{cue}": "{value}"',
    "my_{cue}: {value}",
]


def generate_synthetic_examples(
    count: int = 4000, seed: int = 0
) -> Iterator[tuple[str, list[Span]]]:
    """Yield sentences with their PII spans. Output is deterministic for a given seed."""
    rng = random.Random(seed)
    for _ in range(count):
        text, spans = _generate_filler(rng, 6), []
        for _ in range(rng.randint(1, 2)):
            kind, prefix, value, suffix = _generate_mention(rng)
            text += prefix
            if kind:
                spans.append(Span(kind, len(text), len(text) + len(value)))
            text += (
                value
                + suffix
                + rng.choice([" ", " ", " ", ", ", "\n"])
                + _generate_filler(rng, 3)
            )
        yield text, spans


def _generate_mention(rng: random.Random) -> tuple[str | None, str, str, str]:
    """Return a random ``(kind, prefix, value, suffix)``, where ``kind`` is None for non-PII."""
    formats = rng.choice([_UNAMBIGUOUS_FORMATS, _CONTEXT_DEPENDENT_FORMATS, None, None])
    kind = rng.choice(list(formats)) if formats else None
    value_format = rng.choice(formats[kind] if formats else _NON_PII_FORMATS)
    value = _fill_placeholders(rng, value_format)
    while not _checksum_matches_label(
        kind, value, evident=formats is _UNAMBIGUOUS_FORMATS
    ):
        value = _fill_placeholders(rng, value_format)
    if formats is not _CONTEXT_DEPENDENT_FORMATS and rng.random() < 0.6:
        return kind, "", value, ""
    keyword = rng.choice((PII_KEYWORDS[kind] if kind else NON_PII_KEYWORDS).split())
    template = rng.choice(
        _ASSIGNMENT_TEMPLATES
        if kind == "secret"
        else _PROSE_TEMPLATES + _ASSIGNMENT_TEMPLATES
    )
    if not kind and rng.random() < 0.3:
        keyword = _word(rng)
    prefix, suffix = template.replace("{cue}", keyword).split("{value}")
    return kind, prefix, value, suffix


def _checksum_matches_label(kind: str | None, value: str, evident: bool) -> bool:
    digits = "".join(filter(str.isdigit, value))
    if kind == "iban":
        return iban_remainder(value) == 1
    if kind == "card" and evident:
        return passes_luhn(digits)
    return bool(kind) or len(digits) < 13 or not passes_luhn(digits)


def _fill_placeholders(rng: random.Random, value_format: str) -> str:
    return "".join(
        _word(rng) if c == "$" else rng.choice(_PLACEHOLDER_CHARSETS.get(c, c))
        for c in value_format
    )


def _word(rng: random.Random) -> str:
    return "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 9)))


def _generate_filler(rng: random.Random, max_words: int) -> str:
    return "".join(f"{_word(rng)} " for _ in range(rng.randint(0, max_words)))
