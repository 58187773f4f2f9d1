"""Small text expressions shared by the document, prompt and ticket jobs."""

from __future__ import annotations

from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    contains,
    lit,
    lower,
    regexp_extract_all,
    regexp_replace,
)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only Unicode whitespace."""
    return ~null_to_empty(text).rlike(r"(?U)\S")


def words(text: Column | str) -> Column:
    """Split text into words on Unicode whitespace."""
    return regexp_extract_all(text, lit(r"(?U)\S+"), 0)


def contains_ignoring_case(text: Column | str, substring: Column | str) -> Column:
    """Check for a literal substring after lowercasing both inputs; false if either is null."""
    return coalesce(contains(lower(text), lower(substring)), lit(False))


def render(template: str, **values: Column) -> Column:
    """Render a ``str.format`` style template. Fields not in ``values`` resolve to columns."""
    parts = []
    for literal, field, _, _ in Formatter().parse(template):
        if literal:
            parts.append(lit(literal))
        if field is not None:
            value = values[field] if field in values else col(field)
            parts.append(value.cast("string"))
    return concat(*parts)


def mask(text: Column | str) -> Column:
    """Mask a value, preserving its format: uppercase becomes X, lowercase x and digits n.

    Spark's built-in ``mask`` skips letters and digits outside the Basic Multilingual Plane.
    """
    for category, mask_char in ((r"\p{Lu}", "X"), (r"\p{Ll}", "x"), (r"\p{Nd}", "n")):
        text = regexp_replace(text, category, mask_char)
    return text
