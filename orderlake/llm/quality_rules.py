"""Heuristic quality filtering: a table of thresholds, compiled into one Spark projection.

Only built-in functions are used. There is no shuffle, and no text leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    rtrim,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from orderlake.functions.json_fields import bind_once
from orderlake.llm.corpus import text_or_empty

_SPACE = r"[\x20\x09-\x0D]"
_NOT_SPACE = r"[^\x20\x09-\x0D]"
_SYMBOLS = "#*$%&|<>"
_REPEAT_WINDOW = 3
_POSITION_BITS = 31

#: The most common function words in each language.
STOP_WORDS = {
    "de": "der die das den dem des ein eine und in zu von mit ist nicht auf für im sich auch",
    "en": "the a an and or of to in on at by for from with as is are was be have that this it",
    "es": "el la los las un una y de del en a al por para con que no se su es lo como",
    "fr": "le la les un une et de des du en à au dans sur par pour avec que qui pas est elle",
}

#: Ratios available to rules, as (numerator, denominator) count names.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "capital_share": ("n_capitals", "word_chars"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds on a count or on one of the ``RATIOS``. A null measure passes."""

    name: str
    measure: str
    least: float | None = None
    most: float | None = None

    def broken(self, counts: Column) -> Column:
        """Return a boolean column that is true when the measure is out of bounds."""
        if self.measure in RATIOS:
            value = try_divide(*(counts[name] for name in RATIOS[self.measure]))
        else:
            value = counts[self.measure]
        return coalesce(
            (value < lit(self.least)) | (value > lit(self.most)), lit(False)
        )


#: Minimum requirements for any training text.
BASE_RULES = (
    QualityRule("too_short", "n_words", least=50),
    QualityRule("repetitive", "repeated_word_share", most=0.5),
)

DEFAULT_RULES = (
    *BASE_RULES,
    QualityRule("odd_word_length", "mean_word_length", least=3, most=12),
    QualityRule("many_symbols", "symbols_per_word", most=0.1),
    QualityRule("few_stop_words", "stop_word_share", least=0.02),
    QualityRule("shouting", "capital_share", most=0.4),
    QualityRule("duplicate_lines", "duplicate_line_share", most=0.5),
    QualityRule("mostly_bullets", "bullet_line_share", most=0.9),
    QualityRule("cut_off_lines", "ellipsis_line_share", most=0.3),
)


def with_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Add a ``quality`` struct with the fields ``counts``, ``broken_rules`` and ``kept``.

    Rows are evaluated independently, including duplicates and rows without an id. Null or blank
    text has zero counts and null ratios, so it fails only the length rule. Stop words from all
    configured languages are counted; the count is null if the optional ``lang`` column holds any
    other language. An existing ``quality`` column is replaced; all others are kept.
    """
    return docs.withColumn("quality", _evaluate_rules(docs, rules, stop_words))


def keep_good(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Mapping[str, str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass every rule, unchanged. See :func:`with_quality`."""
    return docs.filter(_evaluate_rules(docs, rules, stop_words)["kept"])


def _evaluate_rules(
    docs: DataFrame, rules: Sequence[QualityRule], stop_words: Mapping[str, str]
) -> Column:
    """Build the quality struct, binding expensive values so no filter or lambda recomputes them."""
    lang = col("lang").cast("string") if "lang" in docs.columns else lit(None)
    should_count_stop_words = lang.isNull() | lang.isin(*stop_words)
    all_stop_words = sorted(
        {word for line in stop_words.values() for word in line.split()}
    )
    text = text_or_empty()
    all_words = array_remove(split(text, _SPACE), "")
    non_blank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(_NOT_SPACE))

    def compute_counts(words: Column, lines: Column) -> Column:
        def count_matching_lines(pattern: str) -> Column:
            return size(F.filter(lines, lambda line: line.rlike(pattern)))

        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit(f"[{_SYMBOLS}]")),
            "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
            "n_stop_words": when(
                should_count_stop_words, _count_matching_words(words, all_stop_words)
            ),
            "n_repeat_words": _words_in_repeated_windows(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": count_matching_lines(r"^\s*+[-*•‣◦]\s"),
            "n_ellipsis_lines": size(F.filter(lines, _ends_with_ellipsis)),
        }
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    def apply_rules(counts: Column) -> Column:
        rule_names = array(*(when(rule.broken(counts), rule.name) for rule in rules))
        broken_rules = F.filter(
            rule_names.cast("array<string>"), lambda name: name.isNotNull()
        )
        return struct(
            counts.alias("counts"),
            broken_rules.alias("broken_rules"),
            (size(broken_rules) == 0).alias("kept"),
        )

    words_and_lines = array(all_words, non_blank_lines)
    return bind_once(
        bind_once(words_and_lines, lambda pair: compute_counts(pair[0], pair[1])),
        apply_rules,
    )


def _count_matching_words(words: Column, target_words: Sequence[str]) -> Column:
    case_variants = [*target_words, *map(str.capitalize, target_words)]
    return size(F.filter(words, lambda word: word.isin(case_variants)))


def _ends_with_ellipsis(line: Column) -> Column:
    trimmed = rtrim(line, lit(" \t\r"))
    return trimmed.endswith("...") | trimmed.endswith("…")


def _words_in_repeated_windows(words: Column) -> Column:
    """Count the words covered by repeated n-grams, sorting to find duplicates in O(n log n).

    N-grams are first sorted as packed integers, with a hash in the high bits and the position in
    the low bits. Only the few that share a hash are expanded to strings and sorted again, so the
    count is exact despite hash collisions.
    """

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + i] if i else words[start] for i in range(_REPEAT_WINDOW)]

    def pack_ngram(start: Column) -> Column:
        return shiftleft(xxhash64(*get_ngram(start)), _POSITION_BITS).bitwiseOR(start)

    def unpack_ngram(packed: Column) -> Column:
        start = packed.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("content"), start.alias("start")
        )

    def get_word_positions(ngram: Column) -> Column:
        return array(*(ngram["start"] + i for i in range(_REPEAT_WINDOW)))

    packed_ngrams = transform(
        sequence(lit(0), size(words) - _REPEAT_WINDOW), pack_ngram
    )
    candidates = _filter_to_duplicate_keys(
        packed_ngrams, lambda packed: shiftright(packed, _POSITION_BITS)
    )
    duplicates = _filter_to_duplicate_keys(
        transform(candidates, unpack_ngram), lambda ngram: ngram["content"]
    )
    covered_count = size(
        array_distinct(flatten(transform(duplicates, get_word_positions)))
    )
    return when(size(words) > _REPEAT_WINDOW, covered_count).otherwise(0)


def _filter_to_duplicate_keys(items: Column, key: Callable[[Column], Column]) -> Column:
    """Return the items whose key occurs more than once. The key must prefix their sort order."""

    def keep_duplicates(sorted_items: Column) -> Column:
        def is_duplicate(item: Column, i: Column) -> Column:
            prev_item = get(sorted_items, i - 1)
            next_item = get(sorted_items, i + 1)
            return (key(item) == key(prev_item)) | (key(item) == key(next_item))

        return F.filter(sorted_items, is_duplicate)

    return bind_once(sort_array(items), keep_duplicates)
