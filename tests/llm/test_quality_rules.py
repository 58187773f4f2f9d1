import random
from collections import Counter

from orderlake.llm.quality_rules import QualityRule, keep_good, with_quality
from tests.llm import corpora

VALID_TEXT = "\n".join(
    f"The item{i} of the list{i} is part{i} and parcel{i}." for i in range(12)
)


def brute_force_counts(text):
    words = tuple(word.decode() for word in text.encode().split())
    lines = [line for line in text.split("\n") if line.encode().split()]
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text),
        "n_dup_lines": len(lines) - len(set(lines)),
        "n_repeat_words": len(
            {
                i + j
                for i, trigram in enumerate(trigrams)
                if counts[trigram] > 1
                for j in range(3)
            }
        ),
    }


def test_counts_match_brute_force_for_every_row(spark):
    rng = random.Random(7)
    noise = ["".join(rng.choices("ab  \n\r\v#|😀", k=size)) for size in range(80)]
    texts = [*corpora.generate_repetitive_texts(), *noise, "a a a", "a a a a"]
    _, docs = corpora.make_edge_case_corpus(spark, texts)
    rows = with_quality(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        expected = brute_force_counts(row.text or "")
        assert {name: row.quality.counts[name] for name in expected} == expected


def test_hash_collisions_are_not_counted_as_repeats(spark):
    # Enough distinct trigrams to produce about 20 collisions in the 33-bit hash.
    docs = spark.createDataFrame([(" ".join(map(str, range(600_000))),)], "text string")
    assert with_quality(docs).select("quality.counts.n_repeat_words").first()[0] == 0


def test_each_quality_issue_triggers_only_its_rule(spark):
    # Synthetic low-quality documents, derived from one valid text.
    expected = {
        (VALID_TEXT, "en"): [],
        (None, None): ["too_short"],
        (f"{VALID_TEXT} {VALID_TEXT}".replace("\n", " "), "en"): ["repetitive"],
        (VALID_TEXT.replace("item", "item" * 30), "en"): ["odd_word_length"],
        (VALID_TEXT.replace("item", "##"), "en"): ["many_symbols"],
        (VALID_TEXT.replace(" ", "x "), None): ["few_stop_words"],
        (VALID_TEXT.replace(" ", "x "), "fi"): [],
        (VALID_TEXT.upper().replace("THE", "the"), "en"): ["shouting"],
        (VALID_TEXT + "\nmenu" * 20, "en"): ["duplicate_lines"],
        (VALID_TEXT.replace("The", "- The"), "en"): ["mostly_bullets"],
        (VALID_TEXT.replace(".", "... "), "en"): ["cut_off_lines"],
    }
    docs = spark.createDataFrame(list(expected), "text string, lang string")
    assert {
        row[:2]: row.quality.broken_rules for row in with_quality(docs).collect()
    } == expected


def test_thresholds_are_inclusive_and_valid_rows_are_unchanged(spark):
    _, docs = corpora.make_edge_case_corpus(spark, ["a", "a b", "a b c", "a b c d"])
    valid_df = keep_good(docs, [QualityRule("length", "n_words", least=2, most=3)])
    assert valid_df.collect() == [
        row for row in docs.collect() if len((row.text or "").split()) in (2, 3)
    ]


def test_plan_is_single_projection_without_shuffle_or_python_udf(spark):
    quality_df = with_quality(corpora.make_empty_documents(spark))
    plan = quality_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.count("Project") == 1
        and "Exchange" not in plan
        and "EvalPython" not in plan
    )
    assert quality_df.collect() == []
