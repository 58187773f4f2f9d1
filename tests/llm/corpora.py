"""Small synthetic corpora covering the edge cases that every corpus operator must handle."""

import os
import random

DOCUMENT_SCHEMA = "doc_id long, text string"

#: Input columns that collide with the operators' internal column names and must not affect results.
CONFLICTING_COLUMNS = [
    "start",
    "end",
    "spans",
    "size",
    "count",
    "row",
    "node",
    "block",
    "quality",
    "_rank",
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "One",
    "naïve 😀 日本語 x\x1cy",
    "a\x00b c",
]


def get_vocabulary_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_text(rng: random.Random, n_words: int, vocabulary: int = 5000) -> str:
    stems = ["wör", "Ab", "the_rather_long_stem_of_a_made_up_word", "lengthier"]
    word_ids = (rng.randrange(vocabulary) for _ in range(n_words))
    return " ".join(f"{stems[word_id % 4]}{word_id}" for word_id in word_ids)


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split(" ")
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"new{rng.randrange(10**9)}"
    return " ".join(words)


def generate_repetitive_texts(seed: int = 1) -> list[str | None]:
    """Generate exact and near duplicates, a frequent passage, repetitive texts and a very long text."""
    rng = random.Random(seed)
    original = generate_text(rng, 120)
    shared_passage = generate_text(rng, 45)
    long_text = generate_text(rng, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        original,
        original,
        original.replace(" ", " \n\t"),
    ]
    texts += [apply_random_edits(rng, original, 2) for _ in range(30)]
    texts += [
        f"{generate_text(rng, 20)} {shared_passage}\n{generate_text(rng, 20)}"
        for _ in range(60)
    ]
    texts += texts[-5:]
    texts += [generate_text(rng, rng.randrange(300), vocabulary=2) for _ in range(8)]
    texts += [
        "é" * 3000,
        "ha " * 2000,
        "x" * 101,
        "y" * 100,
        long_text,
        long_text[50_000:90_000],
    ]
    rng.shuffle(texts)
    return texts


def make_edge_case_corpus(spark, texts):
    """Return the texts by ID and a DataFrame with conflicting columns, duplicate IDs and a null ID."""
    texts_by_id = {3 * i - 10: text for i, text in enumerate(texts)}
    rows = [
        *texts_by_id.items(),
        *list(texts_by_id.items())[:3],
        (max(texts_by_id), None),
        (None, "no id"),
    ]
    df = spark.createDataFrame(rows, DOCUMENT_SCHEMA)
    conflicting_exprs = (f"'x' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return {doc_id: text or "" for doc_id, text in texts_by_id.items()}, df.selectExpr(
        "*", *conflicting_exprs
    )


def make_empty_documents(spark):
    return spark.createDataFrame([], DOCUMENT_SCHEMA)


def collect_by_doc_id(df) -> dict:
    rows = df.collect()
    assert len({row.doc_id for row in rows}) == len(rows)
    return {row.doc_id: row for row in rows}


def find_contiguous_ranges(positions: set[int]) -> list[tuple[int, int]]:
    """Return the maximal runs of consecutive positions as half-open ``(start, end)`` ranges."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )
