"""Compare the corpus queries with brute-force implementations on the sample tables."""

import hashlib
import struct
import zlib
from collections import Counter

import pytest
from tokenizers import Tokenizer

from orderlake.llm import queries
from orderlake.llm.pii_candidates import STRICT_KINDS
from orderlake.llm.shingles import SimilarityConfig
from tests.llm import corpora, test_decontamination
from tests.llm.test_byte_dedup import find_duplicate_bytes
from tests.llm.test_jaccard import brute_force_clusters
from tests.llm.test_pii import reference_pii_spans
from tests.llm.test_quality_rules import brute_force_counts
from tests.llm.test_substring_dedup import find_duplicate_word_positions


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


@pytest.fixture(scope="module")
def texts(spark, data_dir):
    rows = queries.read_table(spark, data_dir, "documents").collect()
    return {row.doc_id: row.text or "" for row in rows}


@pytest.fixture
def run(spark, data_dir, texts):
    def run_query(query):
        rows = corpora.collect_by_doc_id(query(spark, data_dir))
        assert rows.keys() == texts.keys()
        return rows

    return run_query


def test_packed_pieces(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(corpora.get_vocabulary_path(queries.TOKENIZER_FILE))
    ids_by_doc = {
        k: [*tokenizer.encode(t, add_special_tokens=False).ids, 2]
        for k, t in texts.items()
    }
    doc_lengths, seq_lengths = Counter(), Counter()
    for chunk in sorted(queries.packed_pieces(spark, data_dir).collect()):
        chunk_ids = ids_by_doc[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == zlib.crc32(
            struct.pack(f"<{chunk.length}I", *chunk_ids)
        )
        assert (chunk.start, chunk.offset) == (
            doc_lengths[chunk.doc_id],
            seq_lengths[chunk.sequence_id],
        )
        doc_lengths[chunk.doc_id] += chunk.length
        seq_lengths[chunk.sequence_id] += chunk.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(
        seq_lengths.values()
    ) <= 4096 and seq_lengths.total() > 0.98 * 4096 * len(seq_lengths)


def test_page_texts(spark, data_dir):
    pages = queries.read_table(spark, data_dir, "pages")
    for page in (
        queries.page_texts(spark, data_dir).join(pages, "page_id", "right").collect()
    ):
        assert "track(" not in page.text and "<p>" not in page.text
        assert f"\n{page.text}".count("\n* ") == (page.html or "").count("<li>")


def test_benchmark_contamination(spark, data_dir, run, texts):
    items = queries.read_table(spark, data_dir, "benchmark").collect()
    for doc_id, row in run(queries.benchmark_contamination).items():
        n_words, item_ids, spans = test_decontamination.brute_force_contamination(
            texts[doc_id], items
        )
        n_matched = sum(end - start for start, end in spans)
        assert row[1:] == (
            n_words,
            n_matched,
            len(item_ids),
            sha256(",".join(item_ids)),
            n_matched > 0,
        )


def test_repeated_word_spans(run, texts):
    rows = run(queries.repeated_word_spans)
    for doc_id, removed in find_duplicate_word_positions(texts, 35).items():
        words = texts[doc_id].encode().split()
        deduplicated = b" ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        assert rows[doc_id][1:] == (len(words), len(removed), sha256(deduplicated))


def test_repeated_byte_spans(run, texts):
    rows = run(queries.repeated_byte_spans)
    for doc_id, removed in find_duplicate_bytes(texts, 100).items():
        data = texts[doc_id].encode()
        deduplicated = bytes(byte for i, byte in enumerate(data) if i not in removed)
        spans = corpora.find_contiguous_ranges(removed)
        assert rows[doc_id][1:] == (
            len(data),
            len(removed),
            len(spans),
            sha256(deduplicated),
        )


def test_document_quality(spark, data_dir, run, texts):
    rows = run(queries.document_quality)
    for doc_id, row in rows.items():
        assert brute_force_counts(texts[doc_id]).items() <= row.asDict().items()
        assert row.base_failed == (
            row.n_words < 50 or 2 * row.n_repeat_words > row.n_words
        )
    labels = queries.read_table(spark, data_dir, "labels").dropna().collect()
    labelled_rows = [
        (rows[doc_id], label)
        for doc_id, label, _ in labels
        if not rows[doc_id].base_failed
    ]
    assert sum(row.kept == label for row, label in labelled_rows) > 0.98 * len(
        labelled_rows
    )


def test_document_licenses(run, texts):
    statements = {
        "Apache-2.0": "under the Apache License, Version 2.0",
        "CC-BY-NC-4.0": "under CC BY-NC 4.0",
        "GPL-3.0": "under the GNU General Public License, version 3",
        "LicenseRef-All-Rights-Reserved": "All rights reserved",
        "MIT": "under the MIT License",
    }
    for doc_id, row in run(queries.document_licenses).items():
        assert row.license_ids == ",".join(
            name for name in statements if statements[name] in texts[doc_id]
        )


def test_near_duplicate_groups(run, texts):
    assert run(queries.near_duplicate_groups) == brute_force_clusters(
        texts, SimilarityConfig(4, 85)
    )


def test_personal_data_spans(run, texts):
    for doc_id, row in run(queries.personal_data_spans).items():
        spans = reference_pii_spans(texts[doc_id])
        serialized_spans = [f"{kind}:{start}:{end}" for kind, start, end, _ in spans]
        counts = (sum(span[0] == kind for span in spans) for kind in STRICT_KINDS)
        assert row[1:6] == (*counts, sha256(",".join(serialized_spans)))
        assert set(serialized_spans) <= set(row.spans.split(","))
