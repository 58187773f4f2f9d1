"""The corpus operators with their production parameters, as functions of ``(spark, data_dir)``.

Long outputs are reported as digests so that runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    arrays_overlap,
    btrim,
    col,
    concat_ws,
    crc32,
    length,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from orderlake.llm import (
    byte_dedup,
    chat,
    decontamination,
    html_text,
    jaccard,
    licenses,
    packing,
    pii,
    quality_rules,
    substring_dedup,
)
from orderlake.llm.pii_candidates import STRICT_KINDS
from orderlake.llm.shingles import SimilarityConfig
from orderlake.llm.spans import total_length
from orderlake.llm.tokenizing import CachingWordEncoder
from orderlake.sources.inputs import ensure_parallelism

TOKENIZER_FILE = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` with enough partitions to use all cores."""
    return ensure_parallelism(spark.read.parquet(f"{data_dir}/{name}.parquet"))


def pack_for_training(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack documents into 4,096-token sequences. ``tokenizer_dir`` defaults to $TOKENIZER_DIR."""
    vocab_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    packed_df = packing.pack(docs, CachingWordEncoder(vocab_path), END_OF_DOCUMENT_ID)
    checksum = crc32("ids").alias("ids_crc32")
    return packed_df.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return pack_for_training(read_table(spark, data_dir, "documents")).drop("ids")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document covered by 10-grams from benchmark items."""
    contamination_df = decontamination.detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        total_length(col("spans")).alias("n_hit"),
        _array_size("item_ids").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (size("spans") > 0).alias("contaminated"),
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's main counts, failed quality rules, and whether it is kept."""
    quality_df = quality_rules.with_quality(read_table(spark, data_dir, "documents"))
    count_fields = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    base_rules = lit([rule.name for rule in quality_rules.BASE_RULES])
    return quality_df.select(
        "doc_id",
        *(f"quality.counts.{name}" for name in count_fields),
        arrays_overlap("quality.broken_rules", base_rules).alias("base_failed"),
        "quality.kept",
        array_join("quality.broken_rules", ",").alias("broken_rules"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of every web page."""
    pages = html_text.with_visible_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def repeated_word_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the words removed per document by deduplicating repeated 35-word spans."""
    deduped_df = substring_dedup.remove_repeated_spans(
        read_table(spark, data_dir, "documents")
    )
    normalized_text = btrim(
        regexp_replace("text", r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]", " ")
    )
    return deduped_df.select(
        "doc_id",
        "n_words",
        total_length(col("spans")).alias("n_removed"),
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def repeated_byte_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the bytes removed per document by dropping previously seen 100-byte substrings."""
    deduped_df = byte_dedup.remove_repeated_bytes(
        read_table(spark, data_dir, "documents")
    )
    return deduped_df.select(
        "doc_id",
        "n_bytes",
        total_length(col("spans")).alias("n_removed"),
        _array_size("spans").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's detected licenses, with their positions and wording diffs as JSON."""
    licenses_df = licenses.with_licenses(read_table(spark, data_dir, "documents"))
    license_ids = array_join(sort_array(array_distinct("licenses.license_id")), ",")
    return licenses_df.select(
        "doc_id",
        _array_size("licenses").alias("n_findings"),
        license_ids.alias("license_ids"),
        to_json("licenses").alias("findings"),
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents linked by a Jaccard similarity of at least 0.85 over four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard.cluster_similar_docs(docs, SimilarityConfig(words=4, percent=85))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's strict PII match counts by kind, and all spans to redact."""
    pii_df = pii.with_pii_spans(read_table(spark, data_dir, "documents"))
    strict_spans = F.filter("personal_data", lambda span: span["strict"])

    def count_strict_spans(kind: str) -> Column:
        return _array_size(
            F.filter(strict_spans, lambda span: span["kind"] == kind)
        ).alias(f"n_{kind}")

    def serialize_spans(spans: Column | str) -> Column:
        span_strings = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(span_strings, ",")

    return pii_df.select(
        "doc_id",
        *map(count_strict_spans, STRICT_KINDS),
        sha2(serialize_spans(strict_spans), 256).alias("base_sha256"),
        serialize_spans("personal_data").alias("spans"),
    )


def chat_round_trip(conversations: DataFrame) -> DataFrame:
    """Format each conversation, parse it back, and report counts and digests of the result."""
    parsed_df = chat.parse_formatted_turns(chat.format_threads(conversations))
    turn_strings = transform(
        "turns", lambda turn: concat_ws("\n", turn.role, turn.text, lit(""))
    )
    return parsed_df.select(
        col("tree_id").alias("conv_id"),
        _array_size("turns").alias("n_turns"),
        sha2(array_join(turn_strings, ""), 256).alias("turns_sha256"),
        length("loss_text").cast("long").alias("loss_chars"),
        sha2("loss_text", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def _array_size(items: Column | str) -> Column:
    return size(items).cast("long")
