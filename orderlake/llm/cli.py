"""Apply one corpus operator to a Parquet table, and write its full result to a new folder."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame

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
from orderlake.llm.shingles import SimilarityConfig
from orderlake.llm.tokenizing import TextEncoder
from orderlake.session import build_session
from orderlake.sources.inputs import ensure_parallelism


def main(argv: Sequence[str] | None = None) -> None:
    """Run the job selected on the command line. Fails if the output directory already exists."""
    options = vars(_build_parser().parse_args(argv))
    job, input_path, output_path = (
        options.pop(name) for name in ("job", "input", "output")
    )
    input_df = ensure_parallelism(
        build_session("orderlake corpus").read.parquet(input_path)
    )
    job(input_df, **options).write.parquet(output_path)


def _redact(docs: DataFrame, labelled: str) -> DataFrame:
    detector = None
    if labelled:
        detector = pii.fit_detector(
            pii.sample_examples(docs.sparkSession.read.parquet(labelled))
        )
    return docs.withColumn("text", pii.redact_pii("text", detector))


def _decontaminate(docs: DataFrame, benchmark: str, window: int) -> DataFrame:
    benchmark_df = docs.sparkSession.read.parquet(benchmark)
    return decontamination.drop_contaminated(docs, benchmark_df, window)


def _drop_near_duplicates(docs: DataFrame, words: int, percent: int) -> DataFrame:
    return jaccard.drop_near_copies(docs, SimilarityConfig(words, percent))


def _count_similar_pairs(docs: DataFrame, words: int, percent: int) -> DataFrame:
    return jaccard.similarity_join(docs, SimilarityConfig(words, percent)).link_counts()


def _pack(
    docs: DataFrame, tokenizer: str, end_id: int, pad_id: int, capacity: int
) -> DataFrame:
    packed_df = packing.pack(
        docs, TextEncoder(tokenizer), end_id, packing.PackingCosts(capacity)
    )
    return packing.build_padded_sequences(packed_df, capacity, pad_id)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("python -m orderlake.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="job")

    def add_job(name: str, job, description: str, **options) -> None:
        """Register a subcommand. Each option maps to its default, or to its type if required."""
        subparser = subparsers.add_parser(
            name, help=description, description=description
        )
        subparser.set_defaults(job=job)
        for option, default in {"input": str, "output": str, **options}.items():
            flag = f"--{option.replace('_', '-')}"
            if isinstance(default, type):
                subparser.add_argument(flag, type=default, required=True)
            else:
                help_text = f"default: {default or 'none'}"
                subparser.add_argument(
                    flag, type=type(default), default=default, help=help_text
                )

    similarity_options = {
        "words": SimilarityConfig.words,
        "percent": SimilarityConfig.percent,
    }
    add_job(
        "extract-text",
        html_text.with_visible_text,
        "Add the visible text of each page's html.",
    )
    add_job(
        "filter-quality",
        quality_rules.keep_good,
        "Keep the documents that break no rule.",
    )
    add_job(
        "scan-licenses",
        licenses.with_licenses,
        "Add the licenses that each document states.",
    )
    add_job("redact", _redact, "Replace personal data by placeholders.", labelled="")
    add_job(
        "decontaminate",
        _decontaminate,
        "Drop the documents that hold a passage of a benchmark.",
        benchmark=str,
        window=decontamination.WINDOW_WORDS,
    )
    add_job(
        "drop-near-copies",
        _drop_near_duplicates,
        "Keep one document of each group.",
        **similarity_options,
    )
    add_job(
        "count-links",
        _count_similar_pairs,
        "Count the documents similar to each.",
        **similarity_options,
    )
    add_job(
        "remove-repeated-words",
        substring_dedup.remove_repeated_spans,
        "Remove every occurrence of long word sequences that repeat.",
        min_words=substring_dedup.MIN_WORDS,
    )
    add_job(
        "remove-repeated-bytes",
        byte_dedup.remove_repeated_bytes,
        "Remove all but the first occurrence of long byte strings.",
        min_bytes=byte_dedup.MIN_BYTES,
    )
    add_job(
        "format-threads",
        chat.format_threads,
        "Write conversations as text with a loss mask.",
    )
    add_job(
        "format-trees",
        chat.format_reply_trees,
        "Format each tree's best branches.",
        per_tree=1,
    )
    add_job(
        "pack",
        _pack,
        "Tokenize documents into padded training sequences.",
        tokenizer=str,
        end_id=int,
        pad_id=int,
        capacity=packing.PackingCosts.capacity,
    )
    return parser
