"""Build overlapping knowledge base chunks from authored documents and gold table summaries."""

from __future__ import annotations

import functools
from bisect import bisect_left, bisect_right
from collections.abc import Iterator, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    btrim,
    coalesce,
    col,
    length,
    lit,
    posexplode,
    replace,
    transform,
    when,
)

from orderlake.functions.money import format_money_share, format_money
from orderlake.functions.text import render

# Templates for the summary documents.
PRODUCT_TITLE = "Product: {product_name}"
PRODUCT_SUMMARY = (
    "Product: {product_name}, Revenue: ${revenue}, Units Sold: {units_sold}, "
    "Order Count: {order_count}, Region: All, Date: {event_date}"
)
CUSTOMER_TITLE = "Customer: {customer_id}"
CUSTOMER_SUMMARY = (
    "Customer ID: {customer_id}, Lifetime Value: ${lifetime_value}, "
    "Total Orders: {total_orders}, Avg Order Value: ${average}"
)

#: Chunk separators in order of preference: paragraphs, lines, words.
SEPARATORS = ("\n\n", "\n", " ")

_WHITESPACE = " \t\r\n"


def build_product_documents(
    top_products: DataFrame, template: str = PRODUCT_SUMMARY
) -> DataFrame:
    """Build a one-sentence summary document for each product and day."""
    date_str = coalesce(col("event_date").cast("string"), lit("N/A"))
    return top_products.select(
        lit("product").alias("doc_type"),
        render(PRODUCT_TITLE).alias("title"),
        render(template, revenue=format_money("revenue"), event_date=date_str).alias(
            "content"
        ),
    )


def build_customer_documents(
    customer_ltv: DataFrame, template: str = CUSTOMER_SUMMARY
) -> DataFrame:
    """Build a one-sentence summary document for each customer and region."""
    content = render(
        template,
        lifetime_value=format_money("lifetime_value"),
        average=format_money_share("lifetime_value", col("total_orders")),
    )
    return customer_ltv.select(
        lit("customer").alias("doc_type"),
        render(CUSTOMER_TITLE).alias("title"),
        content.alias("content"),
    )


def build_knowledge_chunks(
    sources: Sequence[DataFrame], size: int = 1000, overlap: int = 200
) -> DataFrame:
    """Union and chunk all documents, giving each chunk a title, a type and a readable ID.

    Duplicates are kept. ``chunk_id`` is derived from the title, so it is not unique when titles
    repeat.
    """
    documents = functools.reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), sources
    )
    id_prefix = replace(coalesce("title", lit("doc")), lit(" "), lit("_"))
    return chunk_documents(documents, size, overlap).select(
        "doc_id",
        "chunk_index",
        render("{stem}_{chunk_index}", stem=id_prefix).alias("chunk_id"),
        coalesce("title", lit("Unknown")).alias("title"),
        coalesce("doc_type", lit("general")).alias("doc_type"),
        "content",
    )


def chunk_documents(
    documents: DataFrame,
    size: int = 1000,
    overlap: int = 200,
    separators: Sequence[str] = SEPARATORS,
) -> DataFrame:
    """Explode ``content`` into indexed, trimmed, non-empty chunks without a shuffle.

    Each chunk has at most ``size`` characters, overlaps the previous one by up to ``overlap``, and
    ends at the best available separator. With no separators, chunks have a fixed width.
    """
    if not 0 <= overlap < size:
        raise ValueError(
            "The overlap must be at least 0 and smaller than the chunk size"
        )
    passthrough_cols = [name for name in documents.columns if name != "content"]
    chunks = _split_into_chunks(col("content"), size, overlap, tuple(separators))
    return documents.select(
        *passthrough_cols, posexplode(chunks).alias("chunk_index", "content")
    )


def _split_into_chunks(
    content: Column, size: int, overlap: int, separators: tuple[str, ...]
) -> Column:
    def split_batch(texts: pa.Array) -> pa.Array:
        chunk_lists = [
            (
                None
                if text is None
                else list(_iter_sliding_windows(text, size, overlap, separators))
            )
            for text in texts.to_pylist()
        ]
        return pa.array(chunk_lists, pa.list_(pa.string()))

    # Text that fits in a single chunk is not serialized to the Python worker.
    udf_chunks = arrow_udf(split_batch, "array<string>")(
        when(length(content) > size, content)
    )
    trimmed_chunks = transform(
        coalesce(udf_chunks, array(content)),
        lambda chunk: btrim(chunk, lit(_WHITESPACE)),
    )
    return F.filter(trimmed_chunks, lambda chunk: chunk != "")


def _iter_sliding_windows(
    text: str, size: int, overlap: int, separators: tuple[str, ...]
) -> Iterator[str]:
    """Yield overlapping windows, each ending at the last split boundary within ``size``."""
    boundaries = list(
        accumulate(_iter_split_lengths(text, size, separators), initial=0)
    )
    start = 0
    while True:
        end_idx = bisect_right(boundaries, start + size) - 1
        yield text[start : boundaries[end_idx]]
        if boundaries[end_idx] == len(text):
            return
        start = boundaries[
            bisect_left(
                boundaries,
                max(boundaries[end_idx] - overlap, boundaries[end_idx + 1] - size),
            )
        ]


def _iter_split_lengths(
    text: str, size: int, separators: tuple[str, ...]
) -> Iterator[int]:
    """Split oversized text and yield segment lengths, recursing only on segments over ``size``."""
    if not separators:
        yield from [1] * len(text)
        return
    *leading_parts, last_part = text.split(separators[0])
    for segment in [*(part + separators[0] for part in leading_parts), last_part]:
        if len(segment) > size:
            yield from _iter_split_lengths(segment, size, separators[1:])
        elif segment:
            yield len(segment)
