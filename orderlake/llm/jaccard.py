"""An exact n-gram Jaccard self-join with multiple-global-order filtering (Rong et al., 2013).

Candidate pairs share a prefix token under a rare-first shingle ordering. They are verified only if
they also share one under a common-first ordering and one under a shuffled ordering.

Identical sets are deduplicated to one representative before the join. Clustering avoids enumerating
all pairs: in each token bucket, a few probes are compared with the other members and then removed.
Each iteration uses more probes but skips pairs that are already connected, until every bucket lies
in one component. A cluster of near-duplicates thus costs only a few comparisons per member.
"""

from __future__ import annotations

import functools
import math
import operator
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_intersect,
    bit_count,
    ceil,
    coalesce,
    col,
    concat,
    count,
    element_at,
    explode,
    expr,
    floor,
    greatest,
    lag,
    least,
    lit,
    log,
    pmod,
    posexplode,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from orderlake.llm import fingerprints, shingles
from orderlake.llm.components import connected_components
from orderlake.llm.corpus import (
    skew_join_aggregate,
    short_lived_shuffles,
    select_doc_texts,
    exclude_doc_ids,
)
from orderlake.llm.shingles import SimilarityConfig
from orderlake.operators.joins import lookup_join
from orderlake.scratch import materialize, staged
from orderlake.sources.inputs import create_empty_df

_SECONDARY_ORDERINGS = ("common_first", "shuffled")
_INITIAL_PROBES = 4
_PROBE_GROWTH = 16
_MEMBERS_PER_SALT = 512


class SimilarityJoinResult(NamedTuple):
    """The result of a similarity self-join, with identical sets grouped into equivalence classes.

    ``members`` maps each ``doc_id`` to its ``n_shingles`` and ``class_id``, the smallest id in its
    class. ``pairs`` has one row per pair of similar classes (``left`` < ``right``), with their
    intersection size ``n_shared`` and union size ``n_union``.
    """

    members: DataFrame
    pairs: DataFrame

    def link_counts(self) -> DataFrame:
        """Return ``members`` with ``n_links``, the number of other documents similar to each."""
        class_sizes = materialize(self.members.groupBy("class_id").count())
        edges = self.pairs.select("left", "right").union(
            self.pairs.select("right", "left")
        )
        neighbor_sizes = (
            edges.toDF("own", "class_id")
            .join(class_sizes, "class_id")
            .select("own", "count")
        )
        partial_counts = class_sizes.withColumn("count", col("count") - 1).union(
            neighbor_sizes
        )
        totals = partial_counts.groupBy("class_id").agg(F.sum("count").alias("n_links"))
        with_counts = skew_join_aggregate(self.members, totals, "class_id")
        return with_counts.select(*self.members.columns, "n_links")


def similarity_join(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarityJoinResult:
    """Find all similar document pairs, using the matching rules of :func:`cluster_similar_docs`.

    Exact duplicates add no pairs, but ``n`` distinct, mutually similar texts produce
    ``n * (n - 1) / 2``. If only clusters are needed, :func:`cluster_similar_docs` avoids that cost.
    """
    texts = select_doc_texts(docs)
    with _build_index(texts, similarity) as (profiles, members, postings):
        num_salts = ceil(count("*") / _MEMBERS_PER_SALT).alias("salts")
        buckets = skew_join_aggregate(
            postings, postings.groupBy("token").agg(num_salts), "token"
        )
        all_probes = buckets.withColumns({"root": col("node"), "probe": lit(True)})
        pairs = materialize(_generate_candidate_pairs(all_probes, similarity))
        pairs = materialize(
            _apply_secondary_prefix_filters(pairs, profiles, similarity)
        )
        pairs = materialize(_verified(pairs, texts, similarity))
    return SimilarityJoinResult(members.toDF("doc_id", "n_shingles", "class_id"), pairs)


def cluster_similar_docs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``n_shingles`` and ``component_id`` (the cluster's smallest id) for each ``doc_id``.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer words than a shingle
    counts as one shingle. A null or blank text has no shingles and matches nothing, not even its
    duplicates. See :mod:`~orderlake.llm.corpus` for how irregular rows are handled.
    """
    texts = select_doc_texts(docs)
    with _build_index(texts, similarity) as (profiles, members, postings):
        roots = _find_components(postings, profiles, texts, similarity)
    return members.join(roots, "node", "left").select(
        "doc_id",
        col("size").alias("n_shingles"),
        coalesce("root", "node").alias("component_id"),
    )


def drop_near_copies(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the full row with the smallest id in each :func:`cluster_similar_docs` cluster."""
    return exclude_doc_ids(
        docs, cluster_similar_docs(docs, similarity).filter("component_id != doc_id")
    )


@contextmanager
def _build_index(
    texts: DataFrame, similarity: SimilarityConfig
) -> Iterator[tuple[DataFrame, ...]]:
    """Yield profiles (valid only inside the context), set representatives and their postings."""
    with (
        short_lived_shuffles(texts.sparkSession),
        staged(shingles.build_profiles(texts, similarity)) as profiles,
    ):
        members = materialize(_with_representatives(profiles))
        duplicate_ids = members.filter("node != doc_id").select("doc_id")
        postings = _build_shared_postings(
            lookup_join(profiles, duplicate_ids, ["doc_id"], "anti"), similarity
        )
        yield profiles, members, materialize(postings)


def _with_representatives(profiles: DataFrame) -> DataFrame:
    representatives = profiles.groupBy("digest").agg(F.min("doc_id").alias("first"))
    node = when(col("size") > 0, col("first")).otherwise(col("doc_id"))
    return skew_join_aggregate(profiles, representatives, "digest").select(
        "doc_id", "size", node.alias("node")
    )


def _build_shared_postings(
    profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Build postings for the prefix tokens shared by sets of similar size.

    Each posting has the token's position (``place``) and the previous retained token (``before``).
    Size classes are wide enough that similar sets fall in the same or adjacent classes. Each
    token's classes are tracked in a circular 64-bit mask.
    """
    size_class = floor(log("size") / math.log(101 / similarity.percent)).alias(
        "size_class"
    )
    tokens = posexplode("rare_first").alias("place", "token")
    postings = profiles.select(col("doc_id").alias("node"), size_class, tokens)
    shared_tokens = (
        postings.groupBy("token")
        .agg(
            count("*").alias("sets"),
            expr("bit_or(1L << int(size_class % 64)) AS classes"),
        )
        .filter(
            "sets > bit_count(classes) OR (classes & (classes << 1 | classes >>> 63)) != 0"
        )
    )
    shared_postings = skew_join_aggregate(
        postings.drop("size_class"), shared_tokens.select("token"), "token"
    )
    set_stats = profiles.select(col("doc_id").alias("node"), "size", "parity")
    previous_token = lag("token").over(Window.partitionBy("node").orderBy("place"))
    return shared_postings.join(set_stats, "node").withColumn("before", previous_token)


def _find_components(
    postings: DataFrame,
    profiles: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    """Return the component root of each representative that is connected to a smaller id."""
    roots = create_empty_df(postings.sparkSession, "node long, root long")
    probes = _INITIAL_PROBES
    while True:
        buckets = materialize(_find_unresolved_buckets(postings, roots, probes))
        pairs = materialize(_generate_candidate_pairs(buckets, similarity))
        if not pairs.isEmpty():
            pairs = materialize(
                _apply_secondary_prefix_filters(pairs, profiles, similarity)
            )
            edges = _verified(pairs, texts, similarity).select("left", "right")
            roots = connected_components(edges.union(roots))
        postings = buckets.filter(~col("probe") & (col("outsiders") > probes))
        postings = postings.select("node", "token", "place", "before", "size", "parity")
        if postings.isEmpty():
            return roots
        probes *= _PROBE_GROWTH


def _find_unresolved_buckets(
    postings: DataFrame, roots: DataFrame, probes: int
) -> DataFrame:
    """Return postings of tokens that span components, flagging about ``probes`` per bucket.

    Only members outside a bucket's largest component (``outsiders``) need to probe. Sampling is by
    id hash, so a cluster's many buckets pick the same probes. The member with the lowest hash is
    always sampled, as are all outsiders if there are few enough.
    """
    sample_key = pmod(xxhash64("node", lit(probes)), lit(1 << 40)) / (1 << 40)
    with_roots = postings.join(roots, "node", "left").withColumn(
        "root", coalesce("root", "node")
    )
    bucket_stats = (
        with_roots.groupBy("token", "root")
        .agg(count("*").alias("count"), F.min(sample_key).alias("lowest"))
        .groupBy("token")
        .agg(
            F.min("lowest").alias("lowest"),
            ceil(F.sum("count") / _MEMBERS_PER_SALT).alias("salts"),
            (F.sum("count") - F.max("count")).alias("outsiders"),
            F.max(struct("count", "root"))["root"].alias("largest"),
        )
        .filter("outsiders > 0")
    )
    is_sampled = (col("root") != col("largest")) & (
        sample_key * col("outsiders") < probes
    )
    is_probe = is_sampled | (sample_key == col("lowest"))
    flagged = skew_join_aggregate(with_roots, bucket_stats, "token").withColumn(
        "probe", is_probe
    )
    return flagged.drop("lowest", "largest")


def _generate_candidate_pairs(
    buckets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Pair probes with bucket members from other components, pruning by distance bounds."""
    posting = struct(*buckets.columns)
    all_salts = explode(sequence(lit(0), col("salts") - 1))
    member_salt = pmod(xxhash64("node"), col("salts"))
    probes = buckets.filter("probe").select(
        "token", all_salts.alias("salt"), posting.alias("a")
    )
    members = buckets.select("token", member_salt.alias("salt"), posting.alias("b"))
    a, b = col("a"), col("b")
    # A pair is evaluated at its first shared token, so skip rows whose previous tokens also match.
    first_shared = a["before"].isNull() | ~a["before"].eqNullSafe(b["before"])
    return (
        probes.join(members, ["token", "salt"])
        .filter(
            (a["root"] != b["root"])
            & first_shared
            & _passes_distance_bounds(a, b, similarity)
        )
        .select(least(a["node"], b["node"]), greatest(a["node"], b["node"]))
        .toDF("left", "right")
        .distinct()
    )


def _passes_distance_bounds(
    a: Column, b: Column, similarity: SimilarityConfig
) -> Column:
    """Check two lower bounds on the size of the sets' symmetric difference against the threshold.

    The positional bound counts the tokens before the first shared token plus the difference in
    suffix lengths. The parity bound counts differing parity bits, as each implies an unshared token.
    """
    suffix_diff = F.abs((a["size"] - a["place"]) - (b["size"] - b["place"]))
    parity_distance = sum(
        bit_count(a["parity"][i].bitwiseXOR(b["parity"][i]))
        for i in range(shingles.PARITY_WORDS)
    )
    min_distance = greatest(a["place"] + b["place"] + suffix_diff, parity_distance)
    return _within_max_distance(min_distance, a["size"] + b["size"], similarity)


def _within_max_distance(
    distance: Column, total_size: Column, similarity: SimilarityConfig
) -> Column:
    scaled_limit = total_size * (100 - similarity.percent)
    return distance.cast("long") * (100 + similarity.percent) <= scaled_limit


def _apply_secondary_prefix_filters(
    pairs: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose prefixes also share a token under every secondary ordering.

    The prefixes reveal every unshared token in the range that both cover, so that count must also
    be within the maximum distance.
    """

    def passes_prefix_filter(ordering: str) -> Column:
        left_prefix = col(ordering)
        right_prefix = col(f"other_{ordering}")
        shared = array_intersect(left_prefix, right_prefix)
        cutoff = least(element_at(left_prefix, -1), element_at(right_prefix, -1))
        unshared = F.filter(
            array_except(concat(left_prefix, right_prefix), shared),
            lambda key: key < cutoff,
        )
        within_distance = _within_max_distance(
            size(unshared), col("size") + col("other_size"), similarity
        )
        return (size(shared) > 0) & within_distance

    pair_profiles = _join_pair_columns(
        pairs, profiles.select("doc_id", "size", *_SECONDARY_ORDERINGS)
    )
    passes_all = functools.reduce(
        operator.and_, map(passes_prefix_filter, _SECONDARY_ORDERINGS)
    )
    return pair_profiles.filter(passes_all).select("left", "right")


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Keep pairs whose full sets meet the threshold, adding ``n_shared`` and ``n_union``."""

    def compute_overlap(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in fingerprints.split_batches(batches):
            encoded = pa.concat_arrays(
                [batch["text"], batch["other_text"]]
            ).dictionary_encode()
            sets, pair_indices = similarity.sets(
                encoded.dictionary
            ), encoded.indices.to_numpy().reshape(2, -1)
            n_shared = [
                len(np.intersect1d(sets[a], sets[b], assume_unique=True))
                for a, b in pair_indices.T
            ]
            n_union = (
                np.array([len(tokens) for tokens in sets])[pair_indices].sum(axis=0)
                - n_shared
            )
            ids = {side: batch[side] for side in ("left", "right")}
            yield pa.record_batch({**ids, "n_shared": n_shared, "n_union": n_union})

    schema = "left long, right long, n_shared long, n_union long"
    overlaps = _join_pair_columns(pairs, texts).mapInArrow(compute_overlap, schema)
    return overlaps.filter(similarity.holds(col("n_shared"), col("n_union")))


def _join_pair_columns(pairs: DataFrame, docs: DataFrame) -> DataFrame:
    """Join each pair to its documents' columns, prefixing the right side's with ``other_``."""
    ids = pairs.select("left").union(pairs.select("right")).distinct().toDF("doc_id")
    paired_docs = materialize(lookup_join(docs, materialize(ids), ["doc_id"], "semi"))
    right_columns = (f"other_{name}" for name in docs.columns[1:])
    left = paired_docs.withColumnRenamed("doc_id", "left")
    right = paired_docs.toDF("right", *right_columns)
    return pairs.join(left, "left").join(right, "right")
