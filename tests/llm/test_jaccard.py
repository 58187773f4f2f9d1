import random
from collections import Counter
from itertools import combinations, pairwise

import pytest

from orderlake.llm import jaccard
from orderlake.llm.components import connected_components
from orderlake.llm.shingles import SimilarityConfig, build_profiles
from tests.llm import corpora


def brute_force_similar_pairs(
    texts: dict, similarity: SimilarityConfig
) -> tuple[dict, dict]:
    """Return each text's shingle set and each similar pair's intersection and union sizes."""

    def get_shingles(text):
        words = tuple(text.encode().lower().split())
        size = similarity.words
        return {words[i : i + size] for i in range(max(len(words) - size + 1, 1))} - {
            ()
        }

    shingle_sets = {doc_id: get_shingles(text) for doc_id, text in texts.items()}
    pairs = {}
    for (a, left), (b, right) in combinations(shingle_sets.items(), 2):
        intersection = len(left & right)
        union = len(left) + len(right) - intersection
        if intersection and 100 * intersection >= similarity.percent * union:
            pairs[a, b] = intersection, union
    return shingle_sets, pairs


def brute_force_clusters(texts: dict, similarity: SimilarityConfig) -> dict:
    shingle_sets, pairs = brute_force_similar_pairs(texts, similarity)
    cluster_ids = {doc_id: doc_id for doc_id in texts}
    for a, b in pairs:
        low, high = sorted((cluster_ids[a], cluster_ids[b]))
        cluster_ids = {
            doc_id: low if root == high else root
            for doc_id, root in cluster_ids.items()
        }
    return {
        doc_id: (doc_id, len(shingle_sets[doc_id]), cluster_ids[doc_id])
        for doc_id in texts
    }


def make_near_threshold_texts() -> list:
    rng = random.Random(5)
    base, other, long_text = (
        corpora.generate_text(rng, size) for size in (90, 90, 20_000)
    )
    chain = [corpora.generate_text(rng, 120)]
    for _ in range(25):
        chain.append(corpora.apply_random_edits(rng, chain[-1], 2))
    texts = [
        *corpora.EDGE_CASE_TEXTS * 2,
        *chain,
        long_text,
        corpora.apply_random_edits(rng, long_text, 50),
        base.upper(),
    ]
    texts += [
        corpora.apply_random_edits(rng, base, rng.randrange(4)) for _ in range(150)
    ]
    texts += [
        corpora.apply_random_edits(rng, other, rng.randint(1, 2)) for _ in range(150)
    ]
    texts += [
        corpora.generate_text(rng, rng.randrange(40), vocabulary=2) for _ in range(60)
    ]
    # With four-word shingles, these pairs have Jaccard similarities of exactly 17/20 and 16/19.
    texts += [
        " ".join(f"{p}{i}" for i in range(n)) for p, n in zip("aabb", (23, 20, 22, 19))
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(4, 85), SimilarityConfig(5, 80)], ids=str
)
def test_clusters_match_brute_force(spark, similarity):
    texts, docs = corpora.make_edge_case_corpus(spark, make_near_threshold_texts())
    actual = corpora.collect_by_doc_id(jaccard.cluster_similar_docs(docs, similarity))
    assert actual == brute_force_clusters(texts, similarity)


def test_similarity_join_finds_all_pairs_and_deduplicates_identical_sets(
    spark, monkeypatch
):
    monkeypatch.setattr(jaccard, "_MEMBERS_PER_SALT", 16)
    texts, docs = corpora.make_edge_case_corpus(spark, make_near_threshold_texts())
    sets, pairs = brute_force_similar_pairs(texts, SimilarityConfig())
    canonical = {
        a: min(b for b in sets if sets[b] == shingles) if shingles else a
        for a, shingles in sets.items()
    }
    degrees = Counter(doc_id for pair in pairs for doc_id in pair)

    joined = jaccard.similarity_join(docs)
    assert sorted(joined.pairs.collect()) == sorted(
        (a, b, *sizes)
        for (a, b), sizes in pairs.items()
        if (canonical[a], canonical[b]) == (a, b)
    )
    assert corpora.collect_by_doc_id(joined.link_counts()) == {
        doc_id: (doc_id, len(sets[doc_id]), canonical[doc_id], degrees[doc_id])
        for doc_id in texts
    }


def test_large_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    rng = random.Random(2)
    pair_counts = []
    original_verify = jaccard._verified
    base = corpora.generate_text(rng, 150)
    rows = [(i, corpora.apply_random_edits(rng, base, i % 2), "x") for i in range(3000)]
    docs = spark.createDataFrame(
        rows, f"{corpora.DOCUMENT_SCHEMA}, component_id string"
    )

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(jaccard, "_verified", count_and_verify)
    assert jaccard.drop_near_copies(docs).collect() == rows[:1]
    assert sum(pair_counts) < 10 * len(rows)


def test_rare_prefixes_exclude_shingles_repeated_only_across_partitions(spark):
    rng = random.Random(4)
    passage = corpora.generate_text(rng, 60)
    rows = [(i, f"{passage} {corpora.generate_text(rng, 60)}") for i in range(8)]
    partitioned_docs = spark.sparkContext.parallelize(rows, len(rows)).toDF(
        corpora.DOCUMENT_SCHEMA
    )
    profiles = build_profiles(partitioned_docs, SimilarityConfig()).collect()
    assert max(Counter(key for row in profiles for key in row.rare_first).values()) == 1
    assert len({tuple(row.common_first) for row in profiles}) == 1


def test_frequency_ranking_handles_many_repeated_shingles(spark):
    def make_text(prefix, count):
        return " ".join(f"{prefix}{n}" for n in range(count))

    rows = [
        (i, f"{make_text('w', 600_000)} {make_text(prefix, 200_000)}")
        for i, prefix in enumerate("ab")
    ]
    docs = spark.createDataFrame(rows, corpora.DOCUMENT_SCHEMA).coalesce(1)
    left, right = (
        build_profiles(docs, SimilarityConfig()).select("rare_first").collect()
    )
    assert len(set(left.rare_first) & set(right.rare_first)) == 0


def test_connected_components_handles_long_chain(spark):
    nodes = random.Random(3).sample(range(1, 41), 40)
    edges = spark.createDataFrame(
        [*pairwise(nodes), (-1, -2), (77, 77)], "a long, b long"
    )
    assert dict(connected_components(edges).collect()) == {
        -1: -2,
        **dict.fromkeys(range(2, 41), 1),
    }


def test_empty_input_returns_no_rows(spark):
    assert (
        jaccard.cluster_similar_docs(corpora.make_empty_documents(spark)).collect()
        == []
    )
    assert (
        jaccard.similarity_join(corpora.make_empty_documents(spark))
        .link_counts()
        .collect()
        == []
    )
