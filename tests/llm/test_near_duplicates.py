"""Test DartMinHash against exact weighted Jaccard similarity, and clustering against all-pairs comparison."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.llm.corpora import (
    TextGenerator,
    to_multiset,
    create_documents_df,
    edge_case_documents,
)
from vouchline.llm.dart_minhash import WeightedSets, compute_signatures
from vouchline.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)

# Low limits make nearly every bucket count as oversized and split the larger groups into blocks.
SMALL_BLOCK_CONFIG = SimilarityConfig(crowded_bucket=3, block_shingles=800)


def build_corpus() -> list:
    generator = TextGenerator(7)
    original = generator.prose(200)
    boilerplate = generator.prose(100)
    words = generator.words(104)
    variants = [generator.edited(original, generator.randrange(9)) for _ in range(40)]
    derived_variants = [generator.edited(text, 2) for text in variants[:20]]
    edit_chain = [generator.prose(200)]
    for _ in range(8):
        edit_chain.append(generator.edited(edit_chain[-1], 3))
    templated = [
        boilerplate + generator.prose(generator.randrange(5, 60)) for _ in range(40)
    ]
    # Sharing 80 of 100 shingles is exactly at the similarity threshold; 79 is just below it.
    boundary_cases = [" ".join(words), " ".join(words[:84]), " ".join(words[21:])]
    return [
        *enumerate(
            [
                *variants,
                *derived_variants,
                *edit_chain,
                *templated,
                *boundary_cases,
                "one",
                "two",
            ],
            1,
        ),
        *edge_case_documents(),
    ]


def expected_clusters(rows: list) -> list[tuple]:
    doc_words = [(text or "").encode().split() for _, text in rows]
    shingles = [
        Counter(zip(*(words[offset:] for offset in range(5))))
        or Counter([tuple(words)])
        for words in doc_words
    ]
    clusters = [{index} for index in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        intersection = sum(
            min(shingles[a][key], shingles[b][key])
            for key in shingles[a].keys() & shingles[b].keys()
        )
        if 5 * intersection >= 4 * (
            shingles[a].total() + shingles[b].total() - intersection
        ):
            merged = clusters[a] | clusters[b]
            clusters = [
                merged if index in merged else cluster
                for index, cluster in enumerate(clusters)
            ]
    representatives = [
        min(
            cluster,
            key=lambda index: (rows[index][0] is None, rows[index][0] or 0, index),
        )
        for cluster in clusters
    ]
    return [
        (rows[i][0], rows[representative][0], len(clusters[i]), i == representative)
        for i, representative in enumerate(representatives)
    ]


@pytest.mark.parametrize(
    "similarity", [SimilarityConfig(), SMALL_BLOCK_CONFIG], ids=["roomy", "cramped"]
)
def test_clusters_match_all_pairs_comparison(spark, similarity):
    rows = build_corpus()
    assert to_multiset(
        cluster_near_duplicates(create_documents_df(spark, rows), similarity).collect()
    ) == to_multiset(expected_clusters(rows))


def test_deduplication_keeps_one_unmodified_row_per_cluster(spark):
    rows = edge_case_documents()
    docs_df = create_documents_df(spark, rows)
    deduplicated = drop_near_duplicates(docs_df).collect()
    assert to_multiset(deduplicated) <= to_multiset(docs_df.collect())
    assert Counter(row.doc_id for row in deduplicated) == Counter(
        row[0] for row in expected_clusters(rows) if row[3]
    )


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(create_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("elements", "scale"), [(1, 1.0), (12, 0.2), (40, 6.0), (5000, 1.0)]
)
def test_signature_match_rate_approximates_weighted_jaccard_similarity(elements, scale):
    rng = np.random.default_rng(elements)
    hashes = rng.integers(0, 2**64, elements, np.uint64)
    weights = rng.uniform(0.05, 1, (2, elements)) * scale
    set_pair = WeightedSets(
        2, np.tile(hashes, 2), weights.ravel(), np.repeat([0, 1], elements)
    )
    left, right = compute_signatures(set_pair, 2048)
    assert (left == right).mean() == pytest.approx(
        weights.min(0).sum() / weights.max(0).sum(), abs=0.04
    )
    reversed_right_set = WeightedSets(
        1, hashes[::-1], weights[1][::-1], np.zeros(elements, int)
    )
    assert (compute_signatures(reversed_right_set, 2048)[0] == right).all()
