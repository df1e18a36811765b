"""Tests for the Jaccard similarity join against a brute-force pairwise comparison."""

import random
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from pricehouse.llm.components import find_component_roots
from pricehouse.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_documents,
)
from pricehouse.llm.queries import near_duplicate_components
from pricehouse.sources.tables import create_literal_df
from tests.llm.prose import generate_text, split_words


def brute_force_clusters(texts, width, threshold):
    shingle_sets = {}
    for doc_id, text in texts.items():
        words = [word.encode().lower() for word in split_words(text)]
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[doc_id] = {b" ".join(words[i : i + width]) for i in starts}
    doc_freq = Counter(
        shingle for shingles in shingle_sets.values() for shingle in shingles
    )
    shared = {
        doc: {shingle for shingle in shingles if doc_freq[shingle] > 1}
        for doc, shingles in shingle_sets.items()
    }
    neighbors = defaultdict(list)
    for left, right in combinations(shingle_sets, 2):
        if overlap := len(shared[left] & shared[right]):
            if (
                Fraction(
                    overlap,
                    len(shingle_sets[left]) + len(shingle_sets[right]) - overlap,
                )
                >= threshold
            ):
                neighbors[left].append(right)
                neighbors[right].append(left)
    component = {}
    for root_id in sorted(shingle_sets):
        stack = [root_id]
        while stack:
            if (doc_id := stack.pop()) not in component:
                component[doc_id] = root_id
                stack += neighbors[doc_id]
    return sorted(
        (doc, len(shingle_sets[doc]), component[doc], len(neighbors[doc]))
        for doc in shingle_sets
    )


def generate_near_duplicates(count, seed):
    """Generate near-duplicate texts by applying small edits, using a small shared vocabulary."""
    rng = random.Random(seed)
    vocabulary = generate_text(12, seed).split()
    texts = [rng.choices(vocabulary, k=size) for size in (3, 8, 30, 60, 90)]
    while len(texts) < count:
        words = list(rng.choice(texts if rng.random() < 0.5 else texts[:5]))
        for _ in range(rng.randint(0, 2)):
            position = rng.randrange(len(words) + 1)
            replacement = rng.choice(
                [[], [rng.choice(vocabulary).upper()], [f"own{len(texts)}"]]
            )
            words[position : position + rng.randint(0, 1)] = replacement
        texts.append(words)
    rng.shuffle(texts)
    return {7 * i - 100: " ".join(words) for i, words in enumerate(texts)}


def test_sample_clusters_match_brute_force(spark, sample_dir, sample_texts):
    rows = near_duplicate_components(spark, sample_dir).collect()
    assert sorted(rows) == [
        row[:3] for row in brute_force_clusters(sample_texts, 4, Fraction(85, 100))
    ]


@pytest.mark.parametrize(
    "width, threshold", [(4, Fraction(17, 20)), (2, Fraction(3, 5))]
)
def test_clusters_match_brute_force_across_blocks_and_tiles(corpus, width, threshold):
    texts = generate_near_duplicates(400, width)
    docs = corpus(list(texts.items()))
    expected = brute_force_clusters(texts, width, threshold)
    config = SimilarityConfig(
        width, threshold, block_bytes=15_000, tile_shingles=5000, pivots=2
    )
    assert (
        sorted(cluster_documents(docs, config, count_links=True).collect()) == expected
    )
    assert sorted(cluster_documents(docs, config).collect()) == [
        row[:3] for row in expected
    ]


def test_links_only_pairs_at_or_above_threshold(corpus):
    first, second, third = (generate_text(size, size) for size in (8, 7, 5))
    texts = [
        f"{first} a",
        f"{first} b",
        f"{second} c",
        f"{second} d",
        f"{third} e",
        f"{third} f",
        third,
    ]
    clusters_df = cluster_documents(
        corpus(texts), SimilarityConfig(1, Fraction(4, 5)), count_links=True
    )
    rows = sorted(clusters_df.collect())
    assert [row[2:] for row in rows] == [
        (0, 1),
        (0, 1),
        (2, 0),
        (3, 0),
        (4, 1),
        (4, 1),
        (4, 2),
    ]


def test_handles_edge_case_rows(corpus):
    long_text = generate_text(60_000, 1)
    rows = [
        (0, None, None, None),
        (1, ""),
        (2, " \n"),
        (3, "Two É"),
        (4, "two\tÉ"),
        (5, "two é"),
    ]
    rows += [(6, long_text), (6, long_text), (7, long_text + " more"), (None, "Two É")]
    docs = corpus(rows).withColumns(
        {name: F.lit("extra") for name in ("block", "turn", "n_links")}
    )
    expected = brute_force_clusters(
        dict(row[:2] for row in rows[:-1]), 5, Fraction(4, 5)
    )
    assert sorted(cluster_documents(docs, count_links=True).collect()) == expected
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [0, 1, 2, 3, 5, 6, None]
    )
    assert cluster_documents(corpus([])).count() == 0


def test_shuffled_chain_resolves_to_single_root(spark):
    nodes = random.Random(5).sample(range(100), 100)
    edges = [(max(pair), min(pair)) for pair in zip(nodes, nodes[1:])] + [
        (201, 200)
    ] * 2
    roots = find_component_roots(
        create_literal_df(spark, edges, "node long, parent long")
    ).collect()
    assert sorted(roots) == [(node, 0) for node in range(1, 100)] + [(201, 200)]
