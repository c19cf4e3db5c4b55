"""Test near-duplicate clustering against an all-pairs comparison, and check the HyperMinHash estimates."""

import random
from itertools import combinations

import numpy as np
import pytest

from mastline.llm import hyperminhash, near_dedup, queries
from mastline.llm.arrays import RaggedArray, sizes_to_offsets
from mastline.llm.near_dedup import SimilarityConfig, near_duplicate_classes
from tests.geometry import find_components
from tests.llm.corpus import (
    meets_jaccard_threshold,
    collect_by_doc_id,
    documents,
    mutate_text,
    generate_text,
    make_shingles,
    split_words,
)
from tests.support import rows


def brute_force_clusters(texts, width, percent=80):
    shingle_sets = [make_shingles(split_words(text), width) for text in texts]
    pairs = combinations(
        sorted(range(len(shingle_sets)), key=lambda n: len(shingle_sets[n])), 2
    )
    edges = [
        (a, b)
        for a, b in pairs
        if 2 * len(shingle_sets[a]) >= len(shingle_sets[b])
        and meets_jaccard_threshold(shingle_sets[a], shingle_sets[b], percent)
    ]
    return sorted(
        (n, len(shingle_sets[n]), min(members))
        for members in find_components(range(len(shingle_sets)), edges)
        for n in members
    )


def generate_near_duplicates():
    """Generate shuffled clusters and a chain of borderline near duplicates, plus exact duplicates and very short texts."""
    rng = random.Random(5)
    chain = [generate_text("chain", 100)]
    for _ in range(40):
        chain.append(mutate_text(chain[-1], 2, rng))
    variants = [
        mutate_text(generate_text(size, size), rng.randint(0, 1 + size // 12), rng)
        for size in [4, 12, 40, 150, 900] * 50
    ]
    texts = [
        *chain,
        *variants,
        *variants[:30],
        None,
        "",
        "one",
        "ONE",
        " one\n",
        "É",
        "é",
        "one two",
        "two one",
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("width", "percent"), [(2, 80), (5, 60)])
def test_clusters_match_brute_force(spark, width, percent):
    clusters = near_duplicate_classes(
        documents(spark, generate_near_duplicates()), SimilarityConfig(width, percent)
    )
    assert rows(
        clusters, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(generate_near_duplicates(), width, percent)


def test_small_tiles_and_graph_contraction_preserve_clusters(strained, monkeypatch):
    for name, value in {
        "TILE_DOCUMENTS": 12,
        "TILE_SHINGLES": 2400,
        "FINISH_EDGES": 10,
    }.items():
        monkeypatch.setattr(near_dedup, name, value)
    clusters = near_duplicate_classes(documents(strained, generate_near_duplicates()))
    assert rows(
        clusters, "doc_id", "n_shingles", "component_id"
    ) == brute_force_clusters(generate_near_duplicates(), 5)


def test_similarity_threshold_is_inclusive(spark):
    texts = ["a b c d e f", "a b c d e", "u v w x y", "u v w x"]
    assert collect_by_doc_id(
        near_duplicate_classes(documents(spark, texts), SimilarityConfig(2)),
        "component_id",
    ) == [0, 0, 2, 3]


@pytest.mark.parametrize("shared", [0, 10_000, 40_000])
def test_corrected_jaccard_estimate_is_unbiased(shared):
    rng = np.random.default_rng(1)
    num_pairs = 200
    union_size = 50_000
    size = (union_size + shared) // 2
    sizes = np.full(num_pairs, size)
    hashes = rng.integers(0, 2**64, (num_pairs, union_size), np.uint64)
    left, right = (
        hyperminhash.compute_registers(
            RaggedArray(np.sort(side).ravel(), sizes_to_offsets(sizes))
        )
        for side in (hashes[:, :size], hashes[:, -size:])
    )
    estimates, buckets = hyperminhash.estimate_jaccard(left, sizes, right, sizes)
    assert estimates.diagonal().mean() == pytest.approx(shared / union_size, abs=0.005)
    # Without bias correction, disjoint sets would have an estimated similarity of 0.00017.
    assert abs(estimates[~np.eye(num_pairs, dtype=bool)].mean()) < 0.00002


def test_sample_keeps_first_document_per_cluster(spark, sample_dir):
    expected = brute_force_clusters(
        collect_by_doc_id(queries.read_table(spark, sample_dir, "documents"), "text"), 2
    )
    assert rows(queries.near_duplicates(spark, sample_dir)) == [
        (*row, row[0] == row[2]) for row in expected
    ]
