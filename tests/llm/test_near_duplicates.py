"""Test near-duplicate clustering against a brute-force pairwise comparison."""

import math
import random
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pytest

from cardiolake.llm import near_duplicates
from cardiolake.llm.components import connected_components
from cardiolake.llm.near_duplicates import (
    MatchConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from cardiolake.llm.probminhash import Bags
from cardiolake.operators.reshape import create_local_dataframe
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    batch,
    documents,
    sorted_tuples,
    generate_text,
)


def weights(text, shingle_size):
    words = text.lower().replace(".", " ").split()
    counts = Counter(
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, 1))
    )
    return {shingle: 1 + math.log(count) for shingle, count in counts.items()}


def probability_jaccard(left, right):
    x, y = (
        np.array([bag.get(shingle, 0) for shingle in left | right])
        for bag in (left, right)
    )
    shared = (x > 0) & (y > 0)
    return (1 / np.maximum(x / x[shared, None], y / y[shared, None]).sum(axis=1)).sum()


def reference_connected_components(num_nodes, edges):
    component_ids = list(range(num_nodes))
    for src, dst in edges:
        low, high = sorted((component_ids[src], component_ids[dst]))
        component_ids = [low if root == high else root for root in component_ids]
    return component_ids


def brute_force_clusters(texts, shingle_size=5, threshold=0.8):
    bags = [weights(text, shingle_size) for text in texts]
    pairs = combinations(range(len(texts)), 2)
    edges = (
        (i, j)
        for i, j in pairs
        if probability_jaccard(bags[i], bags[j]) > threshold - 1e-9
    )
    return reference_connected_components(len(texts), edges)


def apply_random_edits(text, num_edits, rng):
    words = text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"x{rng.randrange(10**9)}"
    return " ".join(words)


def generate_skewed_texts(count):
    rng = random.Random(1)
    return [
        " ".join(rng.choices("abcdefghijkl", range(1, 13), k=rng.randint(1, 40)))
        for _ in range(count)
    ]


def test_similarity_is_exact_and_signatures_approximate_it():
    texts = generate_skewed_texts(20)
    bags = Bags.of(batch(texts), 1)
    signatures = bags.signatures(4096)
    for i, j in combinations(range(len(texts)), 2):
        expected = probability_jaccard(weights(texts[i], 1), weights(texts[j], 1))
        assert bags.similarity(i, j) == pytest.approx(expected)
        assert (signatures[i] == signatures[j]).mean() == pytest.approx(
            expected, abs=0.035
        )


def test_signatures_are_independent_of_batching():
    texts = [generate_text(1), "", "one", generate_text(2, 300)]
    batch_signatures = Bags.of(batch(texts), 5).signatures(160)
    assert np.array_equal(
        batch_signatures,
        [Bags.of(batch([text]), 5).signatures(160)[0] for text in texts],
    )


@pytest.mark.parametrize("threshold", [0.7, 0.8, 0.85])
def test_upper_bound_pruning_has_no_false_negatives(threshold):
    texts = generate_skewed_texts(120)
    assert Bags.of(batch(texts), 1).groups(threshold).tolist() == brute_force_clusters(
        texts, 1, threshold
    )


def test_connected_components_of_long_chains_and_star_graphs(spark):
    rng = random.Random(3)
    nodes = rng.sample(range(400), 400)
    edges = [*pairwise(nodes[:100]), *pairwise(sorted(nodes[100:200]))]
    edges += [(nodes[200], leaf) for leaf in nodes[200:300]]
    edges += [tuple(rng.choices(nodes[300:], k=2)) for _ in range(70)]
    components_df = connected_components(
        create_local_dataframe(spark, "one int, other int", edges)
    )
    assert sorted(components_df.collect()) == [
        pair
        for pair in enumerate(reference_connected_components(400, edges))
        if pair[0] != pair[1]
    ]


@pytest.mark.parametrize(
    ("matching", "broadcast"),
    [(MatchConfig(), 1_000), (MatchConfig(block_texts=6), -1)],
)
def test_clusters_match_brute_force_regardless_of_plan(
    spark, many_partitions, monkeypatch, matching, broadcast
):
    monkeypatch.setattr("cardiolake.llm.documents.MAX_BROADCAST_KEYS", broadcast)
    rng, texts = random.Random(10), [generate_text(seed) for seed in range(6)]
    for _ in range(150):
        texts.append(
            apply_random_edits(
                rng.choice([texts[0], *texts[-8:], *texts]),
                rng.choice([0, 1, 1, 2, 3]),
                rng,
            )
        )
    texts += [f"{texts[1]} {generate_text(seed, 3)}" for seed in range(10, 30)]
    rng.shuffle(texts)
    expected = brute_force_clusters(texts)
    actual = cluster_near_duplicates(
        documents(spark, enumerate(texts)), matching
    ).collect()
    assert sorted(actual) == [
        (doc_id, cluster_id, doc_id == cluster_id, 1)
        for doc_id, cluster_id in enumerate(expected)
    ]
    assert 30 < len(set(expected)) < 120


def test_near_duplicates_and_texts_with_shared_passage_skip_tiling(spark, monkeypatch):
    tile_row_counts = []
    original_verify = near_duplicates._verify
    rng = random.Random(11)

    def count_and_verify(tiles_df, config):
        tile_row_counts.append(tiles_df.count())
        return original_verify(tiles_df, config)

    monkeypatch.setattr(near_duplicates, "_verify", count_and_verify)
    # Each copy is a near-duplicate of the original, but rarely of another copy.
    texts = [
        apply_random_edits(generate_text(0, 18), min(i, 1) * 3, rng) for i in range(300)
    ]
    texts += [f"{generate_text(1)} {generate_text(seed, 4)}" for seed in range(2, 302)]
    actual = cluster_near_duplicates(
        documents(spark, enumerate(texts)), MatchConfig(block_texts=10)
    ).collect()
    assert sorted(row.class_id for row in actual) == [0] * 300 + list(range(300, 600))
    assert tile_row_counts[1] == 0


def test_similarity_threshold_is_inclusive(spark):
    words = generate_text(1).split()
    rows = [(size, " ".join(words[:size])) for size in (54, 44, 35)]
    actual = cluster_near_duplicates(documents(spark, rows)).collect()
    assert sorted(row[:2] for row in actual) == [(35, 35), (44, 44), (54, 44)]


def test_handles_edge_case_rows(spark):
    duplicates = [
        (20, LONG_TEXT[:-900].upper()),
        (21, generate_text("no id")),
        (22, "?! …"),
    ]
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *duplicates,
            (23, generate_text(23)),
            (23, generate_text(23) + " X"),
        ],
    )
    expected_retained = [
        (doc_id, doc_id, True, 2 if doc_id == 6 else 1)
        for doc_id in (-8, 1, 3, 4, 5, 6, 7, 7, 21, 23)
    ]
    expected_dropped = [
        (*ids, False, 1)
        for ids in ((2, 1), (None, 1), (22, 4), (20, 5), (None, 21), (23, 23))
    ]
    assert sorted_tuples(cluster_near_duplicates(docs_df).collect()) == sorted_tuples(
        expected_retained + expected_dropped
    )

    deduplicated_rows = drop_near_duplicates(docs_df).collect()
    assert sorted(row.doc_id for row in deduplicated_rows) == [
        row[0] for row in expected_retained
    ]
    assert set(deduplicated_rows) <= set(docs_df.collect())
