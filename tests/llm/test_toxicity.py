"""Test toxicity scoring accuracy on held-out data. The insults and groups in these tests are fictional."""

import pickle
import random

import numpy as np
import pytest

from cardiolake.llm.factorization import Machine, TrainingConfig
from cardiolake.llm.queries import toxicity_scores
from cardiolake.llm.toxicity import BucketFeatures, fit_toxicity_model, score_toxicity
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sorted_ids,
    labels,
    generate_text,
)
from tests.support import exact_auc, measure_input_and_shuffle_records, read_table_rows


def test_factorization_machine_matches_pairwise_sum_and_numerical_gradient():
    rng = np.random.default_rng(1)
    parameters = rng.normal(0, 0.5, (7, 4))
    features = rng.integers(0, 2, (20, 6)).astype(float)
    true_labels = rng.integers(0, 2, 20)

    def predict_reference(weights):
        pair_weights = np.triu(weights[:-1, 1:] @ weights[:-1, 1:].T, 1)
        interactions = np.array(
            [row @ pair_weights @ row / np.sqrt(max(row.sum(), 1)) for row in features]
        )
        return 1 / (
            1 + np.exp(-weights[-1, 0] - features @ weights[:-1, 0] - interactions)
        )

    def log_loss(weights):
        return -np.log(np.abs(1 - true_labels - predict_reference(weights))).mean()

    perturbations = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    numerical_gradient = [
        (log_loss(parameters + delta) - log_loss(parameters - delta)) / 2e-6
        for delta in perturbations
    ]
    assert Machine(parameters).probabilities(features) == pytest.approx(
        predict_reference(parameters)
    )
    assert Machine(parameters).gradient(features, true_labels).ravel() == pytest.approx(
        numerical_gradient, abs=1e-7
    )


def test_learns_interactions_that_linear_model_cannot(spark):
    # Each word is toxic when paired with one group and harmless with the other.
    rng = random.Random(2)
    toxic_pairs = {("snarg", "zorks"), ("flib", "quuxes")}
    pairs = [
        (rng.choice(["snarg", "flib"]), rng.choice(["zorks", "quuxes"]))
        for _ in range(1200)
    ]
    docs_df = documents(
        spark,
        (
            (n, f"{word} {generate_text(n, 1)} {group}")
            for n, (word, group) in enumerate(pairs)
        ),
    )
    labels_df = labels(
        spark, ((doc_id, int(pairs[doc_id] in toxic_pairs)) for doc_id in range(1000))
    )

    def evaluate_accuracy(config):
        scores_df = score_toxicity(
            docs_df.filter("doc_id >= 1000"),
            fit_toxicity_model(docs_df, labels_df, training=config),
        )
        return np.mean(
            [
                (score > 0.5) == (pairs[doc_id] in toxic_pairs)
                for doc_id, score in scores_df.collect()
            ]
        )

    assert evaluate_accuracy(TrainingConfig(shard_rows=400)) >= 0.97
    assert evaluate_accuracy(TrainingConfig(rank=0)) <= 0.8


def test_scoring_handles_stems_long_texts_base_rate_and_edge_cases(spark):
    def make_text(doc_id):
        return generate_text(doc_id, 2) + (
            f" Grumbo{doc_id}" if doc_id % 10 == 0 else ""
        )

    doc_ids = range(100, 1100)
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, *((doc_id, make_text(doc_id)) for doc_id in doc_ids)]
    )
    labels_df = labels(
        spark,
        [
            *((n, int(n % 10 == 0)) for n in doc_ids),
            (None, 1),
            (1, 0),
            (2, None),
            (6, 0),
            (7, 5),
        ],
    )
    model = fit_toxicity_model(docs_df, labels_df, max_per_label=300)

    held_out = [
        *((doc_id, make_text(doc_id)) for doc_id in range(2000, 2500)),
        (10, f"{generate_text(0, 300)} GRUMBOISH"),
    ]
    scores = dict(score_toxicity(documents(spark, held_out), model).collect())
    assert all((score >= 0.3) == (doc_id % 10 == 0) for doc_id, score in scores.items())
    assert np.mean(list(scores.values())) == pytest.approx(0.1, abs=0.02)

    edge_case_scores = score_toxicity(
        documents(spark, [*EDGE_CASE_ROWS, (9, f"{LONG_TEXT} grumbos")]), model
    ).collect()
    assert sorted_ids(row for row in edge_case_scores if row.score < 0.3) == sorted_ids(
        EDGE_CASE_ROWS
    )
    assert score_toxicity(documents(spark, []), model).isEmpty()


def test_detects_rare_insults_among_thousands_of_common_ones(spark):
    rng = random.Random(3)

    # Randomize the word order; otherwise texts in a category are near-duplicates and sampling keeps only one.
    def generate_insults(category):
        return " ".join(
            f"{category:03}{letter}" for letter in rng.sample("abcdefghijklmno", 15)
        )

    common_categories = range(150)
    rare_categories = range(150, 160)
    toxic_texts = [
        f"{generate_text(n, 1)} {generate_insults(category)}"
        for n, category in enumerate([*common_categories] * 8 + [*rare_categories] * 5)
    ]
    texts = [*toxic_texts, *(generate_text(f"clean{n}", 1) for n in range(2_000))]
    labels_df = labels(
        spark, ((n, int(n < len(toxic_texts))) for n in range(len(texts)))
    )
    model = fit_toxicity_model(documents(spark, enumerate(texts)), labels_df)

    held_out = [
        (
            n,
            f"{generate_text(f'new{n}', 1)} {generate_insults(n) if n in rare_categories else ''}",
        )
        for n in range(200)
    ]
    scores = score_toxicity(documents(spark, held_out), model).collect()
    assert {doc_id for doc_id, score in scores if score >= 0.3} == set(rare_categories)


def test_extra_mixing_rounds_add_no_shuffle_records_and_sparse_model_is_small(spark):
    docs_df = documents(
        spark, ((doc_id, generate_text(doc_id, 1)) for doc_id in range(60))
    )
    labels_df = labels(spark, ((doc_id, doc_id % 2) for doc_id in range(60)))
    models = []

    def count_shuffle_records(mixing_rounds):
        config = TrainingConfig(mixes=mixing_rounds, steps=2, shard_rows=2)
        return measure_input_and_shuffle_records(
            spark,
            lambda: models.append(
                fit_toxicity_model(docs_df, labels_df, training=config)
            ),
        )[1]

    assert count_shuffle_records(3) == count_shuffle_records(1)
    assert len(pickle.dumps(models[0])) < 2**21


@pytest.mark.parametrize("filled", [[], [0, 1, 63, 64, 127, 299], range(300)])
def test_non_empty_buckets_are_indexed_in_order(filled):
    indices = BucketFeatures.of(np.array(filled, np.int64), 300).numbers(np.arange(300))
    assert indices.dtype == np.int32
    assert indices.tolist() == [
        filled.index(bucket) if bucket in filled else -1 for bucket in range(300)
    ]


@pytest.mark.parametrize(
    ("known", "toxic"),
    [([], False), ([(1, 0), (2, 0)], False), ([(1, 1), (2, 1)], True)],
)
def test_scores_are_constant_when_a_class_is_missing(spark, known, toxic):
    docs_df = documents(
        spark, [(1, generate_text(1)), (2, generate_text(2)), (3, None)]
    )
    (score,) = {
        row.score
        for row in score_toxicity(
            docs_df, fit_toxicity_model(docs_df, labels(spark, known))
        ).collect()
    }
    assert (score >= 0.3) == toxic


def test_auc_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["toxic"] for row in read_table_rows(sample_dir, "labels")
    }
    predictions = toxicity_scores(spark, sample_dir).collect()
    assert len(predictions) == len(read_table_rows(sample_dir, "documents"))
    assert all(row.predicted == (row.score >= 0.3) for row in predictions)
    assert (
        exact_auc(
            (true_labels.get(row.doc_id), row.score)
            for row in predictions
            if row.held_out
        )
        >= 0.85
    )
