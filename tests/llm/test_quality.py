"""Test text counts against a Python reference, the label model against known accuracies, and the classifier on held-out rows."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardiolake.llm.quality_model import (
    FourierFeatures,
    compute_document_statistics,
    fit_quality_model,
)
from cardiolake.llm.quality_rules import (
    Rule,
    drop_low_quality_documents,
    fit_label_model,
    evaluate_quality,
)
from cardiolake.llm.queries import quality_scores, quality_verdicts
from cardiolake.llm.text_statistics import text_counts
from cardiolake.operators.reshape import create_local_dataframe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_ids,
    sorted_tuples,
    labels,
    generate_text,
)
from tests.support import get_physical_plan, read_table_rows

# Synthetic corruptions that produce low-quality text for the tests.
TEXT_CORRUPTIONS = [
    lambda text: " ".join(f"{word}###" for word in text.split()),
    lambda text: " ".join(f"{word.upper()}!!" for word in text.split()),
    lambda text: " | ".join(text.split()),
    lambda text: " ".join(
        str(sum(map(ord, word)) * i) for i, word in enumerate(text.split())
    ),
]


def reference_counts(text):
    words = re.findall(r"[^ \t-\r]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    trigram_counts = Counter(trigrams)
    letter_counts = [sum(map(str.isalpha, word)) for word in words]
    plain_word_lengths = [
        count
        for word, count in zip(words, letter_counts)
        if count and len(word) - count <= 1
    ]
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text)),
        "n_letters": sum(letter_counts),
        "n_capitals": sum(map(str.isupper, text)),
        "n_digits": sum(map(str.isdigit, text)),
        "n_doubled_marks": len(re.findall(r"([#.<\x1c])(?=\1)", text)),
        "n_plain_words": len(plain_word_lengths),
        "n_short_words": sum(count <= 3 for count in plain_word_lengths),
        "n_long_words": sum(len(word) > 30 for word in words),
        "n_letterless_words": letter_counts.count(0),
        "n_sentence_ends": sum(word[-1] in ".!?" for word in words),
        "n_stutters": sum(
            word == next_word for word, next_word in zip(words, words[1:])
        ),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_repeat_words": len(
            {
                i + offset
                for i, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
    }


def test_text_counts_match_python_reference(spark):
    rng = random.Random(8)
    fragments = [*"aÉ漢7#.< \x1c\t\r\v\n\n   ", "a ", "a ", "b ", "a\n", "long" * 8]
    texts = [text for _, text in EDGE_CASE_ROWS] + [
        "".join(rng.choices(fragments, k=rng.randint(0, 60))) for _ in range(900)
    ]
    for text, counts in (
        documents(spark, enumerate(texts)).select("text", text_counts()).collect()
    ):
        assert counts.asDict() == reference_counts(text or ""), text


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = np.random.default_rng(8)
    accuracies = np.array([0.95, 0.85, 0.75, 0.6])
    true_labels = np.where(rng.random((30_000, 1)) < 0.7, 1, -1)
    votes = (
        true_labels
        * np.where(rng.random((30_000, 4)) < accuracies, 1, -1)
        * (rng.random((30_000, 4)) < 0.8)
    )
    schema = "n_words long, n_symbols long, n_stutters long, n_top_word long, n_long_words long"
    counts_df = create_local_dataframe(
        spark, schema, ([1, *row] for row in votes.tolist())
    ).select(F.struct("*").alias("counts"))
    ratio_names = (
        "symbols_per_word",
        "stutter_share",
        "top_word_share",
        "long_word_share",
    )
    model = fit_label_model(
        counts_df, [Rule(name, (0, 1), good=(1, 1)) for name in ratio_names]
    )
    assert model.accuracies == pytest.approx(accuracies, abs=0.02)
    assert model.good_share == pytest.approx(0.7, abs=0.02)


@pytest.mark.parametrize("spoiled", [0, 40, 190])
def test_keeps_only_clean_texts_at_any_corruption_rate(spark, spoiled):
    rows = [
        (
            n,
            (
                TEXT_CORRUPTIONS[n % len(TEXT_CORRUPTIONS)](generate_text(n))
                if n < spoiled
                else generate_text(n)
            ),
        )
        for n in range(200)
    ]
    verdicts = evaluate_quality(documents(spark, rows)).collect()
    assert sorted(row.doc_id for row in verdicts if row.kept) == [*range(spoiled, 200)]


def test_tolerates_single_rule_violation_but_not_base_check_failure(spark):
    words = generate_text("base").split()
    texts = [generate_text(1).upper(), " ".join(words[:50]), " ".join(words[:49])]
    texts += [" ".join(words[:45] + words[:15]), " ".join(words[:44] + words[:15])]
    verdicts = sorted(evaluate_quality(documents(spark, enumerate(texts))).collect())
    assert verdicts[0].objections == ["capital_share"]
    assert (
        [row.base_failed for row in verdicts]
        == [not row.kept for row in verdicts]
        == [False, False, True, False, True]
    )


def test_rules_handle_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    verdicts = evaluate_quality(docs_df).collect()
    filtered_df = drop_low_quality_documents(docs_df)
    assert sorted_ids(verdicts) == sorted_ids(EDGE_CASE_ROWS)
    assert sorted_ids(row for row in verdicts if row.kept) == [5, 6, 6, 7, 7, None]
    assert sorted_tuples(filtered_df.collect()) == sorted_tuples(
        docs_df.collect()[4:10]
    )
    assert (
        "Exchange" not in get_physical_plan(filtered_df)
        and get_physical_plan(filtered_df).count("evaluate(") == 1
    )
    assert (
        evaluate_quality(docs_df.limit(0)).isEmpty()
        and drop_low_quality_documents(docs_df.limit(0)).isEmpty()
    )


def test_rule_verdicts_match_corpus_labels(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    verdicts = quality_verdicts(spark, sample_dir).filter("not base_failed").collect()
    assert (
        np.mean(
            [
                row.kept == true_labels[row.doc_id]
                for row in verdicts
                if row.doc_id in true_labels
            ]
        )
        >= 0.99
    )


def test_fourier_features_approximate_gaussian_kernel():
    points = np.random.default_rng(9).normal(size=(30, 3))
    scale = np.array([1.0, 2.0, 0.5])
    features = FourierFeatures.draw(
        np.ones(3), scale, 20_000, bandwidth=2.0, seed=1
    ).of(points)[:, :-1]
    squared_distances = (((points[:, None] - points) / scale) ** 2).sum(axis=2)
    assert features @ features.T == pytest.approx(
        np.exp(-squared_distances / 8), abs=0.03
    )


def test_classifier_learns_nonlinear_boundary_with_calibrated_scores(spark):
    # Medium-length texts are labelled good 90% of the time and the rest 20%, which a linear model cannot fit.
    rng = random.Random(9)
    sizes = [rng.choice([1, 5, 25]) for _ in range(3000)]
    stats_df = compute_document_statistics(
        documents(spark, ((n, generate_text(n, size)) for n, size in enumerate(sizes)))
    )
    labels_df = labels(
        spark,
        ((n, int(rng.random() < (0.9 if sizes[n] == 5 else 0.2))) for n in range(2400)),
    )
    model = fit_quality_model(stats_df, labels_df)
    scores = model.score(stats_df.filter("doc_id >= 2400")).collect()
    mean_scores = [
        np.mean([score for doc_id, score in scores if sizes[doc_id] == size])
        for size in (1, 5, 25)
    ]
    assert mean_scores == pytest.approx([0.2, 0.9, 0.2], abs=0.06)
    assert fit_quality_model(
        stats_df.repartition(5), labels_df
    ).weights == pytest.approx(model.weights, abs=1e-6)


@pytest.mark.parametrize(
    ("known", "score"),
    [([], 0.5), ([(1, 0)], 0), ([(6, 0), (6, 1), (None, 0), (2, None), (3, 7)], 1)],
)
def test_classifier_handles_edge_case_rows_and_labels(spark, known, score):
    stats_df = compute_document_statistics(documents(spark, EDGE_CASE_ROWS))
    model = fit_quality_model(stats_df, labels(spark, known))
    assert sorted_tuples(model.score(stats_df).collect()) == sorted_tuples(
        (doc_id, float(score)) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert model.score(compute_document_statistics(documents(spark, []))).isEmpty()


def test_classifier_accuracy_on_held_out_documents(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["quality"] for row in read_table_rows(sample_dir, "labels")
    }
    held_out = [
        row
        for row in quality_scores(spark, sample_dir).collect()
        if row.held_out and row.doc_id in true_labels
    ]
    assert (
        np.mean([row.predicted == true_labels[row.doc_id] for row in held_out]) >= 0.97
    )
