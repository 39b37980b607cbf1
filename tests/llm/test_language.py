"""Test language identification accuracy on held-out texts."""

import random
from string import ascii_lowercase

import numpy as np
import pytest

from cardiolake.llm.language import (
    LanguageModel,
    design_codewords,
    fit_language_model,
    identify_languages,
)
from cardiolake.llm.queries import document_languages
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    documents,
    sorted_ids,
    labels,
    generate_text,
)
from tests.support import read_table_rows

NUM_LANGUAGES = 20


def generate_language_text(language_id, seed, num_sentences=3):
    """Generate text in a synthetic language. All use the same alphabet, and adjacent IDs share half their syllables."""
    rngs = (
        random.Random(f"syllable {i}")
        for i in range(10 * language_id, 10 * language_id + 20)
    )
    return generate_text(
        seed,
        num_sentences,
        ["".join(rng.choices(ascii_lowercase, k=2)) for rng in rngs],
    )


@pytest.fixture(scope="module")
def model(spark):
    doc_ids = range(100, 100 + 30 * NUM_LANGUAGES)
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *(
                (doc_id, generate_language_text(doc_id % NUM_LANGUAGES, doc_id))
                for doc_id in doc_ids
            ),
        ],
    )
    label_rows = [
        (1, "letterless"),
        (None, "nameless"),
        (5, None),
        *((doc_id, f"l{doc_id % NUM_LANGUAGES}") for doc_id in doc_ids),
    ]
    return fit_language_model(docs_df, labels(spark, label_rows, "string"))


@pytest.mark.parametrize(
    ("languages", "distance"), [(2, 1), (3, 2), (4, 4), (7, 32), (8, 8), (100, 15)]
)
def test_codewords_meet_min_hamming_distance_and_have_no_constant_bits(
    languages, distance
):
    codewords = design_codewords(languages)
    assert (codewords[:, None] != codewords).sum(axis=2)[
        np.triu_indices(languages, 1)
    ].min() >= distance
    assert (np.abs(codewords.sum(axis=0)) < languages).all()


def test_decoding_corrects_single_bit_errors_and_ignores_zero_weight_bits():
    codewords = design_codewords(4)
    bit_weights = np.full(codewords.shape, 1 / 7)
    for bit in range(7):
        margins = codewords * np.where(np.arange(7) == bit, -1.0, 1.0)
        assert LanguageModel((), codewords, None, bit_weights).decode(margins).argmax(
            axis=1
        ).tolist() == [0, 1, 2, 3]

    flipped_bits = np.flatnonzero(codewords[0] != codewords[1])[:3]
    margins = codewords[:1] * np.where(np.isin(np.arange(7), flipped_bits), -1.0, 1.0)
    assert LanguageModel((), codewords, None, bit_weights).decode(margins).argmax() == 1
    bit_weights[0] = np.where(np.isin(np.arange(7), flipped_bits), 0, 1 / 4)
    assert LanguageModel((), codewords, None, bit_weights).decode(margins).argmax() == 0


def test_distinguishes_twenty_related_languages(spark, model):
    held_out_df = documents(
        spark,
        (
            (doc_id, generate_language_text(doc_id % NUM_LANGUAGES, f"new {doc_id}", 2))
            for doc_id in range(400)
        ),
    )
    predictions = identify_languages(held_out_df, model).collect()
    assert len(model.languages) == NUM_LANGUAGES
    assert (
        np.mean(
            [row.language == f"l{row.doc_id % NUM_LANGUAGES}" for row in predictions]
        )
        >= 0.98
    )
    assert np.mean([row.ambiguous for row in predictions]) <= 0.1


def test_flags_mixed_text_as_ambiguous_and_scores_full_text(spark, model):
    rows = [
        (1, generate_language_text(2, 1, 40) + generate_language_text(11, 1, 40)),
        (2, generate_language_text(2, 1, 100) + generate_language_text(11, 1, 2000)),
    ]
    mixed, mostly_second_language = identify_languages(
        documents(spark, rows), model
    ).collect()
    assert mixed.ambiguous and {mixed.language, mixed.runner_up} == {"l2", "l11"}
    assert (mostly_second_language.language, mostly_second_language.ambiguous) == (
        "l11",
        False,
    )


def test_handles_edge_case_rows(spark, model):
    predictions = identify_languages(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert sorted_ids(predictions) == sorted_ids(EDGE_CASE_ROWS)
    assert sorted_ids(
        row for row in predictions if row[1:] == ("und", 0, "und", True)
    ) == [1, 2, 3, 4, None]
    assert (
        sum(
            row.language in model.languages and 0 < row.score <= 1
            for row in predictions
        )
        == 7
    )
    assert identify_languages(documents(spark, []), model).isEmpty()


@pytest.mark.parametrize(
    ("known", "expected"), [([], ("und", 0)), ([(1, "only")], ("only", 1))]
)
def test_handles_zero_or_one_training_language(spark, known, expected):
    docs_df = documents(spark, [(1, "some words")])
    assert (
        identify_languages(
            docs_df, fit_language_model(docs_df, labels(spark, known, "string"))
        ).first()[1:3]
        == expected
    )


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    true_labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    predictions = document_languages(spark, sample_dir).collect()
    assert len(predictions) == len(true_labels)
    assert (
        np.mean(
            [
                row.lang_pred == true_labels[row.doc_id]
                for row in predictions
                if row.held_out
            ]
        )
        >= 0.98
    )
