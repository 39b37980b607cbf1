"""Test tokenization, hashing and batching against plain Python references."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cardiolake.llm import tasks
from cardiolake.llm.documents import readable_text
from cardiolake.llm.training import sample_labelled_documents
from tests.llm.corpora import batch, documents, labels, generate_text

TEXTS_STRATEGY = st.lists(st.text("abAB1 \n.é漢\x00", max_size=40), max_size=6)


@settings(deadline=None)
@given(TEXTS_STRATEGY)
def test_tokenization_matches_regex_reference(texts):
    for words, expected in (
        (
            batch(texts).spaced_words(),
            [re.findall(r"[^ \t-\r]+", text) for text in texts],
        ),
        (
            batch(texts).bare_words(),
            [re.findall(r"[ab1é漢]+", text.lower()) for text in texts],
        ),
    ):
        assert words.column.to_pylist() == [
            word for doc_words in expected for word in doc_words
        ]
        assert np.diff(words.bounds).tolist() == list(map(len, expected))


def test_hashes_match_iff_words_are_equal():
    distinct_words = [
        "a" * size + suffix for size in range(1, 40) for suffix in ("", "b", "\x00")
    ]
    distinct_words += [
        "12345678abcdefghABCDEFGH",
        "12345678ABCDEFGHabcdefgh",
        "abcdefgh12345678ABCDEFGH",
    ]
    forward_hashes, reversed_hashes = np.split(
        batch([" ".join(distinct_words), "\n".join(distinct_words[::-1])])
        .spaced_words()
        .hashes,
        2,
    )
    assert len(set(forward_hashes)) == len(distinct_words)
    assert (forward_hashes == reversed_hashes[::-1]).all()


def test_batches_respect_size_limits_and_keep_all_texts_intact():
    texts = [
        "x" * size
        for size in [0] * 600 + [3 * tasks.BATCH_BYTES] + [tasks.BATCH_BYTES // 3] * 7
    ]
    batches = [
        text_batch for _, text_batch in tasks.pieces(pa.array(["skipped", *texts])[1:])
    ]
    assert [
        text for text_batch in batches for text in text_batch.column().to_pylist()
    ] == texts
    assert all(len(text_batch) <= tasks.BATCH_ROWS for text_batch in batches)
    assert all(
        len(text_batch) == 1 or len(text_batch.data) <= tasks.BATCH_BYTES
        for text_batch in batches
    )


def test_replaces_invalid_utf8_bytes(spark):
    # This text is corrupted on purpose.
    corrupted_df = spark.range(1).select(
        F.unhex(F.lit("61FF62")).cast("string").alias("text")
    )
    assert (
        corrupted_df.select(
            tasks.map_text_batches(
                lambda texts: texts.column(), readable_text(), "string"
            )
        ).first()[0]
        == "a�b"
    )


def test_sample_is_capped_deduplicated_and_independent_of_partitioning(spark):
    docs_df = documents(
        spark, ((doc_id, generate_text(min(doc_id, 400), 2)) for doc_id in range(500))
    )
    labels_df = labels(
        spark,
        [
            *((doc_id, int(doc_id >= 397)) for doc_id in range(500)),
            (None, 1),
            (3, None),
        ],
    )
    sample, repartitioned_sample = (
        sample_labelled_documents(df, labels_df, 110, max_labels=2)
        for df in (docs_df, docs_df.repartition(5))
    )
    assert sample.populations == {0: 397, 1: 103}
    assert sample.sizes == {0: 110, 1: 4}
    assert sorted(sample.rows.collect()) == sorted(repartitioned_sample.rows.collect())
