"""Test repeated span removal against a brute-force search over all sentence spans."""

import random

import pytest
from pyspark.sql import functions as F

from cardiolake.llm import shingle_filter
from cardiolake.llm.repeated_spans import (
    SpanThresholds,
    remove_repeated_spans,
    trim_documents,
)
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sorted_tuples,
    generate_text,
)


def remaining(spark, rows, *args):
    return sorted_tuples(
        remove_repeated_spans(documents(spark, rows), *args)
        .select("doc_id", "text")
        .collect()
    )


def remove_repeated_windows(rows, width=51):
    """Yield each row with the words of previously seen windows removed. Expects ordered rows with single-spaced text."""
    seen = set()
    for doc_id, text in rows:
        words, removed_indices, previous_window = text.split(), set(), None
        for start in range(len(words) - width + 1):
            window = tuple(words[start : start + width])
            if window != previous_window:
                is_duplicate = window in seen
                previous_window = window
            removed_indices.update(range(start, start + width) if is_duplicate else ())
            seen.add(window)
        yield doc_id, "".join(
            word + " " * (i < len(words) - 1)
            for i, word in enumerate(words)
            if i not in removed_indices
        )


def test_removes_sentence_iff_in_long_enough_repeated_span(spark, many_partitions):
    rng = random.Random(6)
    thresholds = SpanThresholds(sentences=3, words=7, long_words=10)
    base_sentences = [
        "Né.",
        "Be so!",
        '"Go on now?"',
        "Do re mi fa so.",
        "One two three four five six.",
        "no mark here\n",
    ]
    sentence_pool = [
        sentence + separator
        for sentence in base_sentences
        for separator in (" ", "\n", " \t")
    ]
    corpus = [rng.choices(sentence_pool, k=rng.randint(0, 9)) for _ in range(150)]

    seen, expected = set(), []
    for sentences in corpus:
        removed_indices = set()
        for start in range(len(sentences)):
            for stop in range(start + 1, len(sentences) + 1):
                words = tuple("".join(sentences[start:stop]).split())
                if len(words) >= (
                    thresholds.words
                    if stop - start >= thresholds.sentences
                    else thresholds.long_words
                ):
                    removed_indices.update(range(start, stop) if words in seen else ())
                    seen.add(words)
        expected.append(
            "".join(
                sentence
                for i, sentence in enumerate(sentences)
                if i not in removed_indices
            )
        )

    texts = list(map("".join, corpus))
    assert remaining(spark, list(enumerate(texts))[::-1], thresholds) == sorted_tuples(
        enumerate(expected)
    )
    assert 0.2 < len("".join(expected)) / len("".join(texts)) < 0.8


def test_removes_long_passages_and_keeps_common_phrases(spark):
    passage = generate_text("passage", 5)
    run_on = generate_text("one sentence", 5).replace(".", ",") + " end."
    phrase = "Thank you. See you soon. Best wishes."
    rows = [
        (
            n,
            f"{generate_text(n)}\n{passage}\n{generate_text(n + 10)} {run_on}\n{generate_text(n + 20)}\n{phrase}",
        )
        for n in (1, 2)
    ]
    first, second = sorted(remove_repeated_spans(documents(spark, rows)).collect())
    assert first == (*rows[0], 0, [])
    assert (
        second.text
        == f"{generate_text(2)}\n{generate_text(12)} {generate_text(22)}\n{phrase}"
    )
    assert [rows[1][1][start:end] for start, end in second.cuts] == [
        f"{passage}\n",
        f"{run_on}\n",
    ]
    assert second.n_removed_chars == len(passage) + len(run_on) + 2


def test_removes_passage_at_any_offset_in_unpunctuated_text(spark):
    def generate_unpunctuated(seed, num_words):
        return " ".join(
            generate_text(seed, 12).lower().replace(".", "").split()[:num_words]
        )

    parts_by_id = {
        n: (
            generate_unpunctuated(f"a{n}", 1 + n % 23),
            generate_unpunctuated(n // 3, 51),
            generate_unpunctuated(f"z{n}", 1 + n % 17),
        )
        for n in range(300)
    }
    rows = [(n, " ".join(parts)) for n, parts in parts_by_id.items()]
    expected = {
        n: f"{prefix} {suffix}" if n % 3 else rows[n][1]
        for n, (prefix, _, suffix) in parts_by_id.items()
    }
    # In two texts, a word adjacent to the passage also repeats by chance, extending the span to 52 words.
    reference = dict(remove_repeated_windows(rows))
    for n in (44, 113):
        assert len(reference[n].split()) == len(expected[n].split()) - 1
        expected[n] = reference[n]
    assert remaining(spark, rows) == sorted_tuples(expected.items())


@pytest.mark.parametrize("length", [51, 60, 200])
def test_removes_entire_passage_inserted_mid_sentence(spark, length):
    rows, expected = [], []
    for n in range(60):
        source = generate_text(n, 30)
        prefix = f"{generate_text(f'a{n}', 2)} As in"
        suffix = f"and so on. {generate_text(f'z{n}', 2)}"
        passage = " ".join(source.split()[n : n + length])
        rows += [(n, source), (100 + n, f"{prefix} {passage} {suffix}")]
        expected += [(n, source), (100 + n, f"{prefix} {suffix}")]
    assert remaining(spark, rows) == sorted_tuples(expected)


@pytest.mark.parametrize(("width", "bits"), [(9, 2**20), (51, 2**20), (51, 64)])
def test_removes_word_iff_in_repeated_window(spark, monkeypatch, width, bits):
    monkeypatch.setattr(shingle_filter, "MAX_BITS", bits)
    rng = random.Random(7)
    thresholds = SpanThresholds(words=10_000, long_words=10_000, passage_words=width)
    word_lists = [
        *(generate_text(n, 20).split() for n in range(20)),
        ["la"] * 180,
        ["tra", "la"] * 90,
    ]

    def sample_excerpt():
        start = rng.randrange(60)
        return rng.choice(word_lists)[
            start : start + rng.choice([3, width - 1, width, width + 1, 2 * width])
        ]

    texts = [
        " ".join(word for _ in range(rng.randint(0, 4)) for word in sample_excerpt())
        for _ in range(150)
    ]
    rows = list(enumerate(texts + texts[:10]))
    assert remaining(spark, rows[::-1], thresholds) == sorted_tuples(
        remove_repeated_windows(rows, width)
    )


def test_run_of_identical_words_is_not_split(spark):
    assert remaining(spark, [(1, "la " * 5_000)]) == [(1, "la " * 5_000)]


@pytest.mark.parametrize(
    "sizes",
    [{"sentences": 0}, {"clause_words": 0}, {"run_on_words": 6}, {"passage_words": 0}],
)
def test_rejects_invalid_thresholds(sizes):
    with pytest.raises(ValueError):
        SpanThresholds(**sizes)


def test_edge_case_rows_without_repeats_are_unchanged(spark):
    assert remaining(spark, EDGE_CASE_ROWS) == sorted_tuples(EDGE_CASE_ROWS)
    assert remaining(spark, []) == []


def test_null_ids_sort_last_and_duplicate_ids_keep_one_occurrence(spark):
    shared_text = generate_text("shared")
    other_text = generate_text("other")
    actual = remaining(
        spark,
        [
            (None, f"A. {shared_text}"),
            (9, f"B. {shared_text}"),
            (4, f"C. {other_text}"),
            (4, f"D. {other_text}"),
        ],
    )
    assert actual[2:] == [(9, f"B. {shared_text}"), (None, "A. ")]
    assert sorted(text[3:] for _, text in actual[:2]) == ["", other_text]


def test_id_ordering_is_exact_across_int64_range(spark):
    id_pairs = [(-(2**63), 1 - 2**63), (-1, 0), (2**63 - 3, 2**63 - 2)]
    rows = [
        (doc_id, generate_text(low)) for low, high in id_pairs for doc_id in (high, low)
    ]
    assert remaining(spark, rows) == sorted_tuples(
        row for low, high in id_pairs for row in ((low, generate_text(low)), (high, ""))
    )


def test_trim_preserves_schema_updates_lengths_and_drops_emptied_rows(spark):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (20, f" {LONG_TEXT}"), (21, f"Née.\n{LONG_TEXT}")]
    )
    docs_df = docs_df.withColumn("n_chars", F.lit(-1))
    trimmed_df = trim_documents(docs_df)
    *edge_case_rows, _, partial_duplicate = docs_df.collect()
    assert trimmed_df.dtypes == docs_df.dtypes
    assert sorted_tuples(trimmed_df.collect()) == sorted_tuples(
        [*edge_case_rows, (21, "Née.\n", *partial_duplicate[2:-1], 5)]
    )
