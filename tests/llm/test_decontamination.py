"""Test benchmark decontamination against a brute-force comparison of every window at every position."""

import random
import re

import duckdb
import pytest

from cardiolake.llm import shingle_filter
from cardiolake.llm.decontamination import (
    OverlapConfig,
    drop_contaminated,
    find_contamination,
)
from cardiolake.llm.queries import benchmark_contamination
from cardiolake.operators.reshape import create_local_dataframe
from cardiolake.plain_sql import load_plain_sql
from tests.llm.corpora import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    sorted_ids,
    sorted_tuples,
    generate_text,
)


def items(spark, rows):
    return create_local_dataframe(
        spark, "item_id long, text string, phrase int", ((*row, 0) for row in rows)
    )


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def contains(span, window, config):
    width = min(len(window), config.shingle_words)
    matches = [
        span[i : i + width] == window[i : i + width]
        for i in range(len(window) - width + 1)
    ]
    return sum(matches) >= config.min_containment * len(matches)


def brute_force_overlap(doc_id, text, benchmark, config):
    words = tokenize_words(text)
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in benchmark:
        item = tokenize_words(item)
        size = min(len(item), config.window_words)
        for window in (item[i : i + size] for i in range(len(item) - size + 1) if item):
            for start in range(len(words) - size + 1):
                if contains(words[start : start + size], window, config):
                    matched_positions.update(range(start, start + size))
                    matched_item_ids.add(str(item_id))
    return (
        doc_id,
        len(words),
        sorted(matched_positions),
        sorted(matched_item_ids - {"None"}),
    )


@pytest.mark.parametrize(
    ("overlap", "bits"),
    [
        (OverlapConfig(), 2**28),
        (OverlapConfig(), 64),
        (OverlapConfig(8, 2, 0.7), 2**28),
    ],
)
def test_matches_brute_force_even_with_saturated_filter(
    spark, many_partitions, monkeypatch, overlap, bits
):
    monkeypatch.setattr(shingle_filter, "MAX_BITS", bits)
    rng = random.Random(4)

    def generate_random_text(size):
        return "".join(
            rng.choice("aAéÉ7") + rng.choice([" ", ", ", "\n", "_"])
            for _ in range(size)
        )

    benchmark = [
        (item_id, generate_random_text(size))
        for item_id, size in enumerate([4, 6, 9, 10, 11, 14, 25], start=7)
    ]
    benchmark += [
        (1, "Rare"),
        (2, "two words"),
        (3, None),
        (4, "..."),
        (None, "no id at all"),
        benchmark[-1],
    ]
    snippets = [item[rng.randint(0, 6) :] for _, item in benchmark[:7] * 8] + [
        "rare",
        "Two, words",
        "no id at all",
    ]
    rows = [
        (i, generate_random_text(rng.randint(0, 20)) + snippet)
        for i, snippet in enumerate(snippets)
    ]
    rows += [
        (100 + i, snippet + generate_random_text(12))
        for i, snippet in enumerate(snippets)
    ]
    actual = find_contamination(
        documents(spark, rows), items(spark, benchmark), overlap
    ).collect()
    assert sorted(actual) == [
        brute_force_overlap(*row, benchmark, overlap) for row in rows
    ]
    assert 0.3 < sum(bool(row.hit_words) for row in actual) / len(rows) < 0.9


def test_handles_edge_case_rows(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS)
    benchmark_df = items(
        spark,
        enumerate(
            [
                " ".join(LONG_TEXT.split()[-12:]),
                generate_text("one id"),
                generate_text("no id"),
            ]
        ),
    )
    actual = find_contamination(docs_df, benchmark_df).collect()
    assert sorted_tuples(row[:2] for row in actual) == sorted_tuples(
        (doc_id, len(tokenize_words(text))) for doc_id, text in EDGE_CASE_ROWS
    )
    hits = {
        row.doc_id: (len(row.hit_words), row.item_ids)
        for row in actual
        if row.hit_words
    }
    duplicate_id_word_count, null_id_word_count = (
        len(generate_text(seed).split()) for seed in ("one id", "no id")
    )
    assert hits == {
        5: (12, ["0"]),
        7: (duplicate_id_word_count, ["1"]),
        None: (null_id_word_count, ["2"]),
    }

    clean_rows = [
        row
        for row in docs_df.collect()
        if row.text not in (LONG_TEXT, generate_text("one id"), generate_text("no id"))
    ]
    assert sorted_tuples(
        drop_contaminated(docs_df, benchmark_df).collect()
    ) == sorted_tuples(clean_rows)


def test_handles_empty_tables(spark):
    assert find_contamination(
        documents(spark, []), items(spark, [(1, "word")])
    ).isEmpty()
    assert sorted_ids(
        drop_contaminated(documents(spark, [(1, "word")]), items(spark, [])).collect()
    ) == [1]


def test_matches_plain_sql_on_sample_corpus(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = sorted(
            connection.sql(load_plain_sql("benchmark_contamination")).fetchall()
        )
    assert sorted(benchmark_contamination(spark, sample_dir).collect()) == expected
    assert any(row[-1] for row in expected)
