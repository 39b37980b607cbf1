"""Test the corpus pipeline end to end, with one injected test case per stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cardiolake.llm.bpe import decode_tokens
from cardiolake.llm.tables import load_default_vocabulary
from cardiolake.operators.reshape import create_local_dataframe
from tests.llm.corpora import EDGE_CASE_ROWS, documents, sorted_tuples, generate_text

PASSAGE = generate_text("passage", 6)
QUESTION = generate_text("question", 2)
INJECTED_ROWS = [
    (10, " ### ".join(generate_text(10).split())),
    (11, generate_text(11)),
    (12, generate_text(11)),
    (13, f"{generate_text(11)} Indeed."),
    (14, f"{generate_text(14)}\n{PASSAGE}"),
    (15, f"{PASSAGE}\n{generate_text(15)}"),
    (16, f"{generate_text(16)} {QUESTION.lower()}"),
]
EXPECTED_RETAINED_ROWS = [
    *EDGE_CASE_ROWS[4:6],
    *EDGE_CASE_ROWS[7:10],
    INJECTED_ROWS[1],
    INJECTED_ROWS[4],
    (15, generate_text(15)),
]


@pytest.mark.parametrize(
    ("rows", "expected"),
    [(EDGE_CASE_ROWS + INJECTED_ROWS, EXPECTED_RETAINED_ROWS), ([], [])],
    ids=["planted", "empty"],
)
def test_applies_each_stage_and_preserves_schema(
    spark, tmp_path, monkeypatch, rows, expected
):
    docs_df = documents(spark, rows).withColumn(
        "n_chars", F.length("text").cast("long")
    )
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    create_local_dataframe(
        spark, "item_id long, text string", [(1, QUESTION)]
    ).write.parquet(str(tmp_path / "benchmark.parquet"))

    def add_input_checks(stage):
        def run(spark, input_df, data_dir):
            assert input_df.dtypes == docs_df.dtypes
            assert input_df.filter("n_chars <> length(text)").isEmpty()
            return stage(spark, input_df, data_dir)

        return run

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [(name, add_input_checks(stage)) for name, stage in corpus_pipeline.STAGES],
    )
    decoded_df = decode_tokens(
        corpus_pipeline.run(spark, str(tmp_path)), load_default_vocabulary()
    )
    assert sorted_tuples(
        decoded_df.select("doc_id", F.col("decoded").cast("string")).collect()
    ) == sorted_tuples(expected)
