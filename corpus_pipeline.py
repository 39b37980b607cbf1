"""Corpus preprocessing: quality filtering, document and passage deduplication, decontamination and BPE tokenization.

Each stage takes ``(spark, docs, data_dir)`` and processes the full output of the previous stage. All but the last
preserve their input columns. See each stage's operator for how it handles null, empty and very long texts, null and
duplicate IDs, duplicate rows, extra columns and empty tables.

    spark-submit --conf spark.checkpoint.dir=hdfs:///tmp/corpus corpus_pipeline.py DATA_DIR OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession

from cardiolake.llm.bpe import count_tokens, encode_texts
from cardiolake.llm.decontamination import drop_contaminated
from cardiolake.llm.near_duplicates import drop_near_duplicates
from cardiolake.llm.quality_rules import drop_low_quality_documents
from cardiolake.llm.repeated_spans import trim_documents
from cardiolake.llm.tables import (
    load_default_vocabulary,
    read_corpus,
    read_corpus_table,
)
from cardiolake.session import build_session
from cardiolake.sources.scratch import materialize_to_parquet


def keep_good_documents(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that fail the quality rules, including those with null or empty text."""
    return drop_low_quality_documents(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop exact and near-duplicate documents, keeping the row with the lowest ID in each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Remove repeated passages after their first occurrence, update ``n_chars`` and drop documents left empty."""
    return trim_documents(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table in ``data_dir``."""
    return drop_contaminated(docs, read_corpus_table(spark, data_dir, "benchmark"))


def encode_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, packed ``token_ids`` and ``token_ends``, and ``n_tokens``."""
    return encode_texts(docs, load_default_vocabulary()).withColumn(
        "n_tokens", count_tokens("token_ids")
    )


STAGES = [
    ("quality_rules", keep_good_documents),
    ("near_duplicates", keep_one_of_each),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", drop_benchmark_leaks),
    ("byte_pair_encoding", encode_documents),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each result as Parquet in the shared directory."""
    docs = read_corpus(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize_to_parquet(stage(spark, docs, data_dir), name)
    return docs


if __name__ == "__main__":
    parser = argparse.ArgumentParser(
        description="Clean and tokenize the documents of a data folder."
    )
    parser.add_argument(
        "data_dir", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new Parquet folder for the token ids")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
