"""Loaders for the corpus tables in a data directory and for the default tokenizer."""

import os

from pyspark.sql import DataFrame, SparkSession

from cardiolake.llm.bpe import Vocabulary
from cardiolake.operators.layout import repartition_if_needed
from cardiolake.sources.tables import table_path

TOKENIZER_FOLDER_VARIABLE = "TOKENIZER_DIR"
RANK_FILE = "byte_bpe_multi_50k.tiktoken"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``benchmark`` or ``conversations``, inferring the schema from its files."""
    return spark.read.parquet(table_path(data_dir, table_name))


def read_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table, repartitioning if it has too few files to use all cores."""
    return repartition_if_needed(
        read_corpus_table(spark, data_dir, "documents"), "doc_id"
    )


def load_default_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual BPE ranks from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    tokenizer_dir = tokenizer_dir or os.environ.get(TOKENIZER_FOLDER_VARIABLE)
    if not tokenizer_dir:
        raise ValueError(
            f"set {TOKENIZER_FOLDER_VARIABLE} to the folder that holds {RANK_FILE}"
        )
    return Vocabulary.read(os.path.join(tokenizer_dir, RANK_FILE))
