"""Queries that run the corpus operators with default parameters on the full tables of a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.llm.bpe import count_tokens, decode_tokens, encode_texts
from cardiolake.llm.decontamination import find_contamination
from cardiolake.llm.language import fit_language_model, identify_languages
from cardiolake.llm.licenses import scan_licenses
from cardiolake.llm.near_duplicates import cluster_near_duplicates
from cardiolake.llm.quality_model import compute_document_statistics, fit_quality_model
from cardiolake.llm.quality_rules import evaluate_quality
from cardiolake.llm.repeated_spans import remove_repeated_spans
from cardiolake.llm.tables import (
    load_default_vocabulary,
    read_corpus,
    read_corpus_table,
)
from cardiolake.llm.toxicity import fit_toxicity_model, score_toxicity

TOXICITY_THRESHOLD = 0.3
QUALITY_THRESHOLD = 0.5


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of the token ids and decoded bytes."""
    vocabulary = load_default_vocabulary()
    return decode_tokens(
        encode_texts(read_corpus(spark, data_dir), vocabulary), vocabulary
    ).select(
        "doc_id",
        count_tokens("token_ids").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
        "aligned",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the documents."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(2, of=4)
    labels_df = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", F.col("lang").alias("label")
    )
    predictions_df = identify_languages(
        docs, fit_language_model(docs, labels_df.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id",
        held_out,
        F.col("language").alias("lang_pred"),
        "score",
        "runner_up",
        "ambiguous",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarise the matching benchmark items."""
    contamination_df = find_contamination(
        read_corpus(spark, data_dir), read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination_df.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on three quarters of the labels."""
    docs = read_corpus(spark, data_dir)
    held_out = _in_fold(2, of=4)
    model = fit_toxicity_model(
        docs, _read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _with_prediction(score_toxicity(docs, model), held_out, TOXICITY_THRESHOLD)


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen passages from each document and report how much was removed."""
    deduplicated_df = remove_repeated_spans(read_corpus(spark, data_dir))
    return deduplicated_df.select(
        "doc_id", "text", "n_removed_chars", F.size("cuts").cast("long").alias("n_cuts")
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses each document declares, with each notice's position and differences from its template."""
    return scan_licenses(read_corpus(spark, data_dir))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text counts and whether it passes the quality rules."""
    count_columns = (
        f"counts.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    objections = F.array_join("objections", ",").alias("objections")
    quality_df = evaluate_quality(read_corpus(spark, data_dir))
    return quality_df.select(
        "doc_id", *count_columns, "base_failed", "kept", "posterior", objections
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality, training on two thirds of the labels."""
    stats_df = compute_document_statistics(read_corpus(spark, data_dir))
    held_out = _in_fold(1, of=3)
    model = fit_quality_model(
        stats_df, _read_labels(spark, data_dir, "quality").filter(~held_out)
    )
    return _with_prediction(model.score(stats_df), held_out, QUALITY_THRESHOLD)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_corpus(spark, data_dir)).drop("n_rows")


def _in_fold(fold: int, of: int) -> Column:
    return (F.crc32(F.col("doc_id").cast("string")) % of == fold).alias("held_out")


def _read_labels(spark: SparkSession, data_dir: str, label_column: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_column).alias("label")
    )


def _with_prediction(
    scores_df: DataFrame, held_out: Column, threshold: float
) -> DataFrame:
    return scores_df.select(
        "doc_id",
        held_out,
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
