"""Shared classifier utilities: training data sampling and a linear solver."""

from dataclasses import dataclass
from itertools import chain
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.llm import arrays
from cardiolake.llm.documents import prepare_lookup, readable_text
from cardiolake.llm.tasks import map_text_batches
from cardiolake.llm.texts import Texts
from cardiolake.operators.layout import collect_bounded
from cardiolake.sources.scratch import checkpoint

_FAMILY_SHINGLE_WORDS = 8


@dataclass(frozen=True)
class Sample:
    """Checkpointed ``rows`` (``doc_id``, ``label``, ``text``) with per-label counts for the sample and all labelled data."""

    rows: DataFrame
    sizes: dict[Any, int]
    populations: dict[Any, int]


def symmetric_inverse(matrix: np.ndarray) -> np.ndarray:
    """Invert a symmetric matrix by eigendecomposition, as threaded LU hangs after a fork in some OpenBLAS builds."""
    return np.linalg.pinv(matrix, hermitian=True)


def deduplicate_labels(labels: DataFrame) -> DataFrame:
    """Drop nulls and keep the maximum ``label`` for each ``doc_id``."""
    return (
        labels.select("doc_id", "label")
        .dropna()
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_per_label: int, max_labels: int
) -> Sample:
    """Sample the full texts of at most ``max_per_label`` ids per label. Raise if there are over ``max_labels`` labels.

    Ids are sampled by hash, so the result is independent of partitioning and row order. Texts are deduplicated by their
    minimum shingle hash (MinHash), which exact and most near duplicates share, keeping the lowest id per label. This
    stops a model from overfitting to a page that was crawled many times.
    """
    valid_labels = labels.select("doc_id", "label").dropna()
    label_counts = dict(
        collect_bounded(valid_labels.groupBy("label").count(), max_labels, "labels")
    )

    # Pre-sample with a safety margin so the exact limit only sorts a few rows, however frequent a label is.
    hash_fraction = F.pmod(F.xxhash64("doc_id"), F.lit(2**53)) / 2**53
    rates = {
        label: (2 * max_per_label + 100) / count
        for label, count in label_counts.items()
    }
    rate = (
        F.create_map(*map(F.lit, chain(*rates.items())))[F.col("label")]
        if rates
        else F.lit(0)
    )
    rank = F.row_number().over(
        Window.partitionBy("label").orderBy(hash_fraction, "doc_id")
    )
    sampled = (
        deduplicate_labels(valid_labels.filter(hash_fraction < rate))
        .withColumn("place", rank)
        .filter(F.col("place") <= max_per_label)
    )

    texts = docs.select("doc_id", readable_text().alias("text")).join(
        prepare_lookup(sampled.drop("place")), "doc_id"
    )
    with_minhash = texts.withColumn(
        "family", map_text_batches(_min_shingle_hashes, F.col("text"), "long")
    )
    deduplicated = with_minhash.groupBy("label", "family").agg(
        F.min(F.struct("doc_id", "text")).alias("first")
    )
    rows = checkpoint(deduplicated.select("first.doc_id", "label", "first.text"))
    return Sample(rows, dict(rows.groupBy("label").count().collect()), label_counts)


def _min_shingle_hashes(texts: Texts) -> pa.Array:
    words = texts.bare_words()
    is_shingle_start = (words.remaining >= _FAMILY_SHINGLE_WORDS) | (words.places == 0)
    shingles = np.where(
        is_shingle_start, words.shingles(_FAMILY_SHINGLE_WORDS), np.iinfo(np.uint64).max
    )
    return pa.array(
        arrays.reduce_groups(np.minimum, shingles, words.bounds).view(np.int64)
    )
