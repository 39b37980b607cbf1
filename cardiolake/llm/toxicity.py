"""Toxicity scoring with a factorization machine over hashed terms.

Terms are the lowercased words of a text and their stems, so an insult is recognised even with suffixes unseen in
training. Features are binary (term presence), so a long text cannot dilute a single insult. The pairwise factors capture
interactions that linear weights cannot, such as a word that is only toxic when a group of people is also mentioned.

Feature hashing maps every term to one of a fixed number of buckets, which bounds the model size without dropping terms.
"""

from dataclasses import dataclass
from math import log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolake.llm import arrays
from cardiolake.llm.documents import readable_text
from cardiolake.llm.factorization import (
    Machine,
    SparseRows,
    TrainingConfig,
    fit_factorization_machine,
)
from cardiolake.llm.tasks import map_text_batches
from cardiolake.llm.texts import Texts
from cardiolake.llm.training import Sample, sample_labelled_documents

STEM_BYTES = (4, 5, 6, 7, 8)


@dataclass(frozen=True)
class BucketFeatures:
    """Maps hash buckets seen in training to consecutive feature indices. Uses a bitmap to keep the broadcast small."""

    n_buckets: int
    words: np.ndarray
    filled_before: np.ndarray

    @classmethod
    def of(cls, occupied: np.ndarray, n_buckets: int) -> "BucketFeatures":
        """Build the mapping from the occupied buckets."""
        bitmap = np.zeros(n_buckets // 64 + 1, np.uint64)
        np.bitwise_or.at(bitmap, occupied >> 6, 1 << (occupied & 63).astype(np.uint64))
        counts = np.bitwise_count(bitmap)
        return cls(n_buckets, bitmap, np.cumsum(counts, dtype=np.int32) - counts)

    def numbers(self, buckets: np.ndarray) -> np.ndarray:
        """Return the feature index of each bucket, or -1 for buckets not seen in training."""
        words = self.words[buckets >> 6]
        masks = 1 << (buckets & 63).astype(np.uint64)
        return np.where(
            words & masks,
            self.filled_before[buckets >> 6] + np.bitwise_count(words & (masks - 1)),
            -1,
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A trained factorization machine and its bucket-to-feature mapping."""

    features: BucketFeatures
    machine: Machine


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_per_label: int = 10_000,
    n_buckets: int = 2**22,
    training: TrainingConfig = TrainingConfig(),
) -> ToxicityModel:
    """Train on the full texts of at most ``max_per_label`` ids per ``label`` (1 toxic, 0 non-toxic) in ``labels``.

    All terms are hashed into ``n_buckets``; the large default makes collisions between harmless words and insults rare.
    Scores are calibrated to the class prior of all labels, not of the sample. Other labels and null ids are ignored,
    and an id with both labels is treated as toxic. If a class is missing or there are no terms, every text scores
    roughly the fraction of toxic labels, which is close to 0 if there are none.
    """
    binary_labels = labels.filter(F.col("label").isin(0, 1)).select(
        "doc_id", F.col("label").cast("int")
    )
    sample = sample_labelled_documents(docs, binary_labels, max_per_label, max_labels=2)
    occupied = (
        _find_occupied_buckets(sample, n_buckets)
        if len(sample.sizes) == 2
        else np.zeros(0, np.int64)
    )
    features = BucketFeatures.of(occupied, n_buckets)
    n_toxic, n_clean = (
        sample.populations[label] if label in sample.sizes else 0 for label in (1, 0)
    )
    if not len(occupied):
        bias_only_fm = Machine(np.zeros((1, 1), np.float32))
        return ToxicityModel(
            features, bias_only_fm.shifted(log((n_toxic + 1e-3) / (n_clean + 1)))
        )

    def pack_features(texts: Texts) -> pa.Array:
        feature_rows = _extract_features(texts, features)
        return arrays.as_binary(
            feature_rows.features.tobytes(), 4 * feature_rows.bounds
        )

    examples = sample.rows.select(
        "doc_id",
        "label",
        map_text_batches(pack_features, F.col("text"), "binary").alias("present"),
    )
    fm = fit_factorization_machine(
        examples, sum(sample.sizes.values()), len(occupied), training
    )
    return ToxicityModel(
        features,
        fm.shifted(log(n_toxic / n_clean) - log(sample.sizes[1] / sample.sizes[0])),
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and ``score`` (the toxicity probability) for every row, without a shuffle.

    A null or empty text has no terms and is scored from the bias alone. Null and duplicate ids are passed through,
    other columns are ignored, long texts are not truncated, and empty input returns no rows.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: Texts) -> pa.Array:
        fm = broadcast_model.value.machine
        param_indices, feature_rows = fm.narrowed(
            _extract_features(texts, broadcast_model.value.features)
        )
        return pa.array(
            Machine(fm.parameters[param_indices].astype(np.float64)).probabilities(
                feature_rows
            )
        )

    return docs.select(
        "doc_id",
        map_text_batches(score_batch, readable_text(), "double").alias("score"),
    )


def _hash_terms(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash of every term occurrence. Stems and whole words are hashed as distinct terms."""
    words = texts.lower().bare_words()
    text_indices = [words.owners]
    hashes = [~words.hashes]
    word_indices = np.arange(len(words))
    for stem_length in STEM_BYTES:
        word_indices = word_indices[
            words.ends[word_indices] - words.starts[word_indices] > stem_length
        ]
        text_indices.append(words.owners[word_indices])
        hashes.append(
            arrays.hash_slices(
                words.data,
                words.starts[word_indices],
                np.full(len(word_indices), stem_length),
            )
        )
    return np.concatenate(text_indices), np.concatenate(hashes).view(np.int64)


def _bucket_presence(texts: Texts, n_buckets: int) -> SparseRows:
    """Return the distinct hash buckets of each text's terms."""
    text_indices, hashes = _hash_terms(texts)
    text_indices, buckets = np.divmod(
        np.unique(text_indices * n_buckets + hashes % n_buckets, return_counts=True)[0],
        n_buckets,
    )
    return SparseRows(buckets, np.searchsorted(text_indices, np.arange(len(texts) + 1)))


def _extract_features(texts: Texts, features: BucketFeatures) -> SparseRows:
    """Return the feature indices of each text, dropping buckets not seen in training."""
    bucket_rows = _bucket_presence(texts, features.n_buckets)
    indices = features.numbers(bucket_rows.features)
    return SparseRows(
        indices[indices >= 0], arrays.sizes_to_bounds(indices >= 0)[bucket_rows.bounds]
    )


def _find_occupied_buckets(sample: Sample, n_buckets: int) -> np.ndarray:
    """Return the sorted, distinct hash buckets of all terms in the sample."""

    def list_buckets(texts: Texts) -> pa.Array:
        bucket_rows = _bucket_presence(texts, n_buckets)
        return arrays.as_lists(bucket_rows.features, bucket_rows.bounds)

    buckets = sample.rows.select(
        F.explode(map_text_batches(list_buckets, F.col("text"), "array<long>")).alias(
            "bucket"
        )
    )
    return np.sort(buckets.distinct().toArrow()["bucket"].to_numpy())
