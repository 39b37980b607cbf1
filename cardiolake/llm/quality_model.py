"""A quality classifier: kernel ridge regression on text statistics, calibrated into probabilities.

Random Fourier features approximate a Gaussian kernel. Each partition computes partial sums of the normal equations,
whose size depends only on the number of features, so training can use every labelled row. Isotonic regression then
maps ridge scores to the observed positive rate. To avoid overconfidence from in-sample scores, it is fitted on
leave-one-out scores, which the normal equations provide without refitting.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.llm.tasks import NamedVectors, ship_library_to_workers, sum_vectors
from cardiolake.llm.text_statistics import RATIOS, ratio, text_counts
from cardiolake.llm.training import deduplicate_labels, symmetric_inverse
from cardiolake.sources.scratch import checkpoint

CALIBRATION_STEP = 0.001

_NUM_STATISTICS = 1 + len(RATIOS)
# Floor on the standard deviation, so a ratio that is nearly constant in the training data does not dominate distances.
_MIN_SPREAD = 0.05
_BATCH_ROWS = 2048


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier features approximating a Gaussian kernel over standardized statistics, plus an intercept."""

    centre: np.ndarray
    frequencies: np.ndarray

    @classmethod
    def draw(
        cls,
        mean: np.ndarray,
        std: np.ndarray,
        n_features: int,
        bandwidth: float,
        seed: int,
    ) -> "FourierFeatures":
        """Sample features for the kernel ``exp(-|x - y|^2 / (2 bandwidth^2))``, with distances in standard deviations."""
        directions = np.random.default_rng(seed).standard_normal(
            (len(mean), n_features // 2)
        )
        return cls(mean, directions / (bandwidth * std[:, None]))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row of statistics into a feature vector. The last feature is the constant 1."""
        angles = (statistics - self.centre) @ self.frequencies
        features = np.hstack((np.cos(angles), np.sin(angles))) / np.sqrt(
            angles.shape[1]
        )
        return np.column_stack((features, np.ones(len(features))))


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights on Fourier features, and the isotonic calibration curve from ridge scores to probabilities."""

    features: FourierFeatures
    weights: np.ndarray
    knots: np.ndarray
    probabilities: np.ndarray

    def score(self, doc_stats: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each row of ``compute_document_statistics``."""

        def predict_proba(statistics: np.ndarray) -> np.ndarray:
            return np.interp(
                self.features.of(statistics) @ self.weights,
                self.knots,
                self.probabilities,
            )

        return doc_stats.select(
            "doc_id",
            _map_vector_batches(predict_proba, F.col("statistics")).alias("score"),
        )


def compute_document_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and a ``statistics`` array per row, checkpointed so fitting and scoring read the texts once.

    Null or empty texts get all-zero statistics and are scored normally. Null and duplicate ids are passed through,
    other columns are ignored, long texts are not truncated, and empty input returns no rows.
    """
    counts = F.col("counts")
    values = [
        counts["n_words"],
        *(F.coalesce(ratio(counts, name), F.lit(0.0)) for name in RATIOS),
    ]
    counts_df = docs.select("doc_id", text_counts().alias("counts"))
    return checkpoint(
        counts_df.select("doc_id", F.array(*map(F.log1p, values)).alias("statistics"))
    )


def fit_quality_model(
    doc_stats: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4.0,
    reg_param: float = 0.1,
    seed: int = 42,
) -> QualityModel:
    """Fit on all rows of ``compute_document_statistics`` that have a label in ``labels`` (``doc_id``, ``label`` 0 or 1).

    Other label values and null ids are ignored, and conflicting labels resolve to 1. With no labelled rows every
    score is 0.5; with a single class every score equals that class's label.
    """
    valid_labels = deduplicate_labels(labels.filter(F.col("label").isin(0, 1)))
    train_df = checkpoint(
        doc_stats.join(valid_labels, "doc_id").select(
            "statistics", F.col("label").cast("double")
        )
    )
    stat_cols = [F.col("statistics")[i] for i in range(_NUM_STATISTICS)]
    summary = train_df.agg(
        F.count("*"),
        F.array(*map(F.avg, stat_cols)),
        F.array(*map(F.stddev_pop, stat_cols)),
    )
    n_rows, mean, std = summary.first()
    if not n_rows:
        features = FourierFeatures(
            np.zeros(_NUM_STATISTICS), np.zeros((_NUM_STATISTICS, 1))
        )
        return QualityModel(features, np.zeros(3), np.zeros(1), np.full(1, 0.5))
    features = FourierFeatures.draw(
        np.array(mean), np.maximum(std, _MIN_SPREAD), n_features, bandwidth, seed
    )

    gram, moments = _normal_equations(train_df, features)
    inverse = symmetric_inverse(gram + np.diag([reg_param] * (len(gram) - 1) + [1e-6]))
    weights = inverse @ moments

    def predict_leave_one_out(statistics_and_label: np.ndarray) -> np.ndarray:
        feature_matrix = features.of(statistics_and_label[:, :-1])
        label = statistics_and_label[:, -1]
        leverage = ((feature_matrix @ inverse) * feature_matrix).sum(axis=1)
        return (feature_matrix @ weights - leverage * label) / (1 - leverage)

    loo_score = _map_vector_batches(
        predict_leave_one_out, F.array_append("statistics", F.col("label"))
    )
    return QualityModel(
        features,
        weights,
        *_calibrate(train_df.select(loo_score.alias("score"), "label"))
    )


def _normal_equations(
    train_df: DataFrame, features: FourierFeatures
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the Gram matrix ``X^T X`` and the moment vector ``X^T y`` over all training rows."""

    def compute_partial_sums(batch: pa.RecordBatch) -> NamedVectors:
        for start in range(0, len(batch), _BATCH_ROWS):
            chunk = batch.slice(start, _BATCH_ROWS)
            feature_matrix = features.of(_to_matrix(chunk["statistics"]))
            yield "gram", feature_matrix.T @ feature_matrix
            yield "moments", feature_matrix.T @ chunk["label"].to_numpy()

    sums = sum_vectors(train_df, compute_partial_sums)
    return sums["gram"].reshape(len(sums["moments"]), -1), sums["moments"]


def _calibrate(scored_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Bin scores on a fine fixed grid, fit an isotonic regression to the labels, and return its knots and values."""
    score_bin = F.round(
        F.least(F.greatest("score", F.lit(-1.0)), F.lit(2.0)) / CALIBRATION_STEP
    )
    binned = scored_df.groupBy(score_bin.alias("step")).agg(
        F.avg("label").alias("label"), F.count("*").alias("rows")
    )
    points = binned.withColumn(
        "features", array_to_vector(F.array(F.col("step") * CALIBRATION_STEP))
    )
    model = IsotonicRegression(weightCol="rows").fit(points.repartition(1))
    return model.boundaries.toArray(), np.clip(model.predictions.toArray(), 0, 1)


def _map_vector_batches(
    batch_fn: Callable[[np.ndarray], np.ndarray], vector_col: Column
) -> Column:
    """Apply ``batch_fn`` to an array column in batches, passing each as a matrix and returning one double per row."""
    ship_library_to_workers()

    def evaluate(column: pa.Array) -> pa.Array:
        chunks = (
            column.slice(start, _BATCH_ROWS)
            for start in range(0, len(column), _BATCH_ROWS)
        )
        return pa.array(
            np.concatenate(
                [np.zeros(0), *(batch_fn(_to_matrix(chunk)) for chunk in chunks)]
            )
        )

    return F.arrow_udf(evaluate, "double")(vector_col)


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)
