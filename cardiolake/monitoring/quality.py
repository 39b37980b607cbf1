"""Evaluation of stored predictions against their ground-truth outcomes. Predictions without an outcome are excluded."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.functions.labels import (
    age_band,
    finite_probability,
    has_outcome,
    is_alert,
    is_diseased,
    scored_day,
)
from cardiolake.operators.metrics import (
    CONFUSION_COLUMNS,
    RATIO_COLUMNS,
    classifier_metrics,
    confusion_counts,
    format_metrics_record,
    with_ratios,
)
from cardiolake.operators.ordered import running_totals
from cardiolake.operators.reshape import melt
from cardiolake.operators.sketches import estimate_quantiles
from cardiolake.schema import OUTCOME
from cardiolake.sources.tables import replace_json

RECALL_TARGETS = (80, 90, 95, 99)
AUC_QUANTILES = 1000


def overall_metrics(
    predictions: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute confusion counts and ratios from the predicted labels, and the exact ROC AUC from the probabilities."""
    return classifier_metrics(
        predictions.filter(has_outcome()),
        is_diseased(),
        is_alert(),
        finite_probability(),
        group_cols,
    )


def publish_metrics(predictions: DataFrame, path: str) -> DataFrame:
    """Write ``overall_metrics`` as JSON in the training job's metrics format, and return the written record."""
    return replace_json(
        format_metrics_record(overall_metrics(predictions), "total"), path
    )


def daily_metrics(predictions: DataFrame) -> DataFrame:
    """Compute ``overall_metrics`` per scoring day."""
    return overall_metrics(
        predictions.filter(F.col("scored_at").isNotNull()).select("*", scored_day()),
        ["scored_day"],
    )


def metrics_by_subgroup(predictions: DataFrame) -> DataFrame:
    """Compute confusion counts and ratios for each sex, age band and chest pain type. Nulls form their own subgroup."""
    dimensions = {name: F.col(name) for name in ("sex", "chest_pain_type")} | {
        "age_band": age_band().cast("string")
    }
    counts = (
        melt(
            predictions.filter(has_outcome()),
            [OUTCOME, "prediction_label"],
            dimensions,
            "dimension",
            "subgroup",
        )
        .groupBy("dimension", "subgroup")
        .agg(*confusion_counts(is_diseased(), is_alert()))
    )
    return with_ratios(counts).select(
        "dimension", "subgroup", "total", *CONFUSION_COLUMNS, *RATIO_COLUMNS
    )


def roc_points(predictions: DataFrame) -> DataFrame:
    """Compute the exact ROC and precision-recall curves, with one point per distinct probability."""
    tp, tn, fp, fn = map(F.col, CONFUSION_COLUMNS)
    return _counts_by_threshold(predictions).select(
        "threshold",
        tp,
        fp,
        F.try_divide(tp, tp + fn).alias("recall"),
        F.try_divide(fp, fp + tn).alias("false_positive_rate"),
        (tp / (tp + fp)).alias("precision"),
    )


def thresholds_for_recall(
    predictions: DataFrame, targets: Sequence[int] = RECALL_TARGETS
) -> DataFrame:
    """Find the highest threshold that meets each recall target (in percent), with its confusion counts and precision."""
    best_thresholds = (
        _counts_by_threshold(predictions)
        .withColumn("target_percent", F.explode(F.lit(list(targets))))
        .filter(
            (F.col("tp") > 0)
            & (
                100 * F.col("tp")
                >= F.col("target_percent") * (F.col("tp") + F.col("fn"))
            )
        )
        .groupBy("target_percent")
        # Counts are monotonic in the threshold: the highest one predicts the most negatives and the fewest positives.
        .agg(
            *(F.max(name).alias(name) for name in ("threshold", "tn", "fn")),
            *(F.min(name).alias(name) for name in ("tp", "fp")),
        )
    )
    return with_ratios(best_thresholds).select(
        "target_percent", "threshold", *CONFUSION_COLUMNS, "recall", "precision"
    )


def estimate_auc(predictions: DataFrame) -> DataFrame:
    """Estimate the ROC AUC to within 0.002 in a single pass that shuffles only two quantile sketches per task.

    Each class's probabilities are approximated by ``AUC_QUANTILES`` evenly spaced quantiles, and only those rows enter
    the window. The error is at most ``1 / AUC_QUANTILES`` plus the sketches' rank errors, however tightly the
    probabilities are clustered.
    """
    quantile_levels = [(index + 0.5) / AUC_QUANTILES for index in range(AUC_QUANTILES)]
    quantiles = estimate_quantiles(
        _filter_scored_with_outcome(predictions),
        [OUTCOME],
        "probability",
        quantile_levels,
    )
    quantile_scores = quantiles.withColumn("score", F.explode("quantiles"))

    by_score = Window.orderBy("score")
    n_healthy = F.count_if(~is_diseased())
    n_healthy_below = (
        n_healthy.over(by_score)
        - n_healthy.over(by_score.rangeBetween(Window.currentRow, Window.currentRow))
        / 2
    )
    n_concordant = F.sum(F.when(is_diseased(), F.col("beaten")))
    n_pairs = F.count_if(is_diseased()) * n_healthy
    return quantile_scores.withColumn("beaten", n_healthy_below).agg(
        F.coalesce(F.max(F.when(is_diseased(), F.col("value_count"))), F.lit(0)).alias(
            "diseased"
        ),
        F.coalesce(F.max(F.when(~is_diseased(), F.col("value_count"))), F.lit(0)).alias(
            "healthy"
        ),
        F.try_divide(n_concordant, n_pairs).alias("auc_roc"),
    )


def _filter_scored_with_outcome(predictions: DataFrame) -> DataFrame:
    return predictions.filter(has_outcome() & finite_probability().isNotNull())


def _counts_by_threshold(predictions: DataFrame) -> DataFrame:
    """Compute confusion counts using each distinct probability as a threshold. Scores at or above it are positive."""
    class_counts = (
        _filter_scored_with_outcome(predictions)
        .groupBy(F.col("probability").alias("threshold"))
        .agg(
            F.count_if(is_diseased()).alias("diseased"),
            F.count_if(~is_diseased()).alias("healthy"),
        )
    )
    return running_totals(
        class_counts, [], [F.desc("threshold")], ["diseased", "healthy"]
    ).select(
        "threshold",
        F.col("diseased_through").alias("tp"),
        (F.col("healthy_total") - F.col("healthy_through")).alias("tn"),
        F.col("healthy_through").alias("fp"),
        (F.col("diseased_total") - F.col("diseased_through")).alias("fn"),
    )
