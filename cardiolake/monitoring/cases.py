"""Individual records flagged for clinical review. Predictions with identical features are treated as the same record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.labels import has_risk_label, is_diseased
from cardiolake.operators.ordered import with_previous
from cardiolake.operators.ranking import top_n
from cardiolake.schema import FEATURES, LOW_RISK, SCORE_COLUMNS


def top_false_negatives(predictions: DataFrame, limit: int = 100) -> DataFrame:
    """Return the most confident false negatives, keeping the lowest-probability prediction for each record."""
    is_false_negative = (
        is_diseased()
        & (F.col("prediction_label") == LOW_RISK)
        & F.col("probability").between(0, 1)
    )
    cases = (
        predictions.filter(is_false_negative)
        .groupBy(*FEATURES)
        .agg(
            F.count("*").alias("times_missed"),
            F.min(F.struct("probability", "prediction_id", "scored_at")).alias("worst"),
        )
        .select(*FEATURES, "times_missed", "worst.*")
    )
    return top_n(cases, ["probability", "prediction_id"], limit, "miss_rank").select(
        "prediction_id",
        "miss_rank",
        "times_missed",
        *FEATURES,
        "probability",
        "scored_at"
    )


def find_label_flips(predictions: DataFrame) -> DataFrame:
    """Find predictions whose label differs from the previous prediction for the same record.

    Predictions for a repeatedly resent record (a hot key) are distributed across tasks.
    """
    has_features = F.greatest(*(F.col(name).isNotNull() for name in FEATURES))
    valid_predictions = predictions.filter(
        F.col("scored_at").isNotNull() & has_risk_label() & has_features
    )
    pairs = with_previous(
        valid_predictions.select("prediction_id", *FEATURES, *SCORE_COLUMNS),
        group=FEATURES,
        order=["scored_at", "prediction_id"],
        carried=["prediction_label", "probability"],
    )
    return pairs.filter(
        F.col("prediction_label") != F.col("previous.prediction_label")
    ).select(
        "prediction_id",
        "scored_at",
        "prediction_label",
        "probability",
        F.col("previous.prediction_id").alias("previous_id"),
        F.col("previous.scored_at").alias("previous_scored_at"),
        F.col("previous.probability").alias("previous_probability"),
    )
