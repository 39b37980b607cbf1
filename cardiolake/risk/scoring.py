"""Score incoming messages for the prediction store and rescore stored documents."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.labels import is_diseased, risk_label
from cardiolake.messages.codec import decode_messages
from cardiolake.risk.model import is_high_risk, with_probability
from cardiolake.schema import OUTCOME, PARTITION_BITS


def score_messages(messages: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Return one document per message, even if malformed, with its fields, probability, label and ``scorer``.

    Without a model, the prediction falls back to the record's outcome so that the service keeps running. The ID is
    derived from the topic offset and partition, so it increases with the offset and is stable across replays.
    """
    records = decode_messages(messages).drop("payload", "mistyped_fields")
    if model is None:
        scored = records.withColumn("probability", F.col(OUTCOME).cast("double"))
        scorer = "fallback"
        high_risk_condition = is_diseased()
    else:
        scored = with_probability(records, model)
        scorer = "model"
        high_risk_condition = is_high_risk("probability")
    return scored.withColumns(
        {
            "prediction_label": risk_label(high_risk_condition),
            "scorer": F.lit(scorer),
            "prediction_id": F.shiftleft("topic_offset", PARTITION_BITS).bitwiseXOR(
                F.col("topic_partition")
            ),
        }
    )


def rescore(store: DataFrame, model: PipelineModel) -> DataFrame:
    """Rescore every document, returning its old and new label and probability and whether the label ``changed``."""
    old_predictions = store.withColumnsRenamed(
        {"prediction_label": "old_label", "probability": "old_probability"}
    )
    return (
        with_probability(old_predictions, model, "new_probability")
        .withColumn("new_label", risk_label(is_high_risk("new_probability")))
        .withColumn("changed", ~F.col("old_label").eqNullSafe(F.col("new_label")))
    )
