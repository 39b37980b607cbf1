"""Shared column expressions for risk labels, outcomes and other values derived from stored documents."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from cardiolake.functions.numbers import finite_or_null, floor_to_multiple
from cardiolake.schema import HIGH_RISK, LOW_RISK, OUTCOME, RISK_LABELS


def risk_label(is_high_risk: Column) -> Column:
    """Return the high-risk label if the condition is true, and the low-risk label if it is false or null."""
    return F.when(is_high_risk, HIGH_RISK).otherwise(LOW_RISK)


def is_alert() -> Column:
    """Return whether a document is labelled high risk. Never null."""
    return F.col("prediction_label").eqNullSafe(HIGH_RISK)


def has_risk_label() -> Column:
    """Return whether a document has one of the two valid risk labels."""
    return F.col("prediction_label").isin(*RISK_LABELS)


def risk_indicator() -> Column:
    """Return 1 for high risk, 0 for low risk and null for any other label."""
    return F.when(has_risk_label(), is_alert().cast("int"))


def has_outcome() -> Column:
    """Return whether a record's ground-truth outcome is known."""
    return F.col(OUTCOME).isin(0, 1)


def is_diseased() -> Column:
    """Return whether a record's ground-truth outcome is positive for disease. Never null."""
    return F.col(OUTCOME).eqNullSafe(1)


def finite_probability() -> Column:
    """Return the predicted probability if it is finite, otherwise null."""
    return finite_or_null(F.col("probability"))


def age_band() -> Column:
    """Return the lower bound of the ten-year age band."""
    return floor_to_multiple(F.col("age"), 10)


def scored_day() -> Column:
    """Return the date on which a document was scored."""
    return F.col("scored_at").cast("date").alias("scored_day")


def newest_first_order() -> list[Column]:
    """Return the sort order for all listings. Rows in a micro-batch share a timestamp, so the ID breaks ties."""
    return [F.col("scored_at").desc_nulls_last(), F.col("prediction_id").asc()]


def document_counts() -> list[Column]:
    """Return aggregate expressions that count a group's ``documents`` and ``alerts``."""
    return [F.count("*").alias("documents"), F.count_if(is_alert()).alias("alerts")]
