"""Listings of the latest stored documents. Filters are pushed down to the scan, and each task emits at most one page."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.functions.labels import newest_first_order
from cardiolake.functions.numbers import decimal_mean
from cardiolake.functions.times import iso_timestamp
from cardiolake.operators.ranking import top_n
from cardiolake.reports.arguments import (
    PATIENTS,
    PREDICTIONS,
    RISK_ARGUMENTS,
    RISK_SUMMARY,
)
from cardiolake.schema import FIELDS, HIGH_RISK, FIELD_TYPES, MEASURES

PATIENT_COLUMNS = (
    "list_rank",
    "id",
    *FIELDS,
    "prediction_label",
    "probability",
    "scored_at_iso",
)
PREDICTION_COLUMNS = (
    "list_rank",
    "id",
    "prediction_label",
    "probability",
    "scored_at_iso",
    "age",
    "sex",
)
MEAN_DIGITS = 2


def patient_listing(
    store: DataFrame,
    risk: str | None = None,
    sex: str | None = None,
    limit: int | str | None = None,
) -> DataFrame:
    """Return the latest documents with all clinical fields; ``total`` is the number of rows returned.

    ``risk`` is ``alto`` or ``bajo``; any other value is ignored. A non-empty ``sex`` is upper-cased and
    must equal the stored value.
    """
    return _page(store, RISK_ARGUMENTS.get(risk), sex, PATIENTS.limit(limit)).select(
        *PATIENT_COLUMNS, "total"
    )


def prediction_listing(
    store: DataFrame,
    risk: str | None = None,
    sex: str | None = None,
    limit: int | str | None = None,
) -> DataFrame:
    """Like ``patient_listing`` with higher limits, and with age and sex as the only clinical fields."""
    return _page(store, RISK_ARGUMENTS.get(risk), sex, PREDICTIONS.limit(limit)).select(
        *PREDICTION_COLUMNS, "total"
    )


def summarize_risk(store: DataFrame, limit: int | str | None = None) -> DataFrame:
    """Return one row with the latest alerts, their count and clinical means, and the store's latest scoring time."""
    summary = _page(store, HIGH_RISK, None, RISK_SUMMARY.limit(limit)).agg(
        F.count("*").cast("int").alias("active_alerts"),
        *clinical_means(),
        F.sort_array(F.collect_list(F.struct(*PATIENT_COLUMNS))).alias("alerts"),
    )
    return summary.withColumn(
        "last_processed", iso_timestamp(store.agg(F.max("scored_at")).scalar())
    )


def clinical_means() -> list[Column]:
    """Return the risk summary's ``mean_<measure>`` aggregates. Integer sums are exact without a decimal cast."""

    def rounded_mean(name: str) -> Column:
        return (
            F.round(F.avg(name), MEAN_DIGITS)
            if FIELD_TYPES[name] == "int"
            else decimal_mean(F.col(name), MEAN_DIGITS)
        )

    return [rounded_mean(name).alias(f"mean_{name}") for name in MEASURES]


def with_client_keys(documents: DataFrame) -> DataFrame:
    """Add ``id`` and ``scored_at_iso``, the document's id and scoring time as client-facing strings."""
    return documents.withColumns(
        {
            "id": F.col("prediction_id").cast("string"),
            "scored_at_iso": iso_timestamp(F.col("scored_at")),
        }
    )


def matches_listing_filters(label: str | None, sex: str | None) -> Column:
    """Build the predicate for a listing's filters. A missing or empty filter matches every document."""
    matches_label = F.col("prediction_label") == label if label else F.lit(True)
    return matches_label & (F.col("sex") == sex.upper()) if sex else matches_label


def _page(
    store: DataFrame, label: str | None, sex: str | None, limit: int
) -> DataFrame:
    page = top_n(
        store.filter(matches_listing_filters(label, sex)),
        newest_first_order(),
        limit,
        "list_rank",
    )
    return with_client_keys(page).withColumn(
        "total", F.count("*").over(Window.partitionBy()).cast("int")
    )
