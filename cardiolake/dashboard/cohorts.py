"""Risk breakdowns by category and by dashboard cohort. String comparisons are exact."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.labels import (
    age_band,
    document_counts,
    finite_probability,
    is_alert,
    newest_first_order,
)
from cardiolake.operators.ranking import top_n_per_group
from cardiolake.reports.arguments import RISK_SUMMARY
from cardiolake.schema import CATEGORICAL_FIELDS, LOW_RISK

COHORT_COLUMNS = ("sex", "age_band", "chest_pain_type")
SUBTOTAL_FLAGS = ("all_sexes", "all_ages", "all_pain_types")


@dataclass(frozen=True)
class Filters:
    """Dashboard filters. Unset filters are ignored, ``sex`` is upper-cased and age bounds are inclusive."""

    sex: str | None = None
    min_age: int | None = None
    max_age: int | None = None
    chest_pain_types: Sequence[str] | None = None


def select_cohort(store: DataFrame, filters: Filters) -> DataFrame:
    """Return the documents that match all given filters. Null values never match a filter."""
    if filters.sex:
        store = store.filter(F.col("sex") == filters.sex.upper())
    if filters.min_age is not None:
        store = store.filter(F.col("age") >= filters.min_age)
    if filters.max_age is not None:
        store = store.filter(F.col("age") <= filters.max_age)
    if filters.chest_pain_types:
        store = store.filter(F.col("chest_pain_type").isin(*filters.chest_pain_types))
    return store


def category_breakdown(store: DataFrame) -> DataFrame:
    """Compute document counts by label and the high-risk share for each non-empty value of each categorical field."""
    high_count = F.count_if(is_alert())
    low_count = F.count_if(F.col("prediction_label") == LOW_RISK)
    return (
        store.unpivot(
            ["prediction_label"], list(CATEGORICAL_FIELDS), "field_name", "category"
        )
        .filter(F.col("category") != "")
        .groupBy("field_name", "category")
        .agg(
            high_count.alias("high_risk"),
            low_count.alias("low_risk"),
            (F.count("*") - high_count - low_count).alias("other_label"),
            F.try_divide(high_count, high_count + low_count).alias("high_risk_share"),
        )
    )


def build_cohort_cube(store: DataFrame) -> DataFrame:
    """Compute risk metrics for every filter combination, with flags that distinguish subtotals from null values.

    The store is pre-aggregated at the finest grain, so only those rows are expanded into the eight grouping sets.
    """
    cohorts = (
        store.withColumn("age_band", age_band())
        .groupBy(*COHORT_COLUMNS)
        .agg(
            *document_counts(),
            F.sum(finite_probability()).alias("probability_sum"),
            F.count(finite_probability()).alias("with_probability"),
        )
    )
    cube = cohorts.cube(*COHORT_COLUMNS).agg(
        *(
            (F.grouping(name) == 1).alias(flag)
            for name, flag in zip(COHORT_COLUMNS, SUBTOTAL_FLAGS, strict=True)
        ),
        F.sum("documents").alias("documents"),
        F.sum("alerts").alias("alerts"),
        F.try_divide(F.sum("probability_sum"), F.sum("with_probability")).alias(
            "mean_probability"
        ),
    )
    return cube.select(
        *SUBTOTAL_FLAGS, *COHORT_COLUMNS, "documents", "alerts", "mean_probability"
    )


def cohort_alerts(
    store: DataFrame, limit: int = RISK_SUMMARY.default_limit
) -> DataFrame:
    """Return the latest alerts for each cohort, along with the cohort's total alert count."""
    alerts = store.filter(is_alert()).withColumn("age_band", age_band())
    # Use a struct as a null-safe join key, so cohorts with null fields still match.
    cohort_key = F.struct(*COHORT_COLUMNS).alias("cohort")
    latest_alerts = top_n_per_group(
        alerts, COHORT_COLUMNS, newest_first_order(), limit, "alert_rank"
    ).select("*", cohort_key)
    counts = (
        alerts.groupBy(*COHORT_COLUMNS)
        .count()
        .select(cohort_key, F.col("count").alias("cohort_alerts"))
    )
    return latest_alerts.join(counts, "cohort").select(
        "prediction_id",
        *COHORT_COLUMNS,
        "alert_rank",
        "cohort_alerts",
        "probability",
        "scored_at",
    )
