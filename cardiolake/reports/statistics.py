"""Summary statistics for the prediction store."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.labels import finite_probability

PROBABILITY_DIGITS = 4


def store_statistics(store: DataFrame) -> DataFrame:
    """Compute the total count, counts by label, mean probability, and counts by sex and label in a single scan.

    Returns one nested row. The total includes every document. ``risk_distribution`` excludes null labels, and
    ``by_sex`` excludes documents whose sex or label is null or empty.
    """
    label = F.col("prediction_label")
    sex = F.col("sex")
    aggregations = {"documents": F.count("*"), **probability_sums()}
    by_sex = F.when((sex != "") & (label != ""), F.struct(sex, label, "documents"))
    label_totals = (
        store.groupBy(sex, label)
        .agg(*(expression.alias(name) for name, expression in aggregations.items()))
        .groupBy(label)
        .agg(
            *(F.sum(name).alias(name) for name in aggregations),
            F.collect_list(by_sex).alias("by_sex")
        )
    )
    distribution = F.collect_list(
        F.when(label.isNotNull(), F.struct(label, "documents"))
    )
    return label_totals.agg(
        F.coalesce(F.sum("documents"), F.lit(0)).alias("total_patients"),
        F.sort_array(distribution).alias("risk_distribution"),
        mean_probability_from_sums(F.sum),
        F.sort_array(F.flatten(F.collect_list("by_sex"))).alias("by_sex"),
    )


def probability_sums() -> dict[str, Column]:
    """Return additive partial aggregates for the mean probability.

    Summing as decimals prevents floating-point error from pushing a mean just below a rounding midpoint.
    """
    decimal_probability = finite_probability().try_cast("decimal(20, 15)")
    return {
        "with_probability": F.count(finite_probability()),
        "exact_sum": F.coalesce(F.sum(decimal_probability), F.lit(0)),
        "oversized_sum": F.coalesce(
            F.sum(F.when(decimal_probability.isNull(), finite_probability())),
            F.lit(0.0),
        ),
    }


def mean_probability_from_sums(get_total: Callable[[str], Column]) -> Column:
    """Compute the rounded ``mean_probability`` from ``probability_sums`` totals, or 0 if no probability is finite."""
    count, exact_sum, oversized_sum = map(get_total, probability_sums())
    exact_mean, approx_mean = (
        F.round(F.try_divide(total, count), PROBABILITY_DIGITS)
        for total in (exact_sum, exact_sum + oversized_sum)
    )
    return F.coalesce(
        F.when(oversized_sum == 0, exact_mean.cast("double")), approx_mean, F.lit(0.0)
    ).alias("mean_probability")


def label_distribution(store: DataFrame) -> DataFrame:
    """Return the document count and share of the total for each label, including null."""
    counts = store.groupBy("prediction_label").agg(F.count("*").alias("documents"))
    return counts.withColumn(
        "share", F.col("documents") / counts.agg(F.sum("documents")).scalar()
    )
