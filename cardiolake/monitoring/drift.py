"""Feature drift between the scored population and the study, measured by the population stability index (PSI)."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.numbers import finite_or_null
from cardiolake.functions.times import week_start
from cardiolake.operators.layout import collect_bounded
from cardiolake.operators.ordered import running_totals
from cardiolake.operators.reshape import melt
from cardiolake.schema import CATEGORICAL_FIELDS, NUMERIC_FEATURES
from cardiolake.sources.scratch import checkpoint

NUMERIC_BINS = 10
MIN_SHARE = 0.0001


def weekly_psi(predictions: DataFrame, study: DataFrame) -> DataFrame:
    """Compute the PSI of each feature per scoring week.

    Numeric features are binned at the study's deciles and categorical features by the study's values; an extra bin holds
    null, non-finite and unseen values. To avoid a cross join of weeks and baseline bins, each feature starts from the
    PSI of a week with all bins empty, and each observed bin then corrects its own term.
    """
    bin_edges = compute_bin_edges(study)
    bins = {
        name: _numeric_bin(F.col(name), bin_edges.get(name, []))
        for name in NUMERIC_FEATURES
    }
    bins |= {name: F.col(name) for name in CATEGORICAL_FIELDS}

    baseline = checkpoint(_baseline_distribution(study, bins))
    observed = checkpoint(_weekly_bin_counts(predictions, bins, baseline))
    totals = observed.groupBy("week_start", "feature").agg(
        F.sum("in_bin").alias("documents")
    )
    per_feature = baseline.groupBy("feature").agg(
        F.sum(_psi_term(F.lit(0), F.col("expected"))).alias("psi_if_empty"),
        F.max(F.when(F.col("bin").isNull(), F.col("expected"))).alias("expected_other"),
    )

    expected = F.coalesce("expected", "expected_other")
    correction = _psi_term(F.col("in_bin") / F.col("documents"), expected) - _psi_term(
        F.lit(0), expected
    )
    psi = F.coalesce(F.max("psi_if_empty"), F.lit(0.0)) + F.sum(correction)
    return (
        observed.join(
            totals.join(per_feature, "feature", "left"), ["week_start", "feature"]
        )
        .groupBy("week_start", "feature", "documents")
        .agg(F.greatest(psi, F.lit(0.0)).alias("psi"))
    )


def compute_bin_edges(study: DataFrame) -> dict[str, list[float]]:
    """Compute the nine exact deciles of each numeric feature that has a finite value in the study."""
    values = {
        name: finite_or_null(F.col(name)).cast("double") for name in NUMERIC_FEATURES
    }
    histogram = (
        melt(study, [], values, "feature", "value")
        .dropna()
        .groupBy("feature", "value")
        .count()
    )
    scaled_rank = NUMERIC_BINS * F.col("count_through")
    deciles = (
        F.min(F.when(scaled_rank >= k * F.col("count_total"), F.col("value")))
        for k in range(1, NUMERIC_BINS)
    )
    bin_edges = (
        running_totals(histogram, ["feature"], ["value"], ["count"])
        .groupBy("feature")
        .agg(F.array(*deciles))
    )
    return dict(collect_bounded(bin_edges, len(NUMERIC_FEATURES), "numeric features"))


def _baseline_distribution(study: DataFrame, bins: dict[str, Column]) -> DataFrame:
    """Compute the ``expected`` fraction of study rows per feature and bin. The catch-all bin is null."""
    counts = melt(study, [], bins, "feature", "bin").groupBy("feature", "bin").count()
    return counts.select(
        "feature",
        "bin",
        (F.col("count") / study.agg(F.count("*")).scalar()).alias("expected"),
    )


def _weekly_bin_counts(
    predictions: DataFrame, bins: dict[str, Column], baseline: DataFrame
) -> DataFrame:
    """Count documents (``in_bin``) per week, feature and bin. Bins missing from the baseline map to the null bin."""
    with_week = predictions.filter(F.col("scored_at").isNotNull()).withColumn(
        "week_start", week_start(F.col("scored_at"))
    )
    return (
        melt(with_week, ["week_start"], bins, "feature", "bin")
        .groupBy("week_start", "feature", "bin")
        .count()
        .join(baseline, ["feature", "bin"], "left")
        .groupBy(
            "week_start",
            "feature",
            F.when(F.col("expected").isNotNull(), F.col("bin")).alias("bin"),
            "expected",
        )
        .agg(F.sum("count").alias("in_bin"))
    )


def _numeric_bin(value: Column, bin_edges: list[float]) -> Column:
    """Return a value's bin label: the number of bin edges below it, or null if the value is null or non-finite."""
    bin_label = F.when(finite_or_null(value).isNull(), None)
    for index, edge in enumerate(bin_edges):
        bin_label = bin_label.when(value <= edge, str(index))
    return bin_label.otherwise(str(len(bin_edges)))


def _psi_term(actual: Column, expected: Column) -> Column:
    actual, expected = (
        F.greatest(share, F.lit(MIN_SHARE)) for share in (actual, expected)
    )
    return (actual - expected) * F.log(actual / expected)
