"""Statistics of clinical measures by predicted risk. Zeros and impossible values are included as stored."""

from collections.abc import Sequence
from itertools import combinations, product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.draws import SEED, uniform_draw
from cardiolake.functions.labels import document_counts, has_risk_label, risk_indicator
from cardiolake.functions.numbers import finite_or_null, floor_to_multiple, pearson
from cardiolake.operators.ordered import running_totals
from cardiolake.operators.ranking import top_n_per_group
from cardiolake.operators.reshape import melt, create_local_dataframe
from cardiolake.operators.sketches import estimate_quantiles
from cardiolake.schema import MEASURES, RISK_LABELS

RISK = "risk"
ALL_PAIRS = tuple(combinations((*MEASURES, RISK), 2))
# Grid bin width for each measure plotted on the scatter charts.
SCATTER_BIN_WIDTHS = {"age": 5, "cholesterol": 20, "max_hr": 10}
RANGE_PERCENTILES = (5, 25, 50, 75, 95)


def compute_correlations(
    predictions_df: DataFrame, pairs: Sequence[tuple[str, str]] = ALL_PAIRS
) -> DataFrame:
    """Compute the Pearson correlation for each variable pair, using documents where both values are present."""

    def get_variable_column(name: str) -> Column:
        return (risk_indicator() if name == RISK else finite_or_null(F.col(name))).cast(
            "double"
        )

    pair_structs = (
        F.struct(
            F.lit(pair_index).alias("pair"),
            get_variable_column(a).alias("x"),
            get_variable_column(b).alias("y"),
        )
        for pair_index, (a, b) in enumerate(pairs)
    )
    correlations_df = (
        predictions_df.select(F.inline(F.array(*pair_structs)))
        .dropna()
        .groupBy("pair")
        .agg(
            F.count("*").alias("pairs"),
            pearson(F.col("x"), F.col("y")).alias("correlation"),
        )
    )
    pair_names_df = create_local_dataframe(
        predictions_df.sparkSession,
        "pair int, variable_a string, variable_b string",
        ((n, *p) for n, p in enumerate(pairs)),
    )
    return (
        pair_names_df.join(correlations_df, "pair", "left")
        .drop("pair")
        .fillna(0, "pairs")
    )


def summarize_measures_by_label(predictions_df: DataFrame) -> DataFrame:
    """Compute the count, mean, exact median and sample standard deviation per label and measure.

    All four are derived from value frequencies, so no task has to collect all of a group's values.
    """
    group_cols = ["prediction_label", "measure"]
    value = F.col("value")
    frequency = F.col("times")
    total_count = F.col("times_total")
    histogram_df = (
        _unpivot_measures(predictions_df)
        .groupBy(*group_cols, value)
        .agg(F.count("*").alias("times"))
    )
    cumulative_df = running_totals(
        histogram_df.withColumn("mass", frequency * value),
        group_cols,
        ["value"],
        ["times", "mass"],
    )
    mean = F.col("mass_total") / total_count
    lower_median = F.min(F.when(2 * F.col("times_through") >= total_count, value))
    upper_median = F.min(F.when(2 * F.col("times_through") > total_count, value))
    stats_df = cumulative_df.groupBy(*group_cols).agg(
        F.sum(frequency).alias("value_count"),
        F.max(mean).alias("mean_value"),
        (lower_median / 2 + upper_median / 2).alias("median_value"),
        F.sqrt(
            F.try_divide(F.sum(frequency * (value - mean) ** 2), F.sum(frequency) - 1)
        ).alias("stddev_value"),
    )
    all_groups_df = create_local_dataframe(
        predictions_df.sparkSession,
        "prediction_label string, measure string",
        product(RISK_LABELS, MEASURES),
    )
    return all_groups_df.join(stats_df, group_cols, "left").fillna(0, "value_count")


def estimate_measure_percentiles(predictions_df: DataFrame) -> DataFrame:
    """Estimate percentiles per label and measure using a quantile sketch."""
    group_cols = ["prediction_label", "measure"]
    quantiles_df = estimate_quantiles(
        _unpivot_measures(predictions_df),
        group_cols,
        "value",
        [percent / 100 for percent in RANGE_PERCENTILES],
    )
    percentiles = F.inline(
        F.arrays_zip(F.lit(list(RANGE_PERCENTILES)), "quantiles")
    ).alias("percent", "estimate")
    return quantiles_df.select("*", percentiles).select(
        *group_cols, "percent", "value_count", "estimate"
    )


def build_scatter_grids(predictions_df: DataFrame) -> DataFrame:
    """Bin the full dataset into a 2D grid for each scatter chart, counting documents and alerts per cell."""
    cell_structs = (
        F.struct(
            F.lit(x).alias("x_field"),
            F.lit(y).alias("y_field"),
            floor_to_multiple(F.col(x), SCATTER_BIN_WIDTHS[x]).alias("x_from"),
            floor_to_multiple(F.col(y), SCATTER_BIN_WIDTHS[y]).alias("y_from"),
        )
        for x, y in combinations(SCATTER_BIN_WIDTHS, 2)
    )
    return (
        predictions_df.select("prediction_label", F.inline(F.array(*cell_structs)))
        .dropna(subset=["x_from", "y_from"])
        .groupBy("x_field", "y_field", "x_from", "y_from")
        .agg(*document_counts())
    )


def sample_scatter_points(
    predictions_df: DataFrame, samples_per_label: int = 500, seed: int = SEED
) -> DataFrame:
    """Return a deterministic uniform sample per label, excluding documents missing any plotted measure."""
    eligible_df = predictions_df.filter(has_risk_label()).dropna(
        subset=list(SCATTER_BIN_WIDTHS)
    )
    sort_keys = [uniform_draw(["prediction_id"], seed), "prediction_id"]
    sampled_df = top_n_per_group(
        eligible_df, ["prediction_label"], sort_keys, samples_per_label, "draw_no"
    )
    return sampled_df.select(
        "prediction_id", "prediction_label", *SCATTER_BIN_WIDTHS, "probability"
    )


def _unpivot_measures(predictions_df: DataFrame) -> DataFrame:
    measure_cols = {
        name: finite_or_null(F.col(name)).cast("double") for name in MEASURES
    }
    unpivoted_df = melt(
        predictions_df.filter(has_risk_label()),
        ["prediction_label"],
        measure_cols,
        "measure",
        "value",
    )
    return unpivoted_df.filter(F.col("value").isNotNull())
