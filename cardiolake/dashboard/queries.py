"""Dashboard jobs that run on a data directory. Any output files are written to the shared scratch directory."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.dashboard.cohorts import (
    Filters,
    category_breakdown,
    cohort_alerts,
    build_cohort_cube,
    select_cohort,
)
from cardiolake.dashboard.measures import (
    compute_correlations,
    estimate_measure_percentiles,
    summarize_measures_by_label,
    build_scatter_grids,
    sample_scatter_points,
)
from cardiolake.dashboard.refresh import to_long_format, refresh_datasets
from cardiolake.dashboard.timeline import daily_alert_rate, label_timeline
from cardiolake.session import run_concurrently
from cardiolake.sources.scratch import scratch_path
from cardiolake.sources.tables import stored_documents

VIEWS = {
    1: Filters(sex="f"),
    2: Filters(min_age=50, max_age=69),
    3: Filters(sex="m", min_age=60, chest_pain_types=("ASY", "TA")),
}


def refresh_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the four dashboard datasets from a single store snapshot, and return them in long format."""
    return to_long_format(
        refresh_datasets(
            stored_documents(spark, data_dir), scratch_path(spark, "dashboard")
        )
    )


def dashboard_filter_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the four datasets for women, for ages 50 to 69, and for men aged 60+ with chest pain type ASY or TA."""
    store = stored_documents(spark, data_dir)
    output_dir = scratch_path(spark, "dashboard")

    def refresh_view(view_no: int) -> DataFrame:
        datasets = refresh_datasets(
            store, f"{output_dir}/view{view_no}", VIEWS[view_no]
        )
        return to_long_format(datasets).select(F.lit(view_no).alias("view_no"), "*")

    return reduce(
        DataFrame.union,
        run_concurrently(spark, (partial(refresh_view, view_no) for view_no in VIEWS)),
    )


def alerts_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count predictions by hour and label for the alert timeline."""
    return label_timeline(stored_documents(spark, data_dir)).withColumnRenamed(
        "period_start", "hour_start"
    )


def alert_rate_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily alert rate, the seven-day rolling rate and the cumulative alert count."""
    return daily_alert_rate(stored_documents(spark, data_dir))


def clinical_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate the clinical measures with each other and with predicted risk."""
    return compute_correlations(stored_documents(spark, data_dir))


def clinical_means_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare summary statistics of each measure between high-risk and low-risk records."""
    return summarize_measures_by_label(stored_documents(spark, data_dir))


def approx_clinical_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of each measure by label, for the range charts."""
    return estimate_measure_percentiles(stored_documents(spark, data_dir))


def clinical_scatter_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin age, cholesterol and heart rate into 2D grids for the scatter charts, without sampling."""
    return build_scatter_grids(stored_documents(spark, data_dir))


def scatter_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 500 documents per risk label from the full history, for the scatter chart."""
    return sample_scatter_points(stored_documents(spark, data_dir))


def risk_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break the risk distribution down by each categorical field."""
    return category_breakdown(stored_documents(spark, data_dir))


def cohort_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract women aged 50 to 69 whose chest pain type is asymptomatic or typical angina."""
    return select_cohort(
        stored_documents(spark, data_dir), Filters("f", 50, 69, ["ASY", "TA"])
    )


def cohort_risk_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute risk metrics for every filter combination, including subtotals."""
    return build_cohort_cube(stored_documents(spark, data_dir))


def newest_alerts_per_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precompute the table of active alerts for every cohort."""
    return cohort_alerts(stored_documents(spark, data_dir))
