"""The four datasets that the dashboard loads on each refresh."""

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolake.dashboard.cohorts import Filters, select_cohort
from cardiolake.dashboard.measures import RISK, SCATTER_BIN_WIDTHS, compute_correlations
from cardiolake.dashboard.timeline import label_timeline
from cardiolake.functions.labels import has_risk_label, is_alert, newest_first_order
from cardiolake.operators.ranking import top_n
from cardiolake.reports.arguments import RISK_SUMMARY
from cardiolake.reports.statistics import label_distribution
from cardiolake.schema import HIGH_RISK
from cardiolake.session import run_concurrently
from cardiolake.sources.tables import replace_table


def refresh_datasets(
    store: DataFrame, path: str, filters: Filters = Filters()
) -> dict[str, DataFrame]:
    """Overwrite the ``distribution``, ``timeline``, ``correlation`` and ``alerts`` tables under ``path``.

    Only documents that match the filters are included. Spark lists a table's files once, when the DataFrame is
    created, and the store is append-only. All datasets built from ``store`` therefore see the same snapshot, even
    while scoring is running, and each reads only the columns it needs.
    """
    labelled = select_cohort(store, filters).filter(has_risk_label())
    datasets = {
        "distribution": label_distribution(labelled),
        "timeline": label_timeline(labelled, "1 day"),
        "correlation": compute_correlations(
            labelled, [(name, RISK) for name in SCATTER_BIN_WIDTHS]
        ),
        "alerts": top_n(
            labelled.filter(is_alert()),
            newest_first_order(),
            RISK_SUMMARY.default_limit,
            "alert_rank",
        ),
    }
    writes = (
        partial(replace_table, df, f"{path}/{name}") for name, df in datasets.items()
    )
    return dict(
        zip(datasets, run_concurrently(store.sparkSession, writes), strict=True)
    )


def to_long_format(datasets: dict[str, DataFrame]) -> DataFrame:
    """Union the four datasets into a long-format table of ``dataset``, ``item``, ``series`` and ``amount``."""
    label = F.col("prediction_label")
    high_risk = F.lit(HIGH_RISK)
    column_mappings = {
        "distribution": (F.lit("all"), label, "documents"),
        "timeline": (F.col("period_start").cast("date"), label, "documents"),
        "correlation": (F.col("variable_a"), high_risk, "correlation"),
        "alerts": (F.col("prediction_id"), high_risk, "probability"),
    }
    long_dfs = (
        datasets[name].select(
            F.lit(name).alias("dataset"),
            item.cast("string").alias("item"),
            series.alias("series"),
            F.col(amount).cast("double").alias("amount"),
        )
        for name, (item, series, amount) in column_mappings.items()
    )
    return reduce(DataFrame.union, long_dfs)
