"""Time series of predictions and alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.functions.labels import document_counts, finite_probability, scored_day
from cardiolake.functions.times import period_start


def label_timeline(store: DataFrame, period: str = "1 hour") -> DataFrame:
    """Compute the document count and mean probability per period and label, excluding null timestamps and labels."""
    return (
        store.dropna(subset=["scored_at", "prediction_label"])
        .groupBy(
            period_start("scored_at", period).alias("period_start"), "prediction_label"
        )
        .agg(
            F.count("*").alias("documents"),
            F.avg(finite_probability()).alias("mean_probability"),
        )
    )


def daily_alert_rate(store: DataFrame) -> DataFrame:
    """Compute the daily alert rate, seven-day rolling rate and cumulative alert count, filling in missing dates.

    The unpartitioned windows process only one row per day, regardless of the store's size.
    """
    day_window = Window.orderBy("scored_day")
    day = F.col("scored_day")
    daily_counts = (
        store.filter(F.col("scored_at").isNotNull())
        .groupBy(scored_day())
        .agg(*document_counts())
    )
    gap_filled = (
        daily_counts.withColumn(
            "until", F.coalesce(F.date_sub(F.lead(day).over(day_window), 1), day)
        )
        .select(
            "documents",
            "alerts",
            F.posexplode(F.sequence(day, "until")).alias("days_later", "scored_day"),
        )
        .withColumns(
            {
                name: F.when(F.col("days_later") == 0, F.col(name)).otherwise(0)
                for name in ("documents", "alerts")
            }
        )
    )
    rolling_window = day_window.rowsBetween(-6, Window.currentRow)
    return gap_filled.select(
        day,
        "documents",
        "alerts",
        F.try_divide("alerts", "documents").alias("alert_rate"),
        F.try_divide(
            F.sum("alerts").over(rolling_window),
            F.sum("documents").over(rolling_window),
        ).alias("alert_rate_7d"),
        F.sum("alerts").over(day_window).alias("cumulative_alerts"),
    )
