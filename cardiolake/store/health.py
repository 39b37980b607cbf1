"""Prediction store health checks: field-level data quality, duplicate records and scoring gaps."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.functions.labels import document_counts, scored_day
from cardiolake.functions.numbers import finite_or_null
from cardiolake.functions.times import interval_literal, to_microseconds, period_start
from cardiolake.operators.ordered import with_previous_in_blocks
from cardiolake.operators.reshape import create_local_dataframe
from cardiolake.schema import CATEGORICAL_FIELDS, FIELDS

PROFILED_FIELDS = (*FIELDS, "prediction_label", "probability")
DASHBOARD_REFRESH = "5 minutes"
# 2 ** 14 registers give a standard error below 1%.
DISTINCT_SKETCH_BITS = 14


def profile_fields(store: DataFrame) -> DataFrame:
    """Profile each clinical and score field: nulls, placeholders (0 or empty string), exact distinct count, min/max."""
    number = F.col("number")
    text = F.col("text")
    doc_count = F.col("documents")
    value_counts = (
        store.select(F.inline(F.array(*map(_profile_value_struct, PROFILED_FIELDS))))
        .groupBy("field_name", number, text)
        .agg(F.count("*").alias("documents"))
    )
    zero_counts = create_local_dataframe(
        store.sparkSession,
        "field_name string, documents bigint",
        ((n, 0) for n in PROFILED_FIELDS),
    )
    has_value = number.isNotNull() | text.isNotNull()

    def count_documents_if(condition: Column) -> Column:
        return F.sum(F.when(condition, doc_count).otherwise(0))

    return (
        value_counts.unionByName(zero_counts, allowMissingColumns=True)
        .groupBy("field_name")
        .agg(
            count_documents_if(~has_value).alias("null_values"),
            count_documents_if(has_value).alias("filled_values"),
            count_documents_if((number == 0) | (text == "")).alias(
                "placeholder_values"
            ),
            F.count_if(has_value).alias("distinct_values"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            F.max(F.length(text)).alias("max_length"),
        )
    )


def _profile_value_struct(name: str) -> Column:
    is_text = name in (*CATEGORICAL_FIELDS, "prediction_label")
    number, text = (
        (F.lit(None), F.col(name))
        if is_text
        else (finite_or_null(F.col(name)), F.lit(None))
    )
    return F.struct(
        F.lit(name).alias("field_name"),
        number.cast("double").alias("number"),
        text.cast("string").alias("text"),
    )


def find_scoring_gaps(
    store: DataFrame, gap_threshold: str = DASHBOARD_REFRESH
) -> DataFrame:
    """Find gaps longer than ``gap_threshold`` between consecutive scoring times, with the batch that ended each gap.

    Such a gap cannot fit inside a tumbling window of that length, so only each window's first batch and last
    timestamp are compared.
    """
    windows = (
        store.filter(F.col("scored_at").isNotNull())
        .groupBy("scored_at")
        .agg(*document_counts())
        .groupBy(F.window("scored_at", gap_threshold))
        .agg(
            F.min(F.struct("scored_at", "documents", "alerts")).alias("first"),
            F.max("scored_at").alias("last_at"),
        )
    )
    paused_at = F.col("previous.last_at")
    resumed_at = F.col("first.scored_at")
    return (
        with_previous_in_blocks(
            windows, [], ["last_at"], [], block=F.col("last_at").cast("date")
        )
        .filter(resumed_at - paused_at > interval_literal(gap_threshold))
        .select(
            paused_at.alias("paused_at"),
            resumed_at.alias("resumed_at"),
            (to_microseconds(resumed_at - paused_at) / 1_000_000).alias(
                "pause_seconds"
            ),
            F.col("first.documents").alias("catchup_documents"),
            F.col("first.alerts").alias("catchup_alerts"),
        )
    )


def daily_throughput(store: DataFrame) -> DataFrame:
    """Compute daily scoring throughput: micro-batch count, size and mean interval, and peak documents per minute."""
    first_at = F.min("first_at")
    last_at = F.max("last_at")
    batch_count = F.sum("batches")
    minute_stats = (
        store.groupBy("scored_at")
        .count()
        .groupBy(period_start("scored_at", "1 minute").alias("minute"))
        .agg(
            F.count("*").alias("batches"),
            F.sum("count").alias("documents"),
            F.max("count").alias("largest_batch"),
            F.min("scored_at").alias("first_at"),
            F.max("scored_at").alias("last_at"),
        )
    )
    return minute_stats.groupBy(F.col("minute").cast("date").alias("scored_day")).agg(
        batch_count.alias("batches"),
        F.sum("documents").alias("documents"),
        F.max("largest_batch").alias("largest_batch"),
        F.max("documents").alias("peak_per_minute"),
        F.try_divide(
            to_microseconds(last_at - first_at) / 1_000_000, batch_count - 1
        ).alias("mean_spacing_seconds"),
    )


def estimate_distinct_records(store: DataFrame) -> DataFrame:
    """Return the document count for each day, with approximate daily and cumulative distinct record counts.

    Each day is aggregated into one HyperLogLog sketch, so the cumulative union processes only one row per day.
    """
    # xxhash64 skips nulls, so also hash a null indicator for each field.
    record_hash = F.xxhash64(*FIELDS, *(F.col(name).isNull() for name in FIELDS))
    daily_sketches = (
        store.filter(F.col("scored_at").isNotNull())
        .select(scored_day(), record_hash.alias("record"))
        .groupBy("scored_day")
        .agg(
            F.count("*").alias("documents"),
            F.hll_sketch_agg("record", DISTINCT_SKETCH_BITS).alias("sketch"),
        )
    )
    cumulative_window = Window.orderBy("scored_day").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return daily_sketches.select(
        "scored_day",
        "documents",
        F.hll_sketch_estimate("sketch").alias("distinct_records"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch").over(cumulative_window)).alias(
            "distinct_to_date"
        ),
    )
