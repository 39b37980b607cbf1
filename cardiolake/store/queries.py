"""Prediction store jobs that read from a data directory and write any output to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.operators.layout import repartition_if_needed
from cardiolake.sources.scratch import scratch_path
from cardiolake.sources.tables import stored_documents
from cardiolake.store import health, maintenance

INCREMENTS = 3


def compact_prediction_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rewrite the store partitioned by day, removing duplicates left by replays after a crash."""
    return maintenance.compact_store(
        stored_documents(spark, data_dir), scratch_path(spark, "compacted-store")
    )


def upsert_latest_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally upsert the entire store into a table of the latest prediction for each record."""
    table = maintenance.latest_predictions_table(
        spark, scratch_path(spark, "latest-predictions")
    )
    for tag, increment in maintenance.split_into_increments(
        stored_documents(spark, data_dir), INCREMENTS
    ).items():
        maintenance.upsert_increment(table, increment, tag)
    return table.read()


def export_predictions_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the store as JSON Lines and return each exported line with its ID and timestamp."""
    path = scratch_path(spark, "export")
    maintenance.export_documents(
        repartition_if_needed(stored_documents(spark, data_dir), "prediction_id"), path
    )
    id_and_timestamp = F.json_tuple("value", "_id", "timestamp").alias(
        "id", "scored_at_iso"
    )
    return spark.read.text(path).select(
        id_and_timestamp, F.col("value").alias("document")
    )


def store_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every clinical and score field for nulls, placeholders, spelling variants and out-of-range values."""
    return health.profile_fields(stored_documents(spark, data_dir))


def scoring_pauses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scoring gaps longer than five minutes, with the size of each catch-up batch."""
    return health.find_scoring_gaps(stored_documents(spark, data_dir))


def scoring_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size and frequency of the scoring stream's micro-batches for each day."""
    return health.daily_throughput(stored_documents(spark, data_dir))


def approx_distinct_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the daily and cumulative number of distinct records in the store."""
    return health.estimate_distinct_records(stored_documents(spark, data_dir))
