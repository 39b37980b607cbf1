"""End-to-end jobs over a data directory. Each runs on a new deployment in the shared scratch directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.functions.labels import is_alert
from cardiolake.plans.service import Deployment
from cardiolake.schema import HIGH_RISK, LOW_RISK, MESSAGE_KEY, MESSAGE_SCHEMA, OUTCOME
from cardiolake.sources.models import save_model
from cardiolake.sources.scratch import scratch_path
from cardiolake.sources.streams import stream_backlog, stream_in_phases
from cardiolake.sources.tables import read_table


def intake_to_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline without a model, from CSV ingestion through the topic and store to the statistics."""
    deployment = Deployment(spark, scratch_path(spark, "service"))
    statistics = deployment.process_delivery(
        read_table(spark, data_dir, "intake_lines")
    )

    def get_label_count(label: str) -> Column:
        return F.coalesce(F.map_from_entries("risk_distribution")[label], F.lit(0))

    high_risk = get_label_count(HIGH_RISK).alias("high_risk")
    low_risk = get_label_count(LOW_RISK).alias("low_risk")
    return statistics.select(
        "total_patients", high_risk, low_risk, "mean_probability", "by_sex"
    )


def stream_resume_after_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fail the scoring stream in the second of three micro-batches, restart it, and count documents per topic partition."""
    deployment = Deployment(spark, scratch_path(spark, "service"))
    deployment.recovery_drill(
        stream_backlog(spark, data_dir, slices=3), stop_in_batch=1
    )
    return (
        deployment.store()
        .groupBy("topic_partition")
        .agg(
            F.count("*").alias("documents"),
            F.count_distinct("topic_offset").alias("distinct_offsets"),
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
            F.count_if(is_alert()).alias("alerts"),
        )
    )
