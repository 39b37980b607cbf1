"""Message jobs that read from a data directory. Any files they write go to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.messages.traffic import (
    delivery_delay_stats,
    find_frequent_payloads,
    find_offset_gaps,
    partition_load,
)
from cardiolake.messages.validation import (
    audit_fields,
    find_unseen_categories,
    sort_messages,
)
from cardiolake.operators.layout import repartition_if_needed
from cardiolake.schema import MESSAGE_KEY
from cardiolake.sources.scratch import scratch_path
from cardiolake.sources.tables import read_table


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split messages into complete and quarantined tables, and return the reason for each quarantined message."""
    messages = repartition_if_needed(_read_messages(spark, data_dir), *MESSAGE_KEY)
    _, quarantined = sort_messages(messages, scratch_path(spark, "sorted-messages"))
    payload_size = F.octet_length("payload").cast("bigint").alias("payload_bytes")
    return quarantined.select(
        *MESSAGE_KEY, "device_id", "reason", "bad_fields", payload_size
    )


def message_field_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing, null and mistyped values for each message field."""
    return audit_fields(
        repartition_if_needed(_read_messages(spark, data_dir), *MESSAGE_KEY)
    )


def unseen_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """List categorical values in messages that are out of vocabulary for a model trained on the study."""
    messages = repartition_if_needed(_read_messages(spark, data_dir), *MESSAGE_KEY)
    return find_unseen_categories(
        messages, read_table(spark, data_dir, "study_records")
    )


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing offset ranges in the topic, which indicate lost records."""
    return find_offset_gaps(_read_messages(spark, data_dir))


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly load per topic partition to reveal skew."""
    return partition_load(_read_messages(spark, data_dir))


def approx_delivery_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate hourly device-to-topic delivery latency."""
    return delivery_delay_stats(_read_messages(spark, data_dir))


def approx_flooding_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter payloads in the topic, such as repeatedly resent or self-test records."""
    return find_frequent_payloads(_read_messages(spark, data_dir))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "record_messages")
