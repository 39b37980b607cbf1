"""Message topics backed by Kafka or a directory. Both stream the columns of ``MESSAGE_SCHEMA``."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.functions.times import as_utc, utc_now
from cardiolake.operators.layout import broadcast_if_small, row_index_in_partition
from cardiolake.schema import MESSAGE_SCHEMA, PARTITION_BITS
from cardiolake.sources import files
from cardiolake.sources.scratch import checkpoint
from cardiolake.sources.streams import stream_parquet
from cardiolake.sources.tables import read_parquet

KAFKA_SCHEME = "kafka://"
DEFAULT_KAFKA_BATCH_MESSAGES = 100_000_000

_KAFKA_CREATE_TIME = 0


@dataclass(frozen=True)
class FolderTopic:
    """A topic backed by Parquet files, for one publisher at a time. ``batch_limit`` caps files per micro-batch."""

    path: str
    batch_limit: int | None = None

    def publish(self, messages: DataFrame) -> None:
        """Append rows that have a ``payload`` column. Any other columns are also stored, for lineage.

        Each task writes its own topic partition, continuing from that partition's last offset.
        """
        position = {
            "topic_partition": F.spark_partition_id().cast("bigint"),
            "topic_offset": row_index_in_partition(),
        }
        records = messages.withColumns(position | {"received_at": utc_now()})
        if not files.is_missing_or_empty(messages.sparkSession, self.path):
            existing = self.read(messages.sparkSession)
            offsets = checkpoint(
                existing.groupBy("topic_partition").agg(
                    F.max("topic_offset").alias("last_offset")
                )
            )
            records = (
                records.join(
                    broadcast_if_small(offsets, 2**PARTITION_BITS),
                    "topic_partition",
                    "left",
                )
                .withColumn(
                    "topic_offset",
                    F.col("topic_offset")
                    + F.coalesce(F.col("last_offset") + 1, F.lit(0)),
                )
                .drop("last_offset")
            )
        records.write.mode("append").parquet(self.path)

    def read(self, spark: SparkSession, schema: str = MESSAGE_SCHEMA) -> DataFrame:
        """Read all messages published so far."""
        return read_parquet(spark, self.path, schema)

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA, self.batch_limit)


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic. Needs Spark's Kafka connector on the classpath. ``batch_limit`` caps messages per micro-batch."""

    servers: str
    name: str
    batch_limit: int | None = None

    def writer_options(self) -> dict[str, str]:
        """Return the Kafka sink options. Writes must be acknowledged by all in-sync replicas."""
        return {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
            "kafka.acks": "all",
            "kafka.retries": "3",
        }

    def reader_options(self) -> dict[str, str]:
        """Return the Kafka source options. A new query starts at the earliest offsets; restarts use the checkpoint."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
        }
        return options | {
            "maxOffsetsPerTrigger": str(
                self.batch_limit or DEFAULT_KAFKA_BATCH_MESSAGES
            )
        }

    def publish(self, messages: DataFrame) -> None:
        """Publish each row's ``payload`` to the topic."""
        messages.select(F.col("payload").alias("value")).write.format("kafka").options(
            **self.writer_options()
        ).save()

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        return from_kafka_columns(
            spark.readStream.format("kafka").options(**self.reader_options()).load()
        )


Topic = FolderTopic | KafkaTopic


def from_kafka_columns(records: DataFrame) -> DataFrame:
    """Map Kafka records to the message schema. A numeric key becomes the device ID.

    A record has a single timestamp, set by either the producer or the broker. It becomes ``received_at`` either way.
    """
    timestamp = as_utc(F.col("timestamp"))
    return records.select(
        F.col("partition").cast("bigint").alias("topic_partition"),
        F.col("offset").alias("topic_offset"),
        F.col("key").cast("string").try_cast("bigint").alias("device_id"),
        F.when(F.col("timestampType") == _KAFKA_CREATE_TIME, timestamp).alias(
            "sent_at"
        ),
        timestamp.alias("received_at"),
        F.col("value").alias("payload"),
    )


def open_topic(address: str, batch_limit: int | None = None) -> Topic:
    """Return the topic for a ``kafka://host:port[,host:port]/name`` address or a directory path."""
    if not address.startswith(KAFKA_SCHEME):
        return FolderTopic(address, batch_limit)
    servers, _, topic_name = address.removeprefix(KAFKA_SCHEME).partition("/")
    if not servers or not topic_name:
        raise ValueError(
            f"a Kafka address looks like {KAFKA_SCHEME}host:port/topic, not {address!r}"
        )
    return KafkaTopic(servers, topic_name, batch_limit)
