"""Append-only streams for message archiving, message deduplication and text classification."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardiolake.schema import MESSAGE_SCHEMA, TABLE_SCHEMAS
from cardiolake.streaming.runs import StreamRun
from cardiolake.text.classifier import classify

DEDUP_KEY = ("device_id", "sent_at", "payload_sha256")
ARCHIVE_SCHEMA = f"{MESSAGE_SCHEMA}, received_day date"
DEDUPLICATED_SCHEMA = f"{MESSAGE_SCHEMA}, payload_sha256 string"
CLASSIFIED_SCHEMA = (
    f"{TABLE_SCHEMAS['sentiment_texts']}, predicted string, confidence double"
)


def start_archive(messages: DataFrame, path: str, run: StreamRun) -> StreamingQuery:
    """Append every message unchanged to an archive partitioned by ``received_day``. The source limits batch size."""
    return run.append(
        messages.withColumn("received_day", F.col("received_at").cast("date")),
        path,
        ["received_day"],
    )


def archive_inventory(archived: DataFrame) -> DataFrame:
    """Summarize the archive by day and topic partition, to check it against the topic before retention expires."""
    return archived.groupBy("received_day", "topic_partition").agg(
        F.count("*").alias("messages"),
        F.min("topic_offset").alias("first_offset"),
        F.max("topic_offset").alias("last_offset"),
        F.count_if(F.col("payload").isNull()).alias("null_payloads"),
        F.coalesce(F.sum(F.octet_length("payload")), F.lit(0)).alias("payload_bytes"),
    )


def start_deduplication(
    messages: DataFrame, path: str, run: StreamRun
) -> StreamingQuery:
    """Append deduplicated messages. Messages with the same device, send time and payload are treated as retries."""
    hashed_messages = messages.withColumn("payload_sha256", F.sha2("payload", 256))
    return run.append(
        deduplicate_stream(hashed_messages, DEDUP_KEY), path, large_state=True
    )


def start_text_classification(
    texts: DataFrame, model_path: str, path: str, run: StreamRun
) -> StreamingQuery:
    """Deduplicate texts by ID, classify them with the saved model and append them to a table."""
    classified = classify(
        deduplicate_stream(texts, ["text_id"]), PipelineModel.load(model_path)
    )
    return run.append(classified, path, large_state=True)


def daily_sentiments(classified: DataFrame) -> DataFrame:
    """Count classified texts by posting day and predicted class. Texts without a timestamp fall under a null day."""
    posted_day = F.col("posted_at").cast("date").alias("posted_day")
    return classified.groupBy(posted_day, "predicted").agg(F.count("*").alias("texts"))


def deduplicate_stream(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate a stream by key. Duplicates can arrive arbitrarily late, so state is kept without a watermark.

    Unlike batch deduplication, streaming deduplication shuffles every row. To limit skew, each task first deduplicates
    within its Arrow batches, so a key with millions of duplicates sends only a few thousand to its state partition.
    """
    key = list(key)

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = pa.Table.from_batches([batch.select(key)]).append_column(
                "_row", pa.array(np.arange(len(batch)))
            )
            first_indices = keys.group_by(key, use_threads=False).aggregate(
                [("_row", "min")]
            )
            yield batch.take(first_indices["_row_min"].combine_chunks())

    return df.mapInArrow(deduplicate_batches, df.schema).dropDuplicates(key)
