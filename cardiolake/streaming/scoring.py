"""Streaming job that scores messages from the topic and writes them to the prediction store."""

import logging
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardiolake.functions.labels import scored_day
from cardiolake.functions.times import utc_now
from cardiolake.operators.layout import repartition_if_needed
from cardiolake.risk.model import load_model_or_none
from cardiolake.risk.scoring import score_messages
from cardiolake.schema import DOCUMENT_SCHEMA, MESSAGE_KEY
from cardiolake.sources import files
from cardiolake.sources.batch_table import append_batch, read_batches
from cardiolake.streaming.runs import StreamRun

logger = logging.getLogger(__name__)

STORE_SCHEMA = f"{DOCUMENT_SCHEMA}, topic_partition bigint, topic_offset bigint, readable boolean, scorer string"


def start_scoring(
    messages: DataFrame,
    model_path: str,
    store_path: str,
    run: StreamRun,
    on_batch_written: Callable[[int], None] | None = None,
) -> StreamingQuery:
    """Score each message and append it to the store exactly once, with its micro-batch timestamp.

    The model is loaded at startup; if loading fails, the query logs a warning and continues without one.
    ``on_batch_written`` receives the batch ID after the write and before the checkpoint commit.

    Output is partitioned by ``scored_day``. A replayed batch keeps its original timestamp, so it resolves to the
    same partition as its earlier write. An existing store without day partitions keeps that layout, because Spark
    cannot read a mix of both layouts.
    """
    model = load_model_or_none(messages.sparkSession, model_path)
    partition_by_day = not files.matching(
        messages.sparkSession, f"{store_path}/batch_id=*"
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        output_dir = (
            f"{store_path}/scored_day={batch.select(scored_day()).first()[0]}"
            if partition_by_day
            else store_path
        )
        append_batch(
            score_messages(repartition_if_needed(batch, *MESSAGE_KEY), model),
            output_dir,
            batch_id,
        )
        logger.info("Stored micro-batch %d in %s", batch_id, store_path)
        if on_batch_written:
            on_batch_written(batch_id)

    return run.for_each_batch(
        messages.select(*MESSAGE_KEY, "payload", utc_now().alias("scored_at")),
        write_batch,
        store_path,
    )


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Read the documents in the prediction store. This DataFrame is the input to all reports."""
    return read_batches(spark, path, STORE_SCHEMA)
