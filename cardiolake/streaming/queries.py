"""Streaming queries over a data directory.

Each query processes a full table, writes to the shared scratch directory and returns its output.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cardiolake.operators.layout import is_underpartitioned
from cardiolake.operators.reshape import create_local_dataframe
from cardiolake.schema import FIELDS, MESSAGE_KEY
from cardiolake.sources.keyed_table import KeyedTable
from cardiolake.sources.models import save_model
from cardiolake.sources.scratch import scratch_path
from cardiolake.sources.streams import stream_backlog, stream_table
from cardiolake.sources.tables import read_parquet, read_table
from cardiolake.streaming import archive, live_tables, sessions
from cardiolake.streaming.runs import StreamRun, await_streams
from cardiolake.streaming.scoring import read_store, start_scoring
from cardiolake.text.classifier import fit_classifier
from cardiolake.text.terms import deduplicate_texts, collect_stop_words

BACKLOG_SLICES = 3


def stream_score_without_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring stream without a model, falling back to each record's own outcome as its prediction."""
    return _score_topic(spark, data_dir, scratch_path(spark, "model"))


def stream_archive_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the topic's backlog in bounded micro-batches and return counts by day and partition."""
    base_dir = scratch_path(spark, "archive")
    backlog = stream_backlog(spark, data_dir, BACKLOG_SLICES)
    await_streams(
        archive.start_archive(
            backlog, f"{base_dir}/output", StreamRun(f"{base_dir}/progress")
        )
    )
    return archive.archive_inventory(
        read_parquet(spark, f"{base_dir}/output", archive.ARCHIVE_SCHEMA)
    )


def stream_drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop duplicates caused by producer retries, so that an examination raises at most one alert."""
    messages, path, run = _create_stream_context(spark, data_dir, "record_messages")
    await_streams(archive.start_deduplication(messages, path, run))
    return read_parquet(spark, path, archive.DEDUPLICATED_SCHEMA).select(
        *archive.DEDUP_KEY, *MESSAGE_KEY
    )


def stream_running_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running statistics by sex and label as predictions arrive."""
    context = _create_stream_context(spark, data_dir, "stored_predictions")
    return _update_live_table(
        context, live_tables.running_stats_table, live_tables.start_running_stats
    )


def stream_sliding_alert_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the alert rate over a one-hour window that slides every five minutes."""
    context = _create_stream_context(spark, data_dir, "stored_predictions")
    return _update_live_table(
        context, live_tables.alert_rate_table, live_tables.start_alert_rate
    )


def stream_active_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a table of the 100 latest alerts as predictions arrive."""
    context = _create_stream_context(spark, data_dir, "stored_predictions")
    return _update_live_table(
        context, live_tables.active_alerts_table, live_tables.start_active_alerts
    )


def stream_alert_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages and alerts per five-minute window of examination time, writing late messages separately."""
    messages, path, run = _create_stream_context(
        spark, data_dir, "record_messages", spread_by=MESSAGE_KEY
    )
    table = live_tables.alert_windows_table(spark, f"{path}/windows")
    await_streams(
        *live_tables.start_alert_windows(messages, table, f"{path}/late", run)
    )
    return table.read()


def stream_device_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain one status row per device with its latest message and counts."""
    context = _create_stream_context(
        spark, data_dir, "record_messages", spread_by=MESSAGE_KEY
    )
    return _update_live_table(
        context, live_tables.device_status_table, live_tables.start_device_status
    )


def stream_device_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each device's messages to show when producers start, stop or loop."""
    context = _create_stream_context(spark, data_dir, "record_messages")
    return _update_live_table(context, sessions.sessions_table, sessions.start_sessions)


def stream_sentiment_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a sentiment model, classify and store incoming texts, and return daily sentiment counts."""
    training_texts = deduplicate_texts(read_table(spark, data_dir, "sentiment_texts"))
    model = fit_classifier(
        training_texts, collect_stop_words(read_table(spark, data_dir, "stop_words"))
    )
    if model is None:
        return archive.daily_sentiments(
            create_local_dataframe(spark, archive.CLASSIFIED_SCHEMA, [])
        )
    model_path = scratch_path(spark, "sentiment-model")
    save_model(model, model_path)
    texts, path, run = _create_stream_context(spark, data_dir, "sentiment_texts")
    await_streams(archive.start_text_classification(texts, model_path, path, run))
    return archive.daily_sentiments(
        read_parquet(spark, path, archive.CLASSIFIED_SCHEMA)
    )


class _StreamContext(NamedTuple):
    rows: DataFrame
    output_path: str
    run: StreamRun


def _create_stream_context(
    spark: SparkSession, data_dir: str, table_name: str, spread_by: Sequence[str] = ()
) -> _StreamContext:
    """Open a table as a stream, with new output and checkpoint paths.

    A table with fewer input splits than cores gets one state partition per core. If per-row processing is
    expensive, pass a key as ``spread_by`` to also repartition such a table's rows across the cores.
    """
    df = stream_table(spark, data_dir, table_name)
    state_partitions = None
    if is_underpartitioned(read_table(spark, data_dir, table_name)):
        state_partitions = spark.sparkContext.defaultParallelism
        df = df.repartition(state_partitions, *spread_by) if spread_by else df
    base_dir = scratch_path(spark, "stream")
    return _StreamContext(
        df,
        f"{base_dir}/output",
        StreamRun(f"{base_dir}/progress", state_partitions=state_partitions),
    )


def _score_topic(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    messages, path, run = _create_stream_context(spark, data_dir, "record_messages")
    await_streams(start_scoring(messages, model_path, path, run))
    return read_store(spark, path).select(
        *MESSAGE_KEY, "readable", *FIELDS, "probability", "prediction_label"
    )


def _update_live_table(
    context: _StreamContext,
    open_table: Callable[[SparkSession, str], KeyedTable],
    start_query: Callable[[DataFrame, KeyedTable, StreamRun], StreamingQuery],
) -> DataFrame:
    table = open_table(context.rows.sparkSession, context.output_path)
    await_streams(start_query(context.rows, table, context.run))
    return table.read()
