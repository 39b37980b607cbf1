"""Commands that run streaming queries and inspect the tables they maintain."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from cardiolake.cli.command import (
    OUTPUT_OPTION,
    SAVED_MODEL_OPTION,
    STORE_OPTION,
    TABLE_OPTION,
    TEXTS_OPTION,
    TOPIC_OPTION,
    command,
    path_option,
    cli_option,
)
from cardiolake.schema import TABLE_SCHEMAS
from cardiolake.sources.streams import stream_documents, stream_parquet
from cardiolake.sources.topics import open_topic
from cardiolake.store.maintenance import latest_predictions_table
from cardiolake.streaming import live_tables, sessions
from cardiolake.streaming.archive import (
    start_archive,
    start_deduplication,
    start_text_classification,
)
from cardiolake.streaming.runs import StreamRun, await_streams
from cardiolake.streaming.scoring import start_scoring

KEYED_TABLES = {
    "status": live_tables.device_status_table,
    "sessions": sessions.sessions_table,
    "windows": live_tables.alert_windows_table,
    "stats": live_tables.running_stats_table,
    "rate": live_tables.alert_rate_table,
    "alerts": live_tables.active_alerts_table,
    "latest": latest_predictions_table,
}

_KIND_OPTION = cli_option(
    "kind", "which table lies in the folder", choices=KEYED_TABLES
)
_TABLES_OPTION = path_option(
    "--tables", "the folder in which each table has a folder of its name"
)
_RUN_OPTIONS = (
    path_option("--progress", "the folder in which the stream keeps its progress"),
    cli_option(
        "--interval",
        "keep running and look for input this often, such as '10 seconds'; default: stop when done",
    ),
    cli_option(
        "--batch-limit",
        "the most that a micro-batch takes: messages from Kafka, files from a folder",
        type=int,
    ),
    cli_option(
        "--state-partitions",
        "the parts of a large state; default: spark.sql.shuffle.partitions",
        type=int,
    ),
)


@command(TOPIC_OPTION, SAVED_MODEL_OPTION, STORE_OPTION, *_RUN_OPTIONS)
def score(spark: SparkSession, args: Namespace) -> None:
    """Score topic messages into the store, falling back to each record's outcome if the model cannot be loaded."""
    await_streams(
        start_scoring(
            _read_message_stream(spark, args),
            args.model,
            args.store,
            _build_run_config(args),
        )
    )


@command(TOPIC_OPTION, TABLE_OPTION, *_RUN_OPTIONS)
def archive(spark: SparkSession, args: Namespace) -> None:
    """Archive the topic's new messages, partitioned by day."""
    await_streams(
        start_archive(
            _read_message_stream(spark, args), args.table, _build_run_config(args)
        )
    )


@command(TOPIC_OPTION, TABLE_OPTION, *_RUN_OPTIONS)
def drop_resends(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate retried messages, writing the result to a directory that can itself be scored as a topic."""
    await_streams(
        start_deduplication(
            _read_message_stream(spark, args), args.table, _build_run_config(args)
        )
    )


@command(TOPIC_OPTION, _TABLES_OPTION, *_RUN_OPTIONS)
def watch_topic(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the status, sessions, windows and late tables from the topic."""
    messages = _read_message_stream(spark, args)
    run_config = _build_run_config(args)
    tables = {
        name: KEYED_TABLES[name](spark, f"{args.tables}/{name}")
        for name in ("status", "sessions", "windows")
    }
    await_streams(
        live_tables.start_device_status(
            messages, tables["status"], run_config.branch("status")
        ),
        sessions.start_sessions(
            messages, tables["sessions"], run_config.branch("sessions")
        ),
        *live_tables.start_alert_windows(
            messages, tables["windows"], f"{args.tables}/late", run_config
        ),
    )


@command(STORE_OPTION, _TABLES_OPTION, *_RUN_OPTIONS)
def watch_store(spark: SparkSession, args: Namespace) -> None:
    """Incrementally update the stats, rate and alerts tables from the store."""
    documents = stream_documents(spark, args.store, args.batch_limit)
    run_config = _build_run_config(args)
    tables = {
        name: KEYED_TABLES[name](spark, f"{args.tables}/{name}")
        for name in ("stats", "rate", "alerts")
    }
    await_streams(
        live_tables.start_running_stats(
            documents, tables["stats"], run_config.branch("stats")
        ),
        live_tables.start_alert_rate(
            documents, tables["rate"], run_config.branch("rate")
        ),
        live_tables.start_active_alerts(
            documents, tables["alerts"], run_config.branch("alerts")
        ),
    )


@command(TEXTS_OPTION, SAVED_MODEL_OPTION, TABLE_OPTION, *_RUN_OPTIONS)
def classify_texts(spark: SparkSession, args: Namespace) -> None:
    """Classify each new text once with a saved sentiment model, and append it to a table."""
    texts = stream_parquet(
        spark, args.texts, TABLE_SCHEMAS["sentiment_texts"], args.batch_limit
    )
    await_streams(
        start_text_classification(
            texts, args.model, args.table, _build_run_config(args)
        )
    )


@command(_KIND_OPTION, TABLE_OPTION, OUTPUT_OPTION)
def show(spark: SparkSession, args: Namespace) -> DataFrame:
    """Show the current rows of a table that watch-topic, watch-store or merge-latest keeps."""
    return KEYED_TABLES[args.kind](spark, args.table).read()


@command(_KIND_OPTION, TABLE_OPTION)
def superseded(spark: SparkSession, args: Namespace) -> None:
    """Print the directories of a keyed table that are no longer read, for retention cleanup."""
    for directory in KEYED_TABLES[args.kind](spark, args.table).superseded():
        print(directory)


def _read_message_stream(spark: SparkSession, args: Namespace) -> DataFrame:
    return open_topic(args.topic, args.batch_limit).stream(spark)


def _build_run_config(args: Namespace) -> StreamRun:
    return StreamRun(args.progress, args.interval, args.state_partitions)


COMMANDS = (
    score,
    archive,
    drop_resends,
    watch_topic,
    watch_store,
    classify_texts,
    show,
    superseded,
)
