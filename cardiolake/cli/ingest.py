"""Commands for data ingestion and prediction store maintenance."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from cardiolake.cli.command import (
    CSV_OPTION,
    SAVED_MODEL_OPTION,
    STORE_OPTION,
    TABLE_OPTION,
    TARGET_OPTION,
    TOPIC_OPTION,
    command,
    path_option,
    cli_option,
)
from cardiolake.intake.publishing import publish_csv_batch
from cardiolake.messages import validation
from cardiolake.plans.service import Deployment
from cardiolake.risk.model import load_model_or_none
from cardiolake.sources.csv_files import read_csv_lines
from cardiolake.sources.tables import read_documents
from cardiolake.sources.topics import FolderTopic, open_topic
from cardiolake.store.maintenance import (
    compact_store,
    export_documents,
    latest_predictions_table,
    upsert_increment,
)
from cardiolake.store.repair import reconciliation_report, repair_store
from cardiolake.streaming.scoring import read_store

_MESSAGES_OPTION = path_option("--messages", "a folder topic or an archive")


@command(
    CSV_OPTION,
    TOPIC_OPTION,
    path_option("--rejects", "the quarantine table for rejected lines"),
)
def publish(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish CSV records as JSON messages, and count the published and rejected lines."""
    return publish_csv_batch(
        read_csv_lines(spark, args.csv), open_topic(args.topic), args.rejects
    ).totals


@command(
    CSV_OPTION,
    path_option(
        "--home",
        "the folder with the service's topic, rejects, model, store and progress",
    ),
)
def process(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run the full pipeline on a CSV batch: publish it, score it and report store statistics."""
    return Deployment(spark, args.home).process_delivery(
        read_csv_lines(spark, args.csv)
    )


@command(_MESSAGES_OPTION, TARGET_OPTION)
def sort_messages(spark: SparkSession, args: Namespace) -> None:
    """Validate messages and split them into a table of complete records and a quarantine table."""
    validation.sort_messages(FolderTopic(args.messages).read(spark), args.target)


@command(STORE_OPTION, TARGET_OPTION)
def compact(spark: SparkSession, args: Namespace) -> None:
    """Deduplicate the store and write it partitioned by day."""
    compact_store(read_documents(spark, args.store), args.target)


@command(STORE_OPTION, TARGET_OPTION)
def export(spark: SparkSession, args: Namespace) -> None:
    """Export the store as JSON lines."""
    export_documents(read_documents(spark, args.store), args.target)


@command(
    path_option("--increment", "Parquet files of documents"),
    cli_option(
        "--name", "the increment's name; a name is merged only once", required=True
    ),
    TABLE_OPTION,
)
def merge_latest(spark: SparkSession, args: Namespace) -> None:
    """Upsert an incremental batch of documents into the table of each record's latest prediction."""
    upsert_increment(
        latest_predictions_table(spark, args.table),
        read_documents(spark, args.increment),
        args.name,
    )


@command(
    _MESSAGES_OPTION,
    STORE_OPTION,
    SAVED_MODEL_OPTION,
    path_option("--repaired", "a new folder for the repaired store"),
)
def repair(spark: SparkSession, args: Namespace) -> DataFrame:
    """Rebuild the store with exactly one document per message, and report discrepancy counts."""
    messages = FolderTopic(args.messages).read(spark)
    store = read_store(spark, args.store)
    return reconciliation_report(
        repair_store(
            messages, store, args.repaired, load_model_or_none(spark, args.model)
        ).findings
    )


COMMANDS = (publish, process, sort_messages, compact, export, merge_latest, repair)
