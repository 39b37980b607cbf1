"""Intake jobs that read from a data directory. All writes go to the shared scratch directory."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.intake.audits import audit_files, infer_column_types
from cardiolake.intake.lines import CsvBatch, parse_csv_batch
from cardiolake.intake.publishing import COUNT_COLUMNS, publish_csv_batch
from cardiolake.intake.records import quarantine_lines
from cardiolake.messages.codec import decode_messages
from cardiolake.operators.layout import split_by_id_range
from cardiolake.schema import FIELDS, LINE_KEY
from cardiolake.sources.scratch import scratch_path
from cardiolake.sources.tables import read_table
from cardiolake.sources.topics import FolderTopic


def publish_intake_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each accepted CSV line as a JSON message, and return the records read back from the topic."""
    scratch_dir = scratch_path(spark, "publish")
    topic = FolderTopic(f"{scratch_dir}/topic")
    publish_csv_batch(
        read_table(spark, data_dir, "intake_lines"), topic, f"{scratch_dir}/rejects"
    )
    published = topic.read(spark, "file_id bigint, line_no bigint, payload binary")
    return decode_messages(published).select(*LINE_KEY, *FIELDS)


def publish_delivery_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the files to one topic in two runs, and count published and rejected lines per file and per run."""
    scratch_dir = scratch_path(spark, "publish")
    lines = read_table(spark, data_dir, "intake_lines")
    run_counts = []
    for run_no, run_lines in enumerate(
        split_by_id_range(lines, "file_id", 2).values() or [lines], start=1
    ):
        summary = publish_csv_batch(
            run_lines, FolderTopic(f"{scratch_dir}/topic"), f"{scratch_dir}/rejects"
        )
        totals_row = summary.totals.first()
        totals = (
            F.lit(totals_row[name]).cast("bigint").alias(f"run_{name}")
            for name in COUNT_COLUMNS
        )
        run_counts.append(
            summary.files.select(
                "file_id", F.lit(run_no).alias("run_no"), *COUNT_COLUMNS, *totals
            )
        )
    return reduce(DataFrame.union, run_counts)


def intake_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the CSV lines that fail to parse, along with their rejection reasons."""
    return quarantine_lines(
        _read_csv_batch(spark, data_dir), scratch_path(spark, "rejects")
    )


def intake_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each file's header and count its lines, reporting missing columns that would silently use defaults."""
    return audit_files(_read_csv_batch(spark, data_dir))


def intake_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each file's column types to identify files that can be used for training as is."""
    return infer_column_types(_read_csv_batch(spark, data_dir))


def _read_csv_batch(spark: SparkSession, data_dir: str) -> CsvBatch:
    return parse_csv_batch(read_table(spark, data_dir, "intake_lines"))
