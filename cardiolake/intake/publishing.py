"""Publish a CSV batch and report its published and rejected line counts."""

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolake.intake.lines import parse_csv_batch
from cardiolake.intake.records import reject_columns, parse_typed_lines
from cardiolake.messages.codec import encode_record_payload
from cardiolake.schema import LINE_KEY
from cardiolake.session import run_concurrently
from cardiolake.sources.scratch import checkpoint
from cardiolake.sources.topics import Topic

COUNT_COLUMNS = ("published", "rejected")


class PublishSummary(NamedTuple):
    """The ``published`` and ``rejected`` line counts for one run, per file (including empty files) and in total."""

    files: DataFrame
    totals: DataFrame


def publish_csv_batch(
    lines: DataFrame, topic: Topic, rejects_path: str
) -> PublishSummary:
    """Publish each accepted CSV line as a JSON message, and append rejected lines to a quarantine table.

    Each line is parsed once. The summary is computed from the same rows that were written, and is only returned after
    both writes succeed. It does not include earlier runs.
    """
    is_accepted = F.col("failed_field").isNull()
    routed = checkpoint(
        parse_typed_lines(parse_csv_batch(lines)).select(
            *LINE_KEY,
            "failed_field",
            F.when(is_accepted, encode_record_payload()).alias("payload"),
            F.when(~is_accepted, F.struct(*reject_columns(lines))).alias("reject"),
        )
    )
    messages = routed.filter(is_accepted).select(*LINE_KEY, "payload")
    quarantine_writer = (
        routed.filter(~is_accepted).select(*LINE_KEY, "reject.*").write.mode("append")
    )
    run_concurrently(
        lines.sparkSession,
        [
            partial(topic.publish, messages),
            partial(quarantine_writer.parquet, rejects_path),
        ],
    )

    count_exprs = [
        F.count("payload").alias("published"),
        F.count("failed_field").alias("rejected"),
    ]
    with_empty_files = routed.unionByName(
        lines.select("file_id"), allowMissingColumns=True
    )
    return PublishSummary(
        with_empty_files.groupBy("file_id").agg(*count_exprs), routed.agg(*count_exprs)
    )
