"""Tables maintained by streaming queries. Final results are independent of input order and micro-batch boundaries.

The aggregations have no watermark because arbitrarily late data must still be counted. State holds one entry per
group, time window or device, never per message, and hot keys are partially aggregated in each task before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardiolake.functions.labels import (
    document_counts,
    finite_probability,
    is_alert,
    is_diseased,
    newest_first_order,
)
from cardiolake.functions.times import interval_literal, period_start
from cardiolake.messages.codec import decode_messages
from cardiolake.operators.ranking import top_n
from cardiolake.reports.arguments import RISK_SUMMARY
from cardiolake.schema import FIELDS, OUTCOME, RECORD_SCHEMA
from cardiolake.sources.keyed_table import KeyedTable
from cardiolake.sources.scratch import checkpoint
from cardiolake.streaming.runs import StreamRun, batch_tag

WINDOW_SLIDE = "5 minutes"
RATE_WINDOW = "60 minutes"
ALLOWED_LATENESS = "10 minutes"

_WINDOW_SCHEMA = "window_start timestamp_ntz, window_end timestamp_ntz"


def running_stats_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of document counts and mean probability by sex and label."""
    schema = "sex string, prediction_label string, documents bigint, with_probability bigint, mean_probability double"
    return KeyedTable(spark, path, ["sex", "prediction_label"], schema, buckets=1)


def start_running_stats(
    documents: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Start the query that maintains a ``running_stats_table``."""
    stats = documents.groupBy("sex", "prediction_label").agg(
        F.count("*").alias("documents"),
        F.count(finite_probability()).alias("with_probability"),
        F.avg(finite_probability()).alias("mean_probability"),
    )
    return run.upsert(stats, table)


def alert_rate_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of alert rates over one-hour windows that slide every five minutes."""
    schema = f"{_WINDOW_SCHEMA}, documents bigint, alerts bigint, alert_rate double"
    return KeyedTable(spark, path, ["window_start"], schema, buckets=1)


def start_alert_rate(
    documents: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Start the query that maintains an ``alert_rate_table``.

    The table is the only state: each micro-batch's counts are added to it. Documents are pre-aggregated into
    five-minute bins, so only those counts are replicated across the twelve overlapping windows.
    """
    sums = [F.sum(name).alias(name) for name in ("documents", "alerts")]

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        bin_counts = batch.groupBy(
            period_start("scored_at", WINDOW_SLIDE).alias("step")
        ).agg(*document_counts())
        incoming = checkpoint(
            _aggregate_by_window(
                bin_counts, F.window("step", RATE_WINDOW, WINDOW_SLIDE), *sums
            )
        )
        existing = table.read(among=incoming.select("window_start")).drop("alert_rate")
        counts = (
            incoming.unionByName(existing)
            .groupBy("window_start", "window_end")
            .agg(*sums)
        )
        table.upsert(
            counts.withColumn("alert_rate", F.col("alerts") / F.col("documents")),
            batch_tag(batch_id),
        )

    return run.for_each_batch(
        documents.select("scored_at", "prediction_label"), upsert_batch, table.path
    )


def alert_windows_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of message and alert (disease outcome) counts per five-minute window of send time."""
    return KeyedTable(
        spark,
        path,
        ["window_start"],
        f"{_WINDOW_SCHEMA}, messages bigint, alerts bigint",
        buckets=1,
    )


def start_alert_windows(
    messages: DataFrame, table: KeyedTable, late_path: str, run: StreamRun
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the queries that maintain an ``alert_windows_table`` and route late messages to a separate table.

    A message is late if it has no send time or took more than ``ALLOWED_LATENESS`` to reach the topic. Unlike a
    watermark, this check does not depend on other messages.
    """
    is_late = F.col("sent_at").isNull() | (
        F.col("received_at") - F.col("sent_at") > interval_literal(ALLOWED_LATENESS)
    )
    counts = _aggregate_by_window(
        decode_messages(messages.filter(~is_late), [OUTCOME]),
        F.window("sent_at", WINDOW_SLIDE),
        F.count("*").alias("messages"),
        F.count_if(is_diseased()).alias("alerts"),
    )
    return run.branch("windows").upsert(counts, table), run.branch("late").append(
        messages.filter(is_late), late_path
    )


def device_status_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of each device's latest message and its message, unreadable payload and alert counts."""
    schema = (
        "device_id bigint, messages bigint, unreadable bigint, alerts bigint, "
        "last_received_at timestamp_ntz, last_sent_at timestamp_ntz, last_partition bigint, last_offset bigint"
    )
    return KeyedTable(spark, path, ["device_id"], schema)


def start_device_status(
    messages: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Start the query that maintains a ``device_status_table``."""
    arrival_metadata = F.struct(
        F.col("received_at").alias("last_received_at"),
        F.col("topic_partition").alias("last_partition"),
        F.col("topic_offset").alias("last_offset"),
        F.col("sent_at").alias("last_sent_at"),
    )
    status = (
        decode_messages(messages.filter(F.col("device_id").isNotNull()), [OUTCOME])
        .groupBy("device_id")
        .agg(
            F.count("*").alias("messages"),
            F.count_if(~F.col("readable")).alias("unreadable"),
            F.count_if(is_diseased()).alias("alerts"),
            F.max(arrival_metadata).alias("last"),
        )
    )
    return run.upsert(status.select("*", "last.*"), table, large_state=True)


def active_alerts_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table of the most recent alerts, up to the maximum a risk summary can request."""
    schema = f"prediction_id bigint, alert_rank int, {RECORD_SCHEMA}, probability double, scored_at timestamp_ntz"
    return KeyedTable(spark, path, ["prediction_id"], schema, buckets=1)


def start_active_alerts(
    documents: DataFrame,
    table: KeyedTable,
    run: StreamRun,
    limit: int = RISK_SUMMARY.max_limit,
) -> StreamingQuery:
    """Start the query that maintains an ``active_alerts_table``, its only state, by re-ranking it with each batch."""
    columns = ["prediction_id", *FIELDS, "probability", "scored_at"]

    def merge_batch(alerts: DataFrame, batch_id: int) -> None:
        candidates = alerts.union(table.read().select(*columns))
        table.replace(
            top_n(candidates, newest_first_order(), limit, "alert_rank"),
            batch_tag(batch_id),
        )

    return run.for_each_batch(
        documents.filter(is_alert()).select(*columns), merge_batch, table.path
    )


def _aggregate_by_window(
    df: DataFrame, window: Column, *aggregates: Column
) -> DataFrame:
    bounds = {"window_start": F.col("window.start"), "window_end": F.col("window.end")}
    return df.groupBy(window).agg(*aggregates).withColumns(bounds).drop("window")
