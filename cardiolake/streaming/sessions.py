"""Per-device sessionization that stays exact for arbitrarily late data.

Spark's ``session_window`` cannot update an open session in a table, count distinct values in a stream or split a
hot key across tasks. This module instead divides event time into slots the length of the session gap. A device's
messages in one slot always belong to the same session, so they are pre-aggregated into a single span before
windowing. Regardless of skew, a device's window partition holds at most one row per slot and per stored session.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cardiolake.functions.times import interval_literal
from cardiolake.operators.layout import broadcast_if_small
from cardiolake.sources.keyed_table import KeyedTable
from cardiolake.sources.scratch import checkpoint
from cardiolake.streaming.runs import StreamRun, batch_tag

SESSION_GAP = "5 minutes"
SESSION_KEY = ("device_id", "first_sent_at")
MAX_BROADCAST_SLOTS = 1_000_000

_SESSION_SCHEMA = (
    "device_id bigint, first_sent_at timestamp_ntz, last_sent_at timestamp_ntz, messages bigint, "
    "distinct_payloads bigint"
)
_SEEN_PAYLOAD_SCHEMA = "device_id bigint, digest binary, slot bigint, batch_id bigint"
_PAYLOAD_KEY = ["device_id", "digest"]
_SESSION_SLOT_KEY = ["device_id", "first_slot"]


def sessions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the keyed table with one row per session, including open sessions.

    A session ends when its device is inactive for longer than ``SESSION_GAP``.
    """
    return KeyedTable(
        spark, path, SESSION_KEY, _SESSION_SCHEMA, bucket_by=["device_id"]
    )


def start_sessions(
    messages: DataFrame, table: KeyedTable, run: StreamRun
) -> StreamingQuery:
    """Start the streaming query that maintains a ``sessions_table``."""
    valid_messages = messages.dropna(subset=["device_id", "sent_at"]).select(
        "device_id", "sent_at", "payload"
    )
    return run.for_each_batch(
        valid_messages,
        lambda batch, batch_id: merge_batch(table, batch, batch_id),
        table.path,
    )


def merge_batch(table: KeyedTable, batch: DataFrame, batch_id: int) -> None:
    """Upsert the sessions that a batch of messages starts, extends or merges. Replaying a batch is a no-op.

    The auxiliary ``sightings`` table records one slot per session and payload. A session's distinct count is
    incremented by the batch's payloads not yet seen in that session, so shuffle size scales with the batch rather
    than the session's history. Payloads are recounted only when stored sessions merge.
    """
    tag = batch_tag(batch_id)
    if table.has(tag):
        return
    path = f"{table.path}/sightings"
    seen_table = KeyedTable(
        table.spark,
        path,
        [*_PAYLOAD_KEY, "slot"],
        _SEEN_PAYLOAD_SCHEMA,
        bucket_by=_PAYLOAD_KEY,
    )
    # Exclude this batch's own rows, which are already in seen_table after a crash between the two commits.
    is_prior_batch = F.col("batch_id") < batch_id

    payloads = checkpoint(_payloads_by_slot(batch))
    spans = checkpoint(_spans_of_changed_sessions(payloads, table))
    new_payloads = checkpoint(
        _new_payloads(
            payloads,
            spans,
            seen_table.read(among=payloads.select(*_PAYLOAD_KEY)).filter(
                is_prior_batch
            ),
        )
    )
    seen_table.upsert(
        new_payloads.withColumn("batch_id", F.lit(batch_id).cast("bigint")), tag
    )

    payloads_to_count = new_payloads.select(*_SESSION_SLOT_KEY)
    merged_spans = spans.filter(F.col("stored") & (F.col("stored_parts") > 1))
    if not merged_spans.isEmpty():
        history = seen_table.read(among=merged_spans.select("device_id")).filter(
            is_prior_batch
        )
        payloads_to_count = payloads_to_count.union(
            _stored_session_payloads(merged_spans, history).select(*_SESSION_SLOT_KEY)
        )
    table.upsert(_build_session_changes(spans, payloads_to_count), tag, removed="gone")


def _payloads_by_slot(batch: DataFrame) -> DataFrame:
    digest = F.unhex(F.sha2("payload", 256))
    return batch.groupBy(
        "device_id", _slot("sent_at").alias("slot"), digest.alias("digest")
    ).agg(
        F.min("sent_at").alias("first_sent_at"),
        F.max("sent_at").alias("last_sent_at"),
        F.count("*").alias("messages"),
    )


def _spans_of_changed_sessions(payloads: DataFrame, table: KeyedTable) -> DataFrame:
    """Return the batch's spans and the existing sessions they affect, the latter flagged as ``stored``.

    Each row has the ``first_slot`` and ``last_slot`` of its resulting session, and ``stored_parts``, the number of
    existing sessions merged into that session.
    """
    batch_spans = (
        payloads.groupBy("device_id", "slot")
        .agg(*_span_aggregates())
        .drop("slot")
        .withColumn("stored", F.lit(False))
    )
    stored_sessions = table.read(among=payloads.select("device_id")).withColumn(
        "stored", F.lit(True)
    )

    device_window = Window.partitionBy("device_id").orderBy("first_sent_at", "stored")
    gap = F.col("first_sent_at") - F.max("last_sent_at").over(
        device_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    new_session_start = F.when(gap <= interval_literal(SESSION_GAP), None).otherwise(
        F.col("first_sent_at")
    )
    session_window = Window.partitionBy("device_id", "session_start")
    return (
        batch_spans.unionByName(stored_sessions, allowMissingColumns=True)
        .withColumn("opens", new_session_start)
        .withColumn("session_start", F.max("opens").over(device_window))
        .withColumns(
            {
                "first_slot": _slot("session_start"),
                "last_slot": F.max(_slot("last_sent_at")).over(session_window),
                "stored_parts": F.count_if("stored").over(session_window),
                "untouched": F.bool_and("stored").over(session_window),
            }
        )
        .filter(~F.col("untouched"))
        .drop("opens", "untouched")
    )


def _assign_sessions(payloads: DataFrame, spans: DataFrame) -> DataFrame:
    """Inner-join payloads to the spans covering their slots, adding each session's first and last slot."""
    slot = F.explode(F.sequence(_slot("first_sent_at"), _slot("last_sent_at"))).alias(
        "slot"
    )
    slots = broadcast_if_small(
        spans.select(*_SESSION_SLOT_KEY, "last_slot", slot), MAX_BROADCAST_SLOTS
    )
    return payloads.join(slots, ["device_id", "slot"])


def _new_payloads(
    payloads: DataFrame, spans: DataFrame, seen_payloads: DataFrame
) -> DataFrame:
    """Return one row per session and batch payload not previously seen in that session."""
    session_payloads = _assign_sessions(
        payloads.filter(F.col("digest").isNotNull()), spans.filter(~F.col("stored"))
    )
    deduplicated = session_payloads.groupBy(
        *_PAYLOAD_KEY, "first_slot", "last_slot"
    ).agg(F.min("slot").alias("slot"))
    existing = seen_payloads.select(
        *(F.col(name).alias(f"old_{name}") for name in (*_PAYLOAD_KEY, "slot"))
    )
    key_conditions = [F.col(name) == F.col(f"old_{name}") for name in _PAYLOAD_KEY]
    return deduplicated.join(
        existing,
        [*key_conditions, F.expr("old_slot BETWEEN first_slot AND last_slot")],
        "left_anti",
    )


def _stored_session_payloads(spans: DataFrame, seen_payloads: DataFrame) -> DataFrame:
    """Return the distinct payloads of the stored spans for each resulting session.

    The slot filter is pushed down to Parquet to skip older rows.
    """
    recent_payloads = seen_payloads.filter(
        F.col("slot") >= spans.agg(F.min("first_slot")).first()[0]
    )
    return (
        _assign_sessions(recent_payloads, spans)
        .select(*_SESSION_SLOT_KEY, "digest")
        .distinct()
    )


def _build_session_changes(spans: DataFrame, payloads_to_count: DataFrame) -> DataFrame:
    """Return the sessions to upsert, plus tombstones (``gone``) for superseded session keys.

    Each row of ``payloads_to_count`` adds one to its session's distinct payload count.
    """
    base_count = F.coalesce(
        F.when(F.col("stored_parts") == 1, F.col("distinct_payloads")), F.lit(0)
    )
    partial_counts = spans.withColumn("distinct_payloads", base_count).unionByName(
        payloads_to_count.withColumn("distinct_payloads", F.lit(1)),
        allowMissingColumns=True,
    )
    sessions = partial_counts.groupBy(*_SESSION_SLOT_KEY).agg(
        *_span_aggregates(), F.sum("distinct_payloads").alias("distinct_payloads")
    )
    superseded_sessions = spans.filter(
        F.col("stored") & (F.col("first_sent_at") != F.col("session_start"))
    )
    return sessions.withColumn("gone", F.lit(False)).unionByName(
        superseded_sessions.select(*SESSION_KEY, F.lit(True).alias("gone")),
        allowMissingColumns=True,
    )


def _slot(timestamp_col: str) -> Column:
    """Return a timestamp's slot index. Parquet predicate pushdown works on integers but not on ``timestamp_ntz``."""
    return F.expr(
        f"({timestamp_col} - TIMESTAMP_NTZ '0001-01-01') div INTERVAL {SESSION_GAP}"
    )


def _span_aggregates() -> list[Column]:
    return [
        F.min("first_sent_at").alias("first_sent_at"),
        F.max("last_sent_at").alias("last_sent_at"),
        F.sum("messages").alias("messages"),
    ]
