"""Reconcile the store against the topic after an outage drops messages or a replay duplicates them."""

from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.times import to_microseconds, utc_now
from cardiolake.operators.layout import broadcast_if_small
from cardiolake.risk.scoring import score_messages
from cardiolake.schema import MESSAGE_KEY
from cardiolake.sources.scratch import checkpoint

MAX_BROADCAST_KEYS = 1_000_000

_KEY = list(MESSAGE_KEY)


class RepairResult(NamedTuple):
    """The pre-repair findings from ``reconcile`` and the repaired store."""

    findings: DataFrame
    store: DataFrame


def reconcile(messages: DataFrame, store: DataFrame) -> DataFrame:
    """Count the documents matching each message's partition and offset, and compute the lag to the earliest one."""
    store_stats = store.groupBy(*_KEY).agg(
        F.count("*").alias("documents"), F.min("scored_at").alias("scored_at")
    )
    return messages.join(store_stats, _KEY, "left").select(
        *_KEY,
        F.coalesce("documents", F.lit(0)).alias("documents_found"),
        to_microseconds(F.col("scored_at") - F.col("received_at")).alias("lag_us"),
    )


def repair_store(
    messages: DataFrame, store: DataFrame, path: str, model: PipelineModel | None = None
) -> RepairResult:
    """Write a store with exactly one document per message to the new directory ``path``.

    Missing messages are scored at the current time, and duplicated messages keep their earliest document. All other
    documents are copied unchanged, including those whose message has expired from the topic. Only keys are shuffled
    to detect missing and duplicate documents.
    """
    findings = checkpoint(reconcile(messages, store))
    missing_keys, duplicate_keys = (
        broadcast_if_small(findings.filter(condition).select(*_KEY), MAX_BROADCAST_KEYS)
        for condition in (F.col("documents_found") == 0, F.col("documents_found") > 1)
    )
    backfill = score_messages(
        messages.join(missing_keys, _KEY, "left_semi").withColumn(
            "scored_at", utc_now()
        ),
        model,
    )
    earliest = F.min(
        F.struct(
            F.isnull("scored_at"),
            "scored_at",
            F.struct(*store.columns).alias("document"),
        )
    )
    deduped = (
        store.join(duplicate_keys, _KEY, "left_semi")
        .groupBy(*_KEY)
        .agg(earliest["document"].alias("document"))
    )
    repaired = (
        store.join(duplicate_keys, _KEY, "left_anti")
        .unionByName(deduped.select("document.*"))
        .unionByName(backfill, allowMissingColumns=True)
        .select(*store.columns)
    )
    repaired.write.parquet(path)
    return RepairResult(
        findings, store.sparkSession.read.schema(repaired.schema).parquet(path)
    )


def reconciliation_report(findings: DataFrame) -> DataFrame:
    """Summarize the findings in one row: total, missing and duplicated message counts, and the maximum lag."""
    return findings.agg(
        F.count("*").alias("messages"),
        F.count_if(F.col("documents_found") == 0).alias("lost"),
        F.count_if(F.col("documents_found") > 1).alias("doubled"),
        F.max("lag_us").alias("longest_lag_us"),
    )
