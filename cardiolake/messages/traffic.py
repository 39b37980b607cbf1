"""Topic health metrics: offset gaps, delivery latency, partition load and heavy hitters."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.functions.times import to_microseconds, period_start
from cardiolake.operators.layout import row_index_in_partition
from cardiolake.operators.ordered import with_previous_in_blocks
from cardiolake.operators.sketches import estimate_quantiles, group_by_with_salt
from cardiolake.schema import MESSAGE_KEY
from cardiolake.sources.scratch import checkpoint

OFFSET_BLOCK_BITS = 20
DELAY_PERCENTILES = (50, 95, 99)
HEAVY_HITTER_SHARE = 0.001


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find missing offset ranges between the messages of each topic partition.

    Only runs of consecutive offsets are shuffled and compared. Offsets are unique within a topic partition, so no
    window holds more than ``2 ** OFFSET_BLOCK_BITS`` runs, regardless of the storage layout.
    """
    runs = checkpoint(_find_consecutive_runs(messages))
    block = F.shiftright("last_offset", OFFSET_BLOCK_BITS)
    adjacent_runs = with_previous_in_blocks(
        runs, ["topic_partition"], ["last_offset"], ["last_received_at"], block
    )
    first_missing = F.col("previous.last_offset") + 1
    return adjacent_runs.filter(first_missing < F.col("first_offset")).select(
        "topic_partition",
        first_missing.alias("first_missing"),
        (F.col("first_offset") - 1).alias("last_missing"),
        (F.col("first_offset") - first_missing).alias("missing_messages"),
        F.col("previous.last_received_at").alias("received_before"),
        F.col("first_received_at").alias("received_after"),
    )


def _find_consecutive_runs(messages: DataFrame) -> DataFrame:
    """Return the bounds of each task's runs of consecutive offsets. Offset minus row index is constant within a run."""
    sorted_messages = messages.select(*MESSAGE_KEY, "received_at").sortWithinPartitions(
        *MESSAGE_KEY
    )
    run_keys = {
        "task": F.spark_partition_id(),
        "run": F.col("topic_offset") - row_index_in_partition(),
    }
    return (
        sorted_messages.withColumns(run_keys)
        .groupBy("topic_partition", *run_keys)
        .agg(
            F.min("topic_offset").alias("first_offset"),
            F.max("topic_offset").alias("last_offset"),
            F.min_by("received_at", "topic_offset").alias("first_received_at"),
            F.max_by("received_at", "topic_offset").alias("last_received_at"),
        )
    )


def delivery_delay_stats(messages: DataFrame) -> DataFrame:
    """Compute the exact maximum delay and sketch-based delay percentiles per arrival hour."""
    delay = to_microseconds(F.col("received_at") - F.col("sent_at"))
    delays = messages.select(
        period_start("received_at", "1 hour").alias("hour_start"), delay.alias("delay")
    )
    return estimate_quantiles(
        delays,
        ["hour_start"],
        "delay",
        [percent / 100 for percent in DELAY_PERCENTILES],
    ).select(
        "hour_start",
        F.col("value_count").alias("messages"),
        F.col("highest").alias("max_delay_us"),
        *(
            F.col("quantiles")[index].alias(f"p{percent}_delay_us")
            for index, percent in enumerate(DELAY_PERCENTILES)
        ),
    )


def partition_load(messages: DataFrame) -> DataFrame:
    """Compute message count, bytes, peak messages per second and traffic share per arrival hour and partition.

    Each partition has a single consumer, so the hottest partition determines the throughput the scoring stream needs.
    """
    per_second = messages.groupBy(
        "topic_partition", period_start("received_at", "1 second").alias("second")
    ).agg(
        F.count("*").alias("messages"),
        F.sum(F.octet_length("payload")).alias("payload_bytes"),
    )
    per_hour = per_second.groupBy(
        period_start("second", "1 hour").alias("hour_start"), "topic_partition"
    ).agg(
        F.sum("messages").alias("messages"),
        F.coalesce(F.sum("payload_bytes"), F.lit(0)).alias("payload_bytes"),
        F.max("messages").alias("peak_per_second"),
    )
    return per_hour.withColumn(
        "share",
        F.col("messages") / F.sum("messages").over(Window.partitionBy("hour_start")),
    )


def find_frequent_payloads(
    messages: DataFrame, min_share: float = HEAVY_HITTER_SHARE
) -> DataFrame:
    """Find all payloads that account for at least ``min_share`` of messages, and none below half that share.

    A single pass builds fixed-size frequent-item sketches, so no per-message payloads or digests are shuffled. The
    count error of an ``n``-item sketch is at most ``3.5 / n`` of all messages, which is within the ``min_share / 4``
    margin on either side of the threshold.
    """
    max_tracked = round(16 / min_share)
    top_k = round(2 / min_share)
    digests = messages.filter(F.col("payload").isNotNull()).select(
        F.sha2("payload", 256).alias("digest")
    )
    partial_sketches = group_by_with_salt(digests).agg(
        F.count("*").alias("messages"),
        F.expr(f"approx_top_k_accumulate(digest, {max_tracked})").alias("sketch"),
    )
    # Without a grouping key, a task with no sketches would emit an empty merge buffer, which Spark cannot serialise.
    merged = partial_sketches.groupBy(F.lit("topic")).agg(
        F.sum("messages").alias("total_messages"),
        F.expr(f"approx_top_k_combine(sketch, {max_tracked})").alias("sketch"),
    )
    frequent_items = F.inline(F.expr(f"approx_top_k_estimate(sketch, {top_k})"))
    return merged.select(
        frequent_items.alias("payload_sha256", "estimated_messages"), "total_messages"
    ).filter(F.col("estimated_messages") >= 0.75 * min_share * F.col("total_messages"))
