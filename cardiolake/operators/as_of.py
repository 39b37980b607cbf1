"""A top-k as-of join: for each request, the latest entries as of its timestamp.

To avoid a range join, both sides are sorted into one timeline, which gives each entry an index and each request
the offset of its page. Entries are then grouped into buckets of the maximum page size, so every page is a slice
of two adjacent buckets, which are fetched with an equi-join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.operators.layout import row_index_in_partition
from cardiolake.operators.ordered import (
    BLOCK_COLUMN,
    with_range_blocks,
    exclusive_running_sum,
)
from cardiolake.sources.scratch import checkpoint

REQUESTS_PER_LANE = 1000


def latest_entries_as_of(
    requests: DataFrame, entries: DataFrame, key_cols: Sequence[str], max_limit: int
) -> DataFrame:
    """Add a ``page`` array to each request: the latest items for its key at or before its timestamp, newest first.

    Both sides need non-null ``key_cols``, a timestamp ``at`` and an ``id``. Entries also have an ``item``, and
    timestamp ties are broken by ascending id. Requests have a ``page_limit`` of at most ``max_limit``;
    a null limit yields a null page.
    """
    indexed_requests, indexed_entries = _add_timeline_positions(
        requests, entries, key_cols
    )
    bucket_id = F.expr(f"place div {max_limit}")
    buckets = indexed_entries.groupBy(*key_cols, bucket_id.alias("source")).agg(
        F.min("place").alias("first_place"),
        F.sort_array(F.collect_list(F.struct("place", "item")))["item"].alias("items"),
    )

    # Salt the join key with ``lane`` to spread out requests for a hot bucket. Buckets are replicated per salt value.
    salted_requests = indexed_requests.withColumns(
        {"shelf": bucket_id, "lane": F.expr(f"turn div {REQUESTS_PER_LANE}")}
    )
    join_keys = [*key_cols, "shelf", "lane"]
    candidate_items = (
        salted_requests.select(*join_keys)
        .distinct()
        .withColumn("source", F.explode(F.array("shelf", F.col("shelf") + 1)))
        .join(buckets, [*key_cols, "source"])
        .groupBy(*join_keys)
        .agg(
            F.min("first_place").alias("first_place"),
            F.flatten(
                F.sort_array(F.collect_list(F.struct("source", "items")))["items"]
            ).alias("items"),
        )
    )
    start = F.coalesce(F.col("place") - F.col("first_place"), F.lit(0)).cast("int") + 1
    page = F.slice(F.coalesce("items", F.array()), start, F.col("page_limit"))
    return salted_requests.join(candidate_items, join_keys, "left").select(
        *requests.columns, page.alias("page")
    )


def _add_timeline_positions(
    requests: DataFrame, entries: DataFrame, key_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Add ``place``, the number of preceding entries, to both sides. Requests also get ``turn``, their request index.

    The timeline is shuffled once. Its blocks are checkpointed in sorted order, so rows can be indexed on read.
    """
    is_entry = F.col("is_entry")
    order_cols = [F.desc("at"), is_entry, "id"]
    combined = entries.withColumn("is_entry", F.lit(True)).unionByName(
        requests.withColumn("is_entry", F.lit(False)), allowMissingColumns=True
    )
    timeline = checkpoint(
        with_range_blocks(combined, key_cols, order_cols)
        .sortWithinPartitions(*key_cols, *order_cols)
        .withColumn("rows_before", row_index_in_partition())
    )
    # One row per shuffle partition, regardless of input size.
    block_counts = timeline.groupBy(BLOCK_COLUMN).agg(
        F.count_if(is_entry).alias("entries"), F.count_if(~is_entry).alias("requests")
    )
    offset_cols = (
        exclusive_running_sum(name, Window.orderBy(BLOCK_COLUMN)).alias(
            f"earlier_{name}"
        )
        for name in ("entries", "requests")
    )
    block_offsets = F.broadcast(
        checkpoint(block_counts.select(BLOCK_COLUMN, *offset_cols))
    )

    def with_offsets(side_df: DataFrame) -> DataFrame:
        return side_df.withColumn("alike_before", row_index_in_partition()).join(
            block_offsets, BLOCK_COLUMN
        )

    row_index = F.col("rows_before")
    side_index = F.col("alike_before")
    indexed_requests = with_offsets(timeline.filter(~is_entry)).select(
        *requests.columns,
        (F.col("earlier_entries") + row_index - side_index).alias("place"),
        (F.col("earlier_requests") + side_index).alias("turn"),
    )
    indexed_entries = with_offsets(timeline.filter(is_entry)).withColumn(
        "place", F.col("earlier_entries") + side_index
    )
    return checkpoint(indexed_requests), indexed_entries
