"""Skew-tolerant running totals and lag over groups of any size.

A standard window shuffles an entire group into one task. These operators split the sort order into consecutive
blocks and evaluate a window per block. State from preceding blocks is computed from one summary row per block and
prepended as a seed row, so no join or broadcast is needed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cardiolake.sources.scratch import checkpoint

BLOCK_COLUMN = "_block"
SKEW_THRESHOLD_ROWS = 100_000
MAX_LISTED_HOT_GROUPS = 10_000

_SEED_FLAG_COLUMN = "_opening"


def with_range_blocks(
    df: DataFrame, group: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Range-partition by ``group`` and ``order`` into roughly equal blocks, numbered in ``BLOCK_COLUMN``.

    Range boundaries are sampled, so the result must be checkpointed if it is read more than once.
    """
    return df.repartitionByRange(*group, *order).withColumn(
        BLOCK_COLUMN, F.spark_partition_id()
    )


def exclusive_running_sum(amount: str, window: WindowSpec) -> Column:
    """Sum ``amount`` over the preceding rows of an ordered window, returning 0 for the first row."""
    return F.coalesce(
        F.sum(amount).over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
    )


def running_totals(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column | str],
    amount_cols: Sequence[str],
) -> DataFrame:
    """Add ``<amount>_through`` (inclusive running sum) and ``<amount>_total`` (group total) for each amount column."""
    blocks = checkpoint(with_range_blocks(df, group, order))
    cross_block_window = Window.partitionBy(*group).orderBy(BLOCK_COLUMN)
    unbounded_window = cross_block_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    block_sums = blocks.groupBy(*group, BLOCK_COLUMN).agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    seed_rows = block_sums.select(
        *group,
        BLOCK_COLUMN,
        *(
            exclusive_running_sum(name, cross_block_window).alias(name)
            for name in amount_cols
        ),
        *(
            F.sum(name).over(unbounded_window).alias(f"{name}_total")
            for name in amount_cols
        ),
    )
    running_window = _block_window(group, order).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_sums = {
        f"{name}_through": F.sum(name).over(running_window) for name in amount_cols
    }
    totals = {
        f"{name}_total": F.max(f"{name}_total").over(running_window)
        for name in amount_cols
    }
    return _apply_seeded_windows(blocks, seed_rows, running_sums | totals)


def with_previous(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    carried: Sequence[str],
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Add ``previous``, a struct of the preceding row's ``order`` and ``carried`` columns (null for the first row).

    ``order`` is ascending and must be unique within a group. Groups of up to ``skew_threshold`` rows use a standard
    window. Larger groups are split into blocks; if there are more than ``MAX_LISTED_HOT_GROUPS``, all groups are split.
    """
    group_hash = F.xxhash64(*group)
    group_counts = df.groupBy(group_hash.alias("digest")).count()
    hot_hashes = [
        row.digest
        for row in group_counts.filter(F.col("count") > skew_threshold).head(
            MAX_LISTED_HOT_GROUPS + 1
        )
    ]
    is_hot = (
        group_hash.isin(hot_hashes)
        if len(hot_hashes) <= MAX_LISTED_HOT_GROUPS
        else F.lit(True)
    )

    previous = F.lag(F.struct(*order, *carried)).over(
        Window.partitionBy(*group).orderBy(*order)
    )
    non_skewed_df = df.filter(~is_hot).withColumn("previous", previous)
    if not hot_hashes:
        return non_skewed_df
    blocks = checkpoint(with_range_blocks(df.filter(is_hot), group, order))
    return non_skewed_df.unionByName(
        with_previous_in_blocks(blocks, group, order, carried, F.col(BLOCK_COLUMN))
    )


def with_previous_in_blocks(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    carried: Sequence[str],
    block: Column,
) -> DataFrame:
    """Like ``with_previous``, with caller-defined blocks of bounded size. ``block`` must be non-decreasing in ``order``."""
    blocks = df.withColumns(
        {BLOCK_COLUMN: block, "previous": F.struct(*order, *carried)}
    )
    last_rows = blocks.groupBy(*group, BLOCK_COLUMN).agg(
        F.max("previous").alias("previous")
    )
    seed_rows = last_rows.withColumn(
        "previous",
        F.lag("previous").over(Window.partitionBy(*group).orderBy(BLOCK_COLUMN)),
    )
    return _apply_seeded_windows(
        blocks,
        seed_rows.filter(F.col("previous").isNotNull()),
        {"previous": F.lag("previous").over(_block_window(group, order))},
    )


def _block_window(group: Sequence[str], order: Sequence[Column | str]) -> WindowSpec:
    return Window.partitionBy(BLOCK_COLUMN, *group).orderBy(
        F.desc(_SEED_FLAG_COLUMN), *order
    )


def _apply_seeded_windows(
    blocks: DataFrame, seed_rows: DataFrame, window_exprs: dict[str, Column]
) -> DataFrame:
    """Prepend each block's seed row, evaluate the window expressions, then drop the seed rows."""
    seeded_df = blocks.withColumn(_SEED_FLAG_COLUMN, F.lit(False)).unionByName(
        seed_rows.withColumn(_SEED_FLAG_COLUMN, F.lit(True)), allowMissingColumns=True
    )
    return (
        seeded_df.withColumns(window_exprs)
        .filter(~F.col(_SEED_FLAG_COLUMN))
        .drop(BLOCK_COLUMN, _SEED_FLAG_COLUMN)
    )
