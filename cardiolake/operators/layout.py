"""Helpers for controlling partitioning and the physical plan."""

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

# The lower 33 bits of ``monotonically_increasing_id`` hold the row index within a partition.
_ROWS_PER_TASK = 2**33


def is_underpartitioned(df: DataFrame) -> bool:
    """Return whether a scan has fewer partitions than the cluster has cores. Plans the scan without reading data."""
    return df.rdd.getNumPartitions() < df.sparkSession.sparkContext.defaultParallelism


def repartition_if_needed(df: DataFrame, *key_cols: str) -> DataFrame:
    """Repartition an underpartitioned scan across all cores before expensive per-row work.

    Large tables already have enough partitions and are not shuffled. ``key_cols`` should uniquely identify rows.
    """
    if is_underpartitioned(df):
        return df.repartition(
            df.sparkSession.sparkContext.defaultParallelism, *key_cols
        )
    return df


def split_by_id_range(
    df: DataFrame, id_col: str, num_ranges: int
) -> dict[tuple[int, int], DataFrame]:
    """Split rows into up to ``num_ranges`` equal-width ranges of an integer column, keyed by inclusive bounds.

    Parquet statistics let each range's scan skip the files outside that range.
    """
    min_id, max_id = df.agg(F.min(id_col), F.max(id_col)).first()
    if min_id is None:
        return {}
    width = (max_id - min_id) // num_ranges + 1
    ranges = (
        (start, min(start + width - 1, max_id))
        for start in range(min_id, max_id + 1, width)
    )
    return {bounds: df.filter(F.col(id_col).between(*bounds)) for bounds in ranges}


def row_index_in_partition() -> Column:
    """Return the zero-based row index within the partition at this point in the plan."""
    return F.monotonically_increasing_id() % _ROWS_PER_TASK


def with_column_once(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add an expensive column so that it is evaluated only once per row.

    Predicate pushdown inlines a projected expression into the filter once per reference. Wrapping it in a
    generator prevents this, because Spark does not push a filter below the generator that produces its input.
    """
    return df.withColumn(name, F.explode(F.array(expr)))


def broadcast_if_small(lookup_df: DataFrame, max_rows: int) -> DataFrame:
    """Hint a broadcast join if the lookup side has at most ``max_rows`` rows, otherwise a shuffle hash join.

    This triggers a count, so the input should be checkpointed. Its rows should have a fixed size.
    """
    return (
        F.broadcast(lookup_df)
        if lookup_df.count() <= max_rows
        else lookup_df.hint("shuffle_hash")
    )


def collect_bounded(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a small DataFrame, such as a model's vocabulary. Raise ``ValueError`` if it exceeds ``max_rows``."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise ValueError(f"more than {max_rows} {description}")
    return rows
