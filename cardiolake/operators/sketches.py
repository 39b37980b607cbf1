"""Fixed-size, mergeable sketches built in a single pass to avoid shuffling raw values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

SALT_BUCKETS = 1024
# A KLL sketch of this size takes under 200 kB. It is exact up to this many values; beyond that, the normalized
# rank error is below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8192


def group_by_with_salt(df: DataFrame, group_cols: Sequence[str] = ()) -> GroupedData:
    """Group by a salted key for stage one of a two-stage aggregation, so no single task merges every task's sketch."""
    return df.withColumn("_lane", F.spark_partition_id() % SALT_BUCKETS).groupBy(
        *group_cols, "_lane"
    )


def estimate_quantiles(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    probabilities: Sequence[float],
) -> DataFrame:
    """Compute approximate ``quantiles`` and the exact ``value_count`` and maximum (``highest``) per group.

    ``value_col`` must be bigint or double. Nulls are ignored, and all-null groups are omitted. The ``quantiles``
    array holds one observed value for each of the ``probabilities``, which must be in [0, 1].
    """
    dtype = dict(df.dtypes)[value_col]
    partial_sketches = group_by_with_salt(
        df.filter(F.col(value_col).isNotNull()), group_cols
    ).agg(
        F.count("*").alias("value_count"),
        F.max(value_col).alias("highest"),
        F.expr(f"kll_sketch_agg_{dtype}({value_col}, {QUANTILE_SKETCH_SIZE})").alias(
            "sketch"
        ),
    )
    ranks_sql = ", ".join(f"{probability}D" for probability in probabilities)
    return partial_sketches.groupBy(*group_cols).agg(
        F.sum("value_count").alias("value_count"),
        F.max("highest").alias("highest"),
        F.expr(
            f"kll_sketch_get_quantile_{dtype}(kll_merge_agg_{dtype}(sketch), array({ranks_sql}))"
        ).alias("quantiles"),
    )
