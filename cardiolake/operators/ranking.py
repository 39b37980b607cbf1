"""Top-N rows, globally or per group. Each task applies the limit locally before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_n(
    df: DataFrame, order_cols: Sequence[Column | str], limit: int, rank_col: str
) -> DataFrame:
    """Return the top ``limit`` rows, numbered from 1 in ``rank_col``. The window runs after the limit."""
    return (
        df.orderBy(*order_cols)
        .limit(limit)
        .withColumn(rank_col, F.row_number().over(Window.orderBy(*order_cols)))
    )


def top_n_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the top ``limit`` rows of each group, numbered from 1 in ``rank_col``.

    Spark applies the limit before the shuffle as well, up to ``spark.sql.optimizer.windowGroupLimitThreshold``
    (1000), so each task shuffles at most ``limit`` rows of a hot group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*group_cols).orderBy(*order_cols)
    )
    return df.withColumn(rank_col, row_number).filter(F.col(rank_col) <= limit)
