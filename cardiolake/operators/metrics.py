"""Binary classification metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.functions.numbers import ratio_or_zero
from cardiolake.operators.ordered import (
    BLOCK_COLUMN,
    with_range_blocks,
    exclusive_running_sum,
)

CONFUSION_COLUMNS = ("tp", "tn", "fp", "fn")
RATIO_COLUMNS = ("accuracy", "precision", "recall", "f1")
REPORT_DIGITS = 4


def confusion_counts(actual: Column, predicted: Column) -> list[Column]:
    """Return the ``tp``, ``tn``, ``fp`` and ``fn`` aggregates for two non-null boolean columns."""
    return [
        F.count_if(actual & predicted).alias("tp"),
        F.count_if(~actual & ~predicted).alias("tn"),
        F.count_if(~actual & predicted).alias("fp"),
        F.count_if(actual & ~predicted).alias("fn"),
    ]


def with_ratios(counts: DataFrame) -> DataFrame:
    """Add ``total`` and the ``RATIO_COLUMNS`` to confusion counts. A ratio is 0 if its denominator is zero."""
    tp, tn, fp, fn = map(F.col, CONFUSION_COLUMNS)
    total = tp + tn + fp + fn
    return counts.withColumns(
        {
            "total": total,
            "accuracy": ratio_or_zero(tp + tn, total),
            "precision": ratio_or_zero(tp, tp + fp),
            "recall": ratio_or_zero(tp, tp + fn),
            "f1": ratio_or_zero(2 * tp, 2 * tp + fp + fn),
        }
    )


def classifier_metrics(
    df: DataFrame,
    actual: Column,
    predicted: Column,
    score: Column,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Compute confusion counts, ratios and the exact ``auc_roc`` per group in a single pass.

    AUC is the fraction of (positive, negative) pairs that are concordant, meaning the positive scores higher.
    Ties count as half, and null scores are excluded from AUC. Pairs are counted without being materialized:
    first within each block of adjacent scores, then across blocks. There is one block per shuffle partition.
    """
    has_score = F.col("score").isNotNull()
    by_score = (
        df.groupBy(*group_cols, score.alias("score"))
        .agg(*confusion_counts(actual, predicted))
        .withColumns(
            {
                "positives": F.when(has_score, F.col("tp") + F.col("fn")).otherwise(
                    0.0
                ),
                "negatives": F.when(has_score, F.col("tn") + F.col("fp")).otherwise(
                    0.0
                ),
            }
        )
        .withColumn("wins", F.col("positives") * F.col("negatives") / 2)
    )
    by_block = _merge_ranges(
        with_range_blocks(by_score, group_cols, ["score"]),
        [*group_cols, BLOCK_COLUMN],
        "score",
    )
    by_group = _merge_ranges(by_block, group_cols, BLOCK_COLUMN)
    auc = F.try_divide("wins", F.col("positives") * F.col("negatives"))
    return with_ratios(by_group).select(
        *group_cols, "total", *CONFUSION_COLUMNS, *RATIO_COLUMNS, auc.alias("auc_roc")
    )


def _merge_ranges(
    ranges: DataFrame, group_cols: Sequence[str], order_col: str
) -> DataFrame:
    """Merge disjoint score ranges, counting each range's positives as concordant with all lower ranges' negatives."""
    concordant_pairs = F.col("wins") + F.col("positives") * exclusive_running_sum(
        "negatives", Window.partitionBy(*group_cols).orderBy(order_col)
    )
    sums = (
        F.coalesce(F.sum(name), F.lit(0)).alias(name)
        for name in (*CONFUSION_COLUMNS, "positives", "negatives", "wins")
    )
    return ranges.withColumn("wins", concordant_pairs).groupBy(*group_cols).agg(*sums)


def format_metrics_record(metrics: DataFrame, total_col: str) -> DataFrame:
    """Format ``classifier_metrics`` for publishing: five rounded metrics, a confusion matrix struct and the row count."""
    return metrics.select(
        *(
            F.round(name, REPORT_DIGITS).alias(name)
            for name in (*RATIO_COLUMNS, "auc_roc")
        ),
        F.struct(*CONFUSION_COLUMNS).alias("confusion_matrix"),
        F.col("total").alias(total_col),
    )
