"""Test the skew join against a regular join, using synthetic data in which a third of the rows share one key."""

import pytest
from pyspark.sql import functions as F

from cardiolake.llm.hot_keys import skew_join
from cardiolake.sources.scratch import checkpoint
from tests.llm.corpora import sorted_tuples
from tests.support import get_max_task_row_fraction


@pytest.mark.parametrize(
    ("kind", "keys", "outer"),
    [("long", ["hash", "rest"], False), ("binary", ["hash"], True)],
)
def test_matches_regular_join_and_spreads_hot_key_across_tasks(
    spark, without_adaptive_execution, kind, keys, outer
):
    skewed_key = F.expr(
        "case when id % 3 = 0 then 0 when id < 1500 then id % 400 when id < 2990 then id end"
    )
    skewed_df = spark.range(3_000).select(
        "id",
        skewed_key.cast("string").cast(kind).alias("hash"),
        (skewed_key % 2).alias("rest"),
    )
    lookup_df = checkpoint(
        skewed_df.groupBy(*keys).agg(
            F.count("*").alias("count"), F.min("id").alias("least")
        )
    )
    lookup_df = lookup_df.filter(F.col("count") > 1)

    joined_df = skew_join(skewed_df, lookup_df, keys, outer, hot_keys=5)
    expected_df = skewed_df.join(
        lookup_df.hint("shuffle_hash"), keys, "left" if outer else "inner"
    ).select(*joined_df.columns)
    assert sorted_tuples(joined_df.collect()) == sorted_tuples(expected_df.collect())
    assert (
        get_max_task_row_fraction(joined_df)
        < 0.2
        < 1 / 3
        < get_max_task_row_fraction(expected_df)
    )
