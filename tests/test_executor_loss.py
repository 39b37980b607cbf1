"""Test that queries relying on row numbering are deterministic when stages are recomputed."""

import pytest

from cardiolake.catalog import get_all_queries
from tests.support import assert_same_rows, collect_rows


def simulate_executor_loss(spark):
    """Drop all shuffle outputs and cached blocks to simulate losing every executor."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in spark._jsc.getPersistentRDDs().keySet():
        spark_env.blockManager().removeRdd(rdd_id)


def test_executor_loss_forces_shuffle_recomputation(spark):
    map_calls = spark.sparkContext.accumulator(0)
    shuffled_rdd = (
        spark.sparkContext.parallelize([1], 1)
        .map(lambda x: (map_calls.add(x), x))
        .partitionBy(1)
    )
    for lose_executor, expected_calls in ((False, 1), (False, 1), (True, 2)):
        if lose_executor:
            simulate_executor_loss(spark)
        shuffled_rdd.count()
        assert map_calls.value == expected_calls


@pytest.mark.parametrize(
    "name",
    [
        "answer_listing_requests",
        "roc_curve",
        "daily_model_quality",
        "topic_offset_gaps",
    ],
)
def test_result_is_unchanged_after_executor_loss(
    spark, awkward_dir, many_partitions, without_adaptive_execution, name
):
    result_df = get_all_queries()[name](spark, awkward_dir)
    expected = collect_rows(result_df)
    simulate_executor_loss(spark)
    assert_same_rows(collect_rows(result_df), expected)
