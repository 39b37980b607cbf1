"""Test the distributed operators against brute-force results, using skewed data and multiple shuffle partitions."""

import random
from bisect import bisect_left

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from cardiolake.operators import as_of, ordered
from cardiolake.operators.layout import (
    broadcast_if_small,
    collect_bounded,
    repartition_if_needed,
)
from cardiolake.operators.metrics import classifier_metrics, format_metrics_record
from cardiolake.operators.reshape import create_local_dataframe
from cardiolake.operators.sketches import QUANTILE_SKETCH_SIZE, estimate_quantiles
from tests.support import (
    exact_auc,
    get_max_task_row_fraction,
    get_physical_plan,
    collect_rows,
)

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture(scope="module")
def skewed_rows():
    rng = random.Random(2)
    groups = ["hot"] * 12 + ["a", "b", None]
    return [
        (rng.choice(groups), step, rng.randint(-5, 9))
        for step in rng.sample(range(-500, 5000), 1500)
    ]


@pytest.fixture
def skewed(spark, skewed_rows):
    return create_local_dataframe(
        spark, "team string, step int, amount int", skewed_rows
    )


def test_running_totals_match_per_group_sums(skewed, skewed_rows):
    totals_df = ordered.running_totals(skewed, ["team"], [F.desc("step")], ["amount"])
    actual = collect_rows(totals_df)
    assert len(actual) == len(skewed_rows)
    for row in actual:
        team_rows = [
            (step, amount) for name, step, amount in skewed_rows if name == row["team"]
        ]
        assert row["amount_through"] == sum(
            amount for step, amount in team_rows if step >= row["step"]
        )
        assert row["amount_total"] == sum(amount for _, amount in team_rows)
    assert get_max_task_row_fraction(totals_df) < 0.6


@pytest.mark.parametrize(
    ("hot_rows", "listed"),
    [(10_000, 10), (300, 10), (5, 1)],
    ids=["none", "one", "too many"],
)
def test_finds_previous_row_regardless_of_hot_keys(
    skewed, skewed_rows, monkeypatch, hot_rows, listed
):
    monkeypatch.setattr(ordered, "MAX_LISTED_HOT_GROUPS", listed)
    lagged_df = ordered.with_previous(skewed, ["team"], ["step"], ["amount"], hot_rows)
    expected, latest = {}, {}
    for team, step, amount in sorted(skewed_rows, key=lambda row: row[1]):
        expected[step], latest[team] = latest.get(team), {
            "step": step,
            "amount": amount,
        }
    actual = collect_rows(lagged_df)
    assert len(actual) == len(expected)
    assert {row["step"]: row["previous"] for row in actual} == expected
    if hot_rows < len(skewed_rows):
        assert get_max_task_row_fraction(lagged_df) < 0.6


def test_as_of_pages_match_per_request_filter_and_sort(spark, monkeypatch):
    monkeypatch.setattr(as_of, "REQUESTS_PER_LANE", 10)
    rng = random.Random(3)
    max_limit = 7

    def sample_view_and_time():
        return rng.choice(["a", "a", "a", "b", "c"]), rng.choice(
            [50, rng.randint(0, 100)]
        )

    entries = [
        (*sample_view_and_time(), i, -i) for i in rng.sample(range(5000), 600)
    ] + [("lonely", 50, -1, 1)]
    requests = [
        (*sample_view_and_time(), i, rng.choice([None, 1, 3, max_limit]))
        for i in range(200)
    ]
    requests += [
        (view, at, 300 + at, max_limit)
        for view, at in (("a", -1), ("lonely", 49), ("lonely", 50), ("z", 9))
    ]
    requests += [("a", 999, i, 5) for i in range(1000, 1800)]

    def get_expected_page(view, at, limit):
        visible = sorted(
            (-time, entry_id, item)
            for name, time, entry_id, item in entries
            if name == view and time <= at
        )
        return None if limit is None else [item for *_, item in visible[:limit]]

    result_df = as_of.latest_entries_as_of(
        create_local_dataframe(
            spark, "view string, at int, id int, page_limit int", requests
        ),
        create_local_dataframe(spark, "view string, at int, id int, item int", entries),
        ["view"],
        max_limit,
    )
    actual = sorted((row["id"], row["page"]) for row in collect_rows(result_df))
    assert actual == sorted(
        (request_id, get_expected_page(view, at, limit))
        for view, at, request_id, limit in requests
    )
    assert get_max_task_row_fraction(result_df) < 0.3


def test_metrics_record_for_known_confusion_matrix(spark):
    cases = (
        [(True, True)] * 82
        + [(False, False)] * 51
        + [(False, True)] * 10
        + [(True, False)] * 6
    )
    df = create_local_dataframe(spark, "actual boolean, predicted boolean", cases)
    metrics_df = classifier_metrics(
        df, F.col("actual"), F.col("predicted"), F.col("predicted").cast("double")
    )
    assert collect_rows(format_metrics_record(metrics_df, "test_rows")) == [
        {
            "accuracy": 0.8926,
            "precision": 0.8913,
            "recall": 0.9318,
            "f1": 0.9111,
            "auc_roc": 0.8839,
            "confusion_matrix": {"tp": 82, "tn": 51, "fp": 10, "fn": 6},
            "test_rows": 149,
        }
    ]


def test_auc_matches_pairwise_count_and_unbinned_evaluator(spark):
    rng = random.Random(4)
    cases = [
        (label, rng.choice([0.5, rng.gauss(label, 1)]))
        for label in rng.choices([0, 1], k=3000)
    ]
    df = create_local_dataframe(spark, "label int, score double", cases)
    auc = (
        classifier_metrics(
            df, F.col("label") == 1, F.col("score") > 0.5, F.col("score")
        )
        .first()
        .auc_roc
    )
    assert auc == pytest.approx(exact_auc(cases), abs=1e-12)
    assert auc == pytest.approx(
        BinaryClassificationEvaluator(rawPredictionCol="score", numBins=0).evaluate(df)
    )


def test_quantiles_stay_accurate_beyond_sketch_capacity(spark):
    count = 40 * QUANTILE_SKETCH_SIZE
    quantiles = [0.05, 0.5, 0.99]
    squares_df = spark.range(count, numPartitions=16).select(
        (F.col("id") * F.col("id")).alias("square")
    )
    (actual,) = collect_rows(estimate_quantiles(squares_df, [], "square", quantiles))
    assert (actual["value_count"], actual["highest"]) == (count, (count - 1) ** 2)
    ranks = [
        bisect_left(range(count), value, key=lambda root: root**2) / count
        for value in actual["quantiles"]
    ]
    assert ranks == pytest.approx(quantiles, abs=0.001)


def test_broadcasts_only_within_row_limit(spark):
    def get_join_plan(max_rows):
        return get_physical_plan(
            spark.range(100).join(broadcast_if_small(spark.range(10), max_rows), "id")
        )

    assert "BroadcastHashJoin" in get_join_plan(10)
    assert "Broadcast" not in get_join_plan(9)


def test_collect_bounded_raises_above_row_limit(spark):
    assert len(collect_bounded(spark.range(3), 3, "things")) == 3
    with pytest.raises(ValueError, match="more than 3 things"):
        collect_bounded(spark.range(4), 3, "things")


def test_repartitions_only_when_input_has_too_few_partitions(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        repartition_if_needed(
            spark.range(100, numPartitions=1), "id"
        ).rdd.getNumPartitions()
        == parallelism
    )
    assert "Exchange" not in get_physical_plan(
        repartition_if_needed(spark.range(100, numPartitions=parallelism), "id")
    )
