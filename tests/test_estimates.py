"""Test that approximate queries and random samples stay within their error bounds."""

import hashlib
import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from cardiolake.dashboard.measures import (
    RANGE_PERCENTILES,
    SCATTER_BIN_WIDTHS,
    sample_scatter_points,
)
from cardiolake.dashboard.queries import approx_clinical_quantiles, scatter_sample
from cardiolake.messages.queries import approx_delivery_delays, approx_flooding_payloads
from cardiolake.messages.traffic import DELAY_PERCENTILES, find_frequent_payloads
from cardiolake.monitoring.quality import estimate_auc
from cardiolake.monitoring.queries import approx_auc_roc
from cardiolake.schema import FIELDS, MEASURES, RISK_LABELS
from cardiolake.sources.tables import stored_documents
from cardiolake.store.queries import approx_distinct_records
from tests.support import (
    assert_same_rows,
    exact_auc,
    is_finite,
    collect_rows,
    sql_rows,
    read_table_rows,
)


def assert_is_quantile(estimate, values, quantile, rank_error):
    values = sorted(values)
    lower_rank = bisect_left(values, estimate)
    upper_rank = bisect_right(values, estimate)
    assert lower_rank < upper_rank
    assert lower_rank <= (quantile + rank_error) * len(values)
    assert upper_rank >= (quantile - rank_error) * len(values)


def assert_auc_close_to_exact(result_df, cases):
    (actual,) = collect_rows(result_df)
    label_counts = Counter(label for label, _ in cases)
    assert (actual["diseased"], actual["healthy"]) == (label_counts[1], label_counts[0])
    assert actual["auc_roc"] == pytest.approx(exact_auc(cases), abs=0.002)


def assert_finds_heavy_hitters(result_df, payloads):
    counts = Counter(
        hashlib.sha256(payload).hexdigest()
        for payload in payloads
        if payload is not None
    )
    total = counts.total()
    actual = {row["payload_sha256"]: row for row in collect_rows(result_df)}
    assert actual.keys() >= {
        digest for digest, count in counts.items() if count >= 0.001 * total
    }
    for digest, row in actual.items():
        assert counts[digest] >= 0.0005 * total
        assert row["estimated_messages"] == pytest.approx(
            counts[digest], abs=0.0005 * total
        )
        assert row["total_messages"] == total


def test_approx_auc_roc(spark, any_dir):
    documents = read_table_rows(any_dir, "stored_predictions")
    cases = [
        (row["heart_disease"], row["probability"])
        for row in documents
        if is_finite(row["probability"])
    ]
    assert_auc_close_to_exact(approx_auc_roc(spark, any_dir), cases)


@pytest.mark.parametrize("outcome", ["id % 3 = 0", "true", "false"])
def test_approx_auc_with_tightly_clustered_probabilities(spark, outcome):
    predictions_df = spark.range(100_000).select(
        F.expr(outcome).cast("int").alias("heart_disease"),
        F.expr("0.5 + 1e-12 * (pmod(hash(id), 50000) + 20000 * heart_disease)").alias(
            "probability"
        ),
    )
    assert_auc_close_to_exact(
        estimate_auc(predictions_df),
        [tuple(row.values()) for row in collect_rows(predictions_df)],
    )


def test_approx_clinical_quantiles(spark, any_dir):
    values = defaultdict(list)
    for row in read_table_rows(any_dir, "stored_predictions"):
        for measure in MEASURES:
            if row["prediction_label"] in RISK_LABELS and is_finite(row[measure]):
                values[row["prediction_label"], measure].append(row[measure])
    actual = approx_clinical_quantiles(spark, any_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, percent) for key in values for percent in RANGE_PERCENTILES
    )
    for row in actual:
        assert row.value_count == len(values[row[:2]])
        assert_is_quantile(row.estimate, values[row[:2]], row.percent / 100, 0.005)


def test_approx_delivery_delays(spark, any_dir):
    delays = defaultdict(list)
    for row in read_table_rows(any_dir, "record_messages"):
        if row["sent_at"]:
            hour = row["received_at"].replace(minute=0, second=0, microsecond=0)
            delays[hour].append(
                (row["received_at"] - row["sent_at"]) // timedelta(microseconds=1)
            )
    actual = approx_delivery_delays(spark, any_dir).collect()
    assert sorted(row.hour_start for row in actual) == sorted(delays)
    for row in actual:
        hour_delays = delays[row.hour_start]
        assert (row.messages, row.max_delay_us) == (len(hour_delays), max(hour_delays))
        for percent in DELAY_PERCENTILES:
            assert_is_quantile(
                row[f"p{percent}_delay_us"], hour_delays, percent / 100, 0.002
            )


def test_finds_heavy_hitter_payloads(spark, any_dir):
    payloads = [row["payload"] for row in read_table_rows(any_dir, "record_messages")]
    assert_finds_heavy_hitters(approx_flooding_payloads(spark, any_dir), payloads)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    case_sql = "CASE WHEN id % 3 = 0 THEN 'looped' WHEN id % 999 = 1 THEN 'just over' WHEN id % 2100 = 2 THEN 'too few' END"
    payload = (
        F.coalesce(F.expr(case_sql), F.col("id").cast("string"))
        .cast("binary")
        .alias("payload")
    )
    messages_df = spark.range(200_000, numPartitions=4).select(payload)
    assert_finds_heavy_hitters(
        find_frequent_payloads(messages_df),
        [row["payload"] for row in collect_rows(messages_df)],
    )


def test_approx_distinct_records(spark, any_dir):
    exact = sql_rows(
        any_dir,
        f"""
        WITH numbered AS (
            SELECT scored_at::DATE AS scored_day, dense_rank() OVER (ORDER BY {", ".join(FIELDS)}) AS record
            FROM stored_predictions
            WHERE scored_at IS NOT NULL
        )
        SELECT scored_day, count(*) AS documents, count(DISTINCT record) AS distinct_records,
            (SELECT count(DISTINCT record) FROM numbered WHERE scored_day <= today.scored_day) AS distinct_to_date
        FROM numbered AS today
        GROUP BY scored_day
        ORDER BY scored_day
        """,
    )
    actual = sorted(approx_distinct_records(spark, any_dir).collect())
    for row, expected in zip(actual, exact, strict=True):
        assert (row.scored_day, row.documents) == (
            expected["scored_day"],
            expected["documents"],
        )
        for name in ("distinct_records", "distinct_to_date"):
            assert row[name] == pytest.approx(expected[name], rel=0.05, abs=3)


def test_scatter_sample_is_uniform_and_independent_of_partitioning(spark, any_dir):
    sampled_rows = collect_rows(scatter_sample(spark, any_dir))
    documents = [
        row
        for row in read_table_rows(any_dir, "stored_predictions")
        if None not in map(row.get, SCATTER_BIN_WIDTHS)
    ]
    for label in RISK_LABELS:
        eligible_ids = sorted(
            row["prediction_id"]
            for row in documents
            if row["prediction_label"] == label
        )
        sampled_ids = sorted(
            {
                row["prediction_id"]
                for row in sampled_rows
                if row["prediction_label"] == label
            }
        )
        assert len(sampled_ids) == min(500, len(eligible_ids))
        for i, prediction_id in enumerate(sampled_ids):
            assert eligible_ids.index(prediction_id) / len(
                eligible_ids
            ) == pytest.approx(i / len(sampled_ids), abs=0.1)
    assert_same_rows(
        collect_rows(
            sample_scatter_points(stored_documents(spark, any_dir).repartition(5))
        ),
        sampled_rows,
    )
