"""Test weekly Platt scaling against a reference logistic regression fitted to each week."""

import math
from collections import defaultdict
from datetime import datetime, timedelta

import numpy as np
import pytest

from cardiolake.monitoring.calibration import fit_weekly_platt_scaling
from cardiolake.monitoring.queries import recalibrate_probabilities
from tests.support import fit_logistic, frame, read_table_rows


def mean_log_loss(logits, labels):
    return np.mean(np.logaddexp(0, logits) - labels * logits)


def assert_weekly_calibration_fit(result_df, documents):
    cases_by_week = defaultdict(list)
    for row in documents:
        if (
            row["scored_at"]
            and row["heart_disease"] in (0, 1)
            and 0 < (row["probability"] or 0) < 1
        ):
            monday = row["scored_at"].date() - timedelta(
                days=row["scored_at"].weekday()
            )
            cases_by_week[monday].append(
                (
                    math.log(row["probability"]) - math.log1p(-row["probability"]),
                    row["heart_disease"],
                )
            )
    actual = result_df.collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (monday, len(cases)) for monday, cases in cases_by_week.items()
    )
    for row in actual:
        logits, labels = np.array(cases_by_week[row.week_start]).T
        assert row.loss_before == pytest.approx(mean_log_loss(logits, labels))
        positives = logits[labels == 1]
        negatives = logits[labels == 0]
        if (
            len(positives)
            and len(negatives)
            and positives.min() < negatives.max()
            and negatives.min() < positives.max()
        ):
            intercept, slope = fit_logistic(logits[:, None], labels)
            expected = (
                slope,
                math.exp(intercept),
                mean_log_loss(intercept + slope * logits, labels),
            )
            assert (row.slope, row.odds_factor, row.loss_after) == pytest.approx(
                expected, rel=1e-6
            )
            assert row.loss_after <= row.loss_before
        else:
            assert (row.slope, row.odds_factor, row.loss_after) == (None, None, None)


def test_weekly_calibration_matches_reference_fit(spark, any_dir):
    assert_weekly_calibration_fit(
        recalibrate_probabilities(spark, any_dir),
        read_table_rows(any_dir, "stored_predictions"),
    )


def test_calibration_handles_ill_conditioned_and_degenerate_weeks(spark):
    cases_by_week = [
        [(0.3, 1), (0.8, 1)],
        [(0.2, 0), (0.5, 0), (0.5, 1), (0.9, 1)],
        [(0.2, 1), (0.9, 0)],
        [(0.1, 1), (0.2, 1), (0.4, 0), (0.6, 1), (0.9, 0)],
        [(1e-300, 1), (1e-200, 0), (0.5, 0), (1 - 1e-16, 0), (1 - 1e-16, 1)],
        [(0.499, 1), (0.501, 0)] + [(0.4, 0), (0.6, 1)] * 200,
    ]
    documents = [
        {
            "scored_at": datetime(2025, 1, 12) + timedelta(weeks=week),
            "probability": probability,
            "heart_disease": label,
        }
        for week, cases in enumerate(cases_by_week)
        for probability, label in cases
    ]
    assert_weekly_calibration_fit(
        fit_weekly_platt_scaling(frame(spark, "stored_predictions", documents)),
        documents,
    )
