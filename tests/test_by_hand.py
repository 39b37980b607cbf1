"""Test jobs on small synthetic boundary cases against hand-computed results."""

from datetime import date, datetime, timedelta
from math import log, sqrt

import pytest
from pytest import approx

from cardiolake.catalog import get_all_queries
from tests.awkward import VALID_LINE, HEADER
from tests.support import write_tables

MONDAY = datetime(2025, 1, 6)
HIGH, LOW = "riesgo", "sin_riesgo"


@pytest.fixture
def run(spark, tmp_path):
    def run_job(name, **tables):
        return [
            tuple(row)
            for row in get_all_queries()[name](
                spark, write_tables(tmp_path, **tables)
            ).collect()
        ]

    return run_job


def table(columns, *rows, numbered=None):
    records = [dict(zip(columns.split(), row, strict=True)) for row in rows]
    return (
        [row | {numbered: row_number} for row_number, row in enumerate(records, 1)]
        if numbered
        else records
    )


def stored(columns, *rows):
    return table(columns, *rows, numbered="prediction_id")


def monday_plus(**offset):
    return MONDAY + timedelta(**offset)


def test_feature_drift(run):
    # Bin edges are ages 1 to 9, so each of ten bins holds 10% of the study; a value on an edge goes in the lower bin.
    study_records = table("age sex", *((age, "M") for age in range(1, 11)))
    sunday_night = monday_plus(days=7, microseconds=-1)
    first_week = [(1, "M", MONDAY), (0, "m", sunday_night)]
    predictions = stored(
        "age sex scored_at",
        *first_week,
        (None, "M", monday_plus(days=7)),
        (5, "F", None),
    )
    actual = {
        row[:2]: row[2:]
        for row in run(
            "feature_drift", study_records=study_records, stored_predictions=predictions
        )
    }
    empty_bin_psi = (0.0001 - 0.1) * log(0.001)
    assert len(actual) == 22
    assert actual[date(2025, 1, 6), "age"] == (
        2,
        approx(0.9 * log(10) + 9 * empty_bin_psi),
    )
    assert actual[date(2025, 1, 6), "sex"] == (
        2,
        approx(0.5 * log(2) + 0.4999 * log(5000)),
    )
    assert actual[date(2025, 1, 13), "age"] == (
        1,
        approx(0.9999 * log(10_000) + 10 * empty_bin_psi),
    )
    assert (
        actual[date(2025, 1, 13), "sex"]
        == actual[date(2025, 1, 13), "oldpeak"]
        == (1, 0)
    )


def test_clinical_correlations(run):
    predictions = stored(
        "age resting_bp max_hr oldpeak prediction_label",
        (1, 120, 3, float("nan"), HIGH),
        (2, 120, 1, float("inf"), LOW),
        (3, 120, 2, 1.0, "RIESGO"),
    )
    actual = {
        row[:2]: row[2:]
        for row in run("clinical_correlations", stored_predictions=predictions)
    }
    assert len(actual) == 15
    assert actual["age", "max_hr"] == (3, approx(-0.5))
    assert actual["age", "risk"] == (2, approx(-1))
    undefined_correlations = [
        actual["age", name] for name in ("resting_bp", "oldpeak", "cholesterol")
    ]
    assert undefined_correlations == [(3, None), (1, None), (0, None)]


def test_clinical_means_by_label(run):
    predictions = stored(
        "age prediction_label",
        (0, HIGH),
        (2, HIGH),
        (5, HIGH),
        (5, HIGH),
        (None, HIGH),
        (7, LOW),
        (9, ""),
    )
    actual = {
        row[:2]: row[2:]
        for row in run("clinical_means_by_label", stored_predictions=predictions)
    }
    assert len(actual) == 10
    assert actual[HIGH, "age"] == (4, 3, 3.5, approx(sqrt(6)))
    assert actual[LOW, "age"] == (1, 7, 7, None)
    assert actual[LOW, "oldpeak"] == (0, None, None, None)


def test_cohort_risk_cube(run):
    predictions = stored(
        "sex age prediction_label probability",
        (None, -1, HIGH, -1.0),
        ("F", -10, None, float("nan")),
    )
    actual = {
        row[:6]: row[6:]
        for row in run("cohort_risk_cube", stored_predictions=predictions)
    }
    assert len(actual) == 12
    assert (
        actual[True, False, True, None, -10, None]
        == actual[True, True, False, None, None, None]
        == (2, 1, -1)
    )
    assert actual[False, True, True, None, None, None] == (1, 1, -1)
    assert actual[False, False, False, "F", -10, None] == (1, 0, None)


def test_alert_rate_trend(run):
    predictions = stored(
        "scored_at prediction_label",
        (MONDAY, HIGH),
        (MONDAY, None),
        (monday_plus(days=8), HIGH),
        (None, HIGH),
    )
    assert sorted(run("alert_rate_trend", stored_predictions=predictions)) == [
        (date(2025, 1, 6), 2, 1, 0.5, 0.5, 1),
        *((date(2025, 1, day), 0, 0, None, 0.5, 1) for day in range(7, 13)),
        (date(2025, 1, 13), 0, 0, None, None, 1),
        (date(2025, 1, 14), 1, 1, 1, 1, 2),
    ]


def test_alert_threshold_choice(run):
    positive_rows = [(1, 0.9)] * 4 + [(1, 0.2)]
    other_rows = [(0, 0.9), (0, 0.5), (0, 0.1), (-1, 0.95), (1, float("nan"))]
    predictions = stored("heart_disease probability", *positive_rows, *other_rows)
    assert sorted(run("alert_threshold_choice", stored_predictions=predictions)) == [
        (80, 0.9, 4, 2, 1, 1, 0.8, 0.8),
        *((target, 0.2, 5, 1, 2, 0, 1, 5 / 7) for target in (90, 95, 99)),
    ]


def test_scoring_pauses(run):
    resumed_at = monday_plus(minutes=10, microseconds=1)
    rows = [
        (resumed_at, HIGH),
        (MONDAY, LOW),
        (monday_plus(minutes=5), HIGH),
        (resumed_at, None),
    ]
    predictions = stored("scored_at prediction_label", *rows)
    assert run("scoring_pauses", stored_predictions=predictions) == [
        (monday_plus(minutes=5), resumed_at, 300.000001, 2, 1)
    ]


def test_scoring_throughput(run):
    timestamps = [
        MONDAY,
        MONDAY,
        monday_plus(seconds=59),
        monday_plus(seconds=60),
        monday_plus(days=2),
        None,
    ]
    actual = run(
        "scoring_throughput", stored_predictions=stored("scored_at", *zip(timestamps))
    )
    assert sorted(actual) == [
        (date(2025, 1, 6), 3, 4, 2, 3, 30),
        (date(2025, 1, 8), 1, 1, 1, 1, None),
    ]


def test_mean_probability_rounds_half_up(run):
    ((_, _, mean, _),) = run(
        "stats_report",
        stored_predictions=stored("probability", *zip([0.1, 0.7, 0.0002, 0.0])),
    )
    assert mean == 0.2001


def test_message_field_audit(run):
    messages = table(
        "device_id payload",
        (1, b'{"age": 1, "age": null, "Age": {"sex": "M"}}'),
        (1, b'{"age": 2147483648, "oldpeak": 1e999, "sex": 5}'),
        (None, b'{"age": 2147483647, "oldpeak": 1}'),
        (2, b'{"age": 1'),
        numbered="topic_offset",
    )
    actual = {
        row[0]: row[1:] for row in run("message_field_audit", record_messages=messages)
    }
    assert len(actual) == 13
    assert [actual[name] for name in ("age", "Age", "sex", "oldpeak", "max_hr")] == [
        (True, 3, 0, 1, 1, 1),
        (False, 1, 2, 0, 0, 1),
        (True, 1, 2, 0, 0, 1),
        (True, 2, 1, 0, 1, 1),
        (True, 0, 3, 0, 0, 0),
    ]


def test_number_in_categorical_field_preserves_json_literal(run):
    literals = ["1.50", "1.5", "1e2", "-0", "1e999", "true"]
    payloads = (
        f'{{"note": "a \\" 1.0", "age": 63, "sex": {literal}}}'.encode()
        for literal in literals
    )
    messages = table(
        "topic_partition payload",
        *((0, payload) for payload in payloads),
        numbered="topic_offset",
    )
    unseen_categories = run("unseen_categories", record_messages=messages)
    assert sorted(row[:3] for row in unseen_categories) == [
        ("sex", literal, 1) for literal in sorted(literals)
    ]
    scored_rows = sorted(run("stream_score_without_model", record_messages=messages))
    assert [row[3:5] for row in scored_rows] == [(63, literal) for literal in literals]


def test_topic_partition_load(run):
    messages = table(
        "topic_partition received_at payload",
        (0, MONDAY, b"ab"),
        (0, monday_plus(microseconds=999_999), b"c"),
        (0, monday_plus(seconds=1), None),
        (1, monday_plus(hours=1, microseconds=-1), None),
        (1, monday_plus(hours=1), b"\xff"),
    )
    assert sorted(run("topic_partition_load", record_messages=messages)) == [
        (MONDAY, 0, 3, 3, 2, 0.75),
        (MONDAY, 1, 1, 0, 1, 0.25),
        (monday_plus(hours=1), 1, 1, 1, 1, 1),
    ]


def test_intake_column_types(run):
    texts = [
        "",
        '"a", b,c,d,e',
        "2147483647,2147483648, 1,1,",
        '"-1",1,9223372036854775808,x',
        "1",
    ]
    lines = table(
        "file_id line_text", *((7, text) for text in texts), numbered="line_no"
    )
    assert [
        row[1:] for row in sorted(run("intake_column_types", intake_lines=lines))
    ] == [
        (1, "a", "int", 3, 0),
        (2, " b", "bigint", 2, 1),
        (3, "c", "double", 2, 1),
        (4, "d", "string", 2, 1),
        (5, "e", "string", 0, 3),
    ]


def test_publish_delivery_receipts(run):
    files = {
        1: [HEADER, VALID_LINE, VALID_LINE, "x"],
        2: [""],
        8: [HEADER],
        9: ["", "Age", "1", "Age", "1.5"],
    }
    lines = table(
        "file_id line_text",
        *((file_id, text) for file_id in files for text in files[file_id]),
        numbered="line_no",
    )
    assert sorted(run("publish_delivery_receipts", intake_lines=lines)) == [
        (1, 1, 2, 1, 2, 1),
        (2, 1, 0, 0, 2, 1),
        (8, 2, 0, 0, 1, 2),
        (9, 2, 1, 2, 1, 2),
    ]


def test_bucket_idf(run):
    texts = table(
        "text_id body",
        (1, "Sol sol\tEL"),
        (1, "Sol sol\tEL"),
        (2, "sol mar"),
        (3, None),
    )
    actual = run("bucket_idf", sentiment_texts=texts, stop_words=[{"word": "El"}])
    assert sorted(row[0] for row in actual) == list(range(2048))
    assert sorted({row[1:] for row in actual}) == [
        (0, approx(log(4)), 0, None),
        (1, approx(log(2)), 1, "mar"),
        (2, approx(log(4 / 3)), 1, "sol"),
    ]


def test_answer_stats_requests(run):
    predictions = stored(
        "scored_at sex prediction_label probability",
        (MONDAY, "M", HIGH, 1.0),
        (MONDAY, "", LOW, 0.0),
        (monday_plus(hours=2), "M", HIGH, None),
        (monday_plus(hours=2), "F", "other", 0.0),
        (monday_plus(days=9), "X", HIGH, 0.0),
        (None, "F", HIGH, 1.0),
    )
    timestamps = [
        monday_plus(microseconds=-1),
        MONDAY,
        monday_plus(hours=1),
        monday_plus(hours=2),
    ]
    requests = (
        table(
            "endpoint requested_at",
            *(("/stats", timestamp) for timestamp in timestamps),
            numbered="request_id",
        )
        * 2
    )
    assert sorted(
        run(
            "answer_stats_requests",
            stored_predictions=predictions,
            report_requests=requests,
        )
    ) == [
        (1, 0, 0, 0, 0, []),
        (2, 2, 1, 1, 0.5, [("M", HIGH, 1)]),
        (3, 2, 1, 1, 0.5, [("M", HIGH, 1)]),
        (4, 4, 2, 1, 0.3333, [("F", "other", 1), ("M", HIGH, 2)]),
    ]


def test_request_argument_audit(run):
    requests = table(
        "requested_at endpoint limit_arg risk_arg sex_arg",
        (MONDAY, "/patients", "500", "alto", "m"),
        (MONDAY, "/patients", " 501 ", "ALTO", None),
        (MONDAY, "/patients", "0", "", ""),
        (MONDAY, "/risk-summary", "9" * 30, None, "F"),
        (MONDAY, "/stats", "0", None, None),
        numbered="request_id",
    )
    actual = run("request_argument_audit", report_requests=requests * 2)
    assert sorted(actual) == [
        (MONDAY.date(), "/patients", 3, 1, 1, 1),
        (MONDAY.date(), "/risk-summary", 1, 0, 1, 1),
    ]


def test_alert_visibility(run):
    predictions = stored(
        "scored_at sex prediction_label",
        (MONDAY, "M", HIGH),
        (MONDAY, "F", HIGH),
        (MONDAY, "F", HIGH),
        (monday_plus(seconds=1), "M", LOW),
        (None, "M", HIGH),
    )
    requests = table(
        "requested_at endpoint limit_arg sex_arg",
        (monday_plus(seconds=5), "/patients", "2", None),
        (monday_plus(seconds=1), "/patients", "1", None),
        (monday_plus(seconds=2), "/risk-summary", "1", "F"),
        (MONDAY, "/predictions", "1", "f"),
        (MONDAY, "/predictions", "many", None),
        numbered="request_id",
    )
    assert sorted(
        run(
            "alert_visibility",
            stored_predictions=predictions,
            report_requests=requests * 2,
        )
    ) == [
        (1, MONDAY, 2, 3, 2_000_000),
        (2, MONDAY, 1, 4, 0),
        (3, MONDAY, 0, None, None),
    ]
