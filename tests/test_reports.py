"""Test report arguments and JSON response bodies."""

from datetime import datetime

import pytest

from cardiolake.dashboard.cohorts import Filters, select_cohort
from cardiolake.functions.labels import scored_day
from cardiolake.plain_sql import load_plain_sql
from cardiolake.reports.arguments import PATIENTS, PREDICTIONS, RISK_SUMMARY
from cardiolake.reports.listings import (
    matches_listing_filters,
    patient_listing,
    prediction_listing,
)
from cardiolake.reports.queries import report_responses
from cardiolake.schema import MEASURES
from cardiolake.sources.recent import read_latest_partitions
from tests.support import as_client_document, frame, sql_rows, strict_loads


@pytest.fixture
def store(spark):
    columns = (
        "prediction_id",
        "prediction_label",
        "sex",
        "age",
        "chest_pain_type",
        "scored_at",
    )
    rows = [
        (1, "riesgo", "M", 50, "ASY", None),
        (2, "sin_riesgo", "F", 69, "TA", datetime(2025, 1, 1)),
        (3, "riesgo", "m", 70, "ASY", datetime(2025, 1, 1)),
        (4, None, "F", None, None, datetime(2025, 1, 2)),
    ]
    return frame(
        spark,
        "stored_predictions",
        (dict(zip(columns, row, strict=True)) for row in rows),
    )


def test_listing_reads_only_latest_partitions_and_matches_full_scan(spark, tmp_path):
    times = [
        None,
        *(datetime(2025, 1, day, hour) for day in range(1, 11) for hour in (0, 23)),
    ]
    rows = (
        {"prediction_id": i, "sex": "FM"[i % 2], "scored_at": time}
        for i, time in enumerate(times)
    )
    full_df = frame(spark, "stored_predictions", rows).coalesce(1)
    full_df.select("*", scored_day()).write.partitionBy("scored_day").parquet(
        f"{tmp_path}/by-day"
    )
    for sex, limit, expected_partitions in [
        (None, 2, 1),
        ("f", 2, 4),
        ("f", 11, 11),
        ("x", 1, 11),
    ]:
        latest_df = read_latest_partitions(
            spark, f"{tmp_path}/by-day", matches_listing_filters(None, sex), limit
        )
        assert len(latest_df.inputFiles()) == expected_partitions
        assert (
            patient_listing(latest_df, None, sex, limit).collect()
            == patient_listing(full_df, None, sex, limit).collect()
        )

    full_df.write.parquet(f"{tmp_path}/plain")
    assert read_latest_partitions(
        spark, f"{tmp_path}/plain", matches_listing_filters(None, None), 1
    ).count() == len(times)


def test_limits_have_defaults_and_caps():
    assert [
        endpoint.limit(None) for endpoint in (PATIENTS, PREDICTIONS, RISK_SUMMARY)
    ] == [100, 200, 20]
    assert [
        endpoint.limit("9" * 30) for endpoint in (PATIENTS, PREDICTIONS, RISK_SUMMARY)
    ] == [500, 1000, 100]
    assert [PATIENTS.limit(argument) for argument in (1, " +007 ")] == [1, 7]


@pytest.mark.parametrize("argument", [0, -3, "", "-0", "12.5", 12.0, "diez", True])
def test_limit_must_be_positive_integer(argument):
    with pytest.raises(ValueError, match="positive integer"):
        PATIENTS.limit(argument)


@pytest.mark.parametrize(
    ("arguments", "ids"),
    [
        ({"risk": "alto"}, "31"),
        ({"risk": "bajo"}, "2"),
        ({"risk": "ALTO", "sex": ""}, "4231"),
        ({"sex": "m"}, "1"),
        ({"sex": "f", "limit": 1}, "4"),
    ],
)
def test_listings_apply_filters_and_limit(store, arguments, ids):
    for listing in (patient_listing, prediction_listing):
        actual = (
            listing(store, **arguments).select("list_rank", "id", "total").collect()
        )
        assert actual == [
            (rank, prediction_id, len(ids))
            for rank, prediction_id in enumerate(ids, start=1)
        ]


@pytest.mark.parametrize(
    ("filters", "ids"),
    [
        ({}, [1, 2, 3, 4]),
        ({"sex": "f"}, [2, 4]),
        ({"min_age": 50, "max_age": 69}, [1, 2]),
        ({"max_age": 0}, []),
        ({"chest_pain_types": ["ASY"]}, [1, 3]),
    ],
)
def test_select_cohort_applies_only_specified_filters(store, filters, ids):
    assert [
        row.prediction_id for row in select_cohort(store, Filters(**filters)).collect()
    ] == ids


def test_response_bodies_serialize_reports_in_wire_format(spark, any_dir):
    patients, predictions, (stats,), (summary,) = (
        sorted(
            sql_rows(any_dir, load_plain_sql(name)),
            key=lambda row: row.get("list_rank"),
        )
        for name in (
            "list_patients",
            "list_predictions",
            "stats_report",
            "risk_summary",
        )
    )
    by_sex = {}
    for entry in stats["by_sex"]:
        by_sex.setdefault(entry["sex"], {})[entry["prediction_label"]] = entry[
            "documents"
        ]

    bodies = {
        endpoint: strict_loads(body)
        for endpoint, body in report_responses(spark, any_dir).collect()
    }
    assert bodies == {
        "/patients": {
            "total": len(patients),
            "pacientes": [*map(as_client_document, patients)],
        },
        "/predictions": {
            "total": len(predictions),
            "predicciones": [*map(as_client_document, predictions)],
        },
        "/stats": {
            "total_pacientes": stats["total_patients"],
            "distribucion_riesgo": dict(
                entry.values() for entry in stats["risk_distribution"]
            ),
            "probabilidad_promedio": stats["mean_probability"],
            "distribucion_por_sexo": by_sex,
        },
        "/risk-summary": {
            "alertas_activas": summary["active_alerts"],
            "promedios_clinicos": {
                name: summary[f"mean_{name}"] for name in MEASURES if summary["alerts"]
            },
            "ultimo_procesado": summary["last_processed"],
            "pacientes_alto_riesgo": [*map(as_client_document, summary["alerts"])],
        },
    }
