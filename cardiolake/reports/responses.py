"""Format reports as JSON response bodies for the reporting service's clients and dashboards.

Each response is a single row with a ``body`` column. The Spanish keys are part of the service's wire format.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.numbers import finite_or_null
from cardiolake.functions.strict_json import to_json_line
from cardiolake.reports.arguments import PATIENTS, PREDICTIONS, RISK_SUMMARY, STATS_PATH
from cardiolake.reports.listings import (
    patient_listing,
    prediction_listing,
    summarize_risk,
)
from cardiolake.reports.statistics import store_statistics
from cardiolake.schema import FIELDS, FIELD_TYPES, MEASURES


def to_client_document(
    document: Column | None = None, fields: Sequence[str] = FIELDS
) -> Column:
    """Build the client-facing document from a struct column or, by default, from the row's columns.

    NaN and infinite values become null because JSON cannot represent them.
    """
    get_field = F.col if document is None else document.getField
    return F.struct(
        get_field("id").alias("_id"),
        *(
            (
                finite_or_null(get_field(name))
                if FIELD_TYPES[name] == "double"
                else get_field(name)
            ).alias(name)
            for name in fields
        ),
        get_field("prediction_label").alias("prediction_label"),
        finite_or_null(get_field("probability")).alias("probability"),
        get_field("scored_at_iso").alias("timestamp"),
    )


def patients_response(listing: DataFrame) -> DataFrame:
    """Build the response body from the output of ``patient_listing``."""
    return listing.agg(
        _json_body(total=F.count("*"), pacientes=_collect_by_rank(to_client_document()))
    )


def predictions_response(listing: DataFrame) -> DataFrame:
    """Build the response body from the output of ``prediction_listing``."""
    return listing.agg(
        _json_body(
            total=F.count("*"),
            predicciones=_collect_by_rank(to_client_document(fields=["age", "sex"])),
        )
    )


def stats_response(statistics: DataFrame) -> DataFrame:
    """Build the response body from ``store_statistics``, converting its arrays to maps keyed by label and by sex."""
    entries = F.col("by_sex")

    def get_label_counts(start: Column, end: Column) -> Column:
        group_entries = F.slice(entries, start + 1, end - start + 1)
        return F.map_from_arrays(
            group_entries["prediction_label"], group_entries["documents"]
        )

    def find_boundaries(offset: int) -> Column:
        """Return the first (``offset=-1``) or last (``offset=1``) index of each sex. Entries must be sorted by sex."""
        return F.array_compact(
            F.transform(
                entries,
                lambda entry, i: F.when(
                    ~entry["sex"].eqNullSafe(F.get(entries, i + offset)["sex"]), i
                ),
            )
        )

    sexes = F.transform(find_boundaries(-1), lambda start: F.get(entries, start)["sex"])
    return statistics.select(
        _json_body(
            total_pacientes=F.col("total_patients"),
            distribucion_riesgo=F.map_from_entries("risk_distribution"),
            probabilidad_promedio=F.col("mean_probability"),
            distribucion_por_sexo=F.map_from_arrays(
                sexes,
                F.zip_with(find_boundaries(-1), find_boundaries(1), get_label_counts),
            ),
        )
    )


def risk_summary_response(summary: DataFrame) -> DataFrame:
    """Build the response body from ``summarize_risk``. The map of means is empty when there are no alerts."""
    means = F.map_from_arrays(
        F.lit(list(MEASURES)), F.array(*(f"mean_{name}" for name in MEASURES))
    )
    return summary.select(
        _json_body(
            alertas_activas=F.col("active_alerts"),
            promedios_clinicos=F.when(F.col("active_alerts") > 0, means).otherwise(
                F.create_map()
            ),
            ultimo_procesado=F.col("last_processed"),
            pacientes_alto_riesgo=F.transform(
                "alerts", lambda alert: to_client_document(alert)
            ),
        )
    )


def default_responses(store: DataFrame) -> DataFrame:
    """Return the response ``body`` of each ``endpoint`` when called without arguments."""
    responses = {
        PATIENTS.path: patients_response(patient_listing(store)),
        PREDICTIONS.path: predictions_response(prediction_listing(store)),
        STATS_PATH: stats_response(store_statistics(store)),
        RISK_SUMMARY.path: risk_summary_response(summarize_risk(store)),
    }
    return reduce(
        DataFrame.union,
        (
            df.select(F.lit(path).alias("endpoint"), "body")
            for path, df in responses.items()
        ),
    )


def _json_body(**columns: Column) -> Column:
    return to_json_line(
        F.struct(*(column.alias(key) for key, column in columns.items()))
    ).alias("body")


def _collect_by_rank(document: Column) -> Column:
    """Aggregate one page of documents into an array sorted by ``list_rank``."""
    return F.sort_array(
        F.collect_list(F.struct("list_rank", document.alias("document")))
    )["document"]
