"""Reporting jobs over a data directory."""

from pyspark.sql import DataFrame, SparkSession

from cardiolake.reports import request_log
from cardiolake.reports.listings import (
    patient_listing,
    prediction_listing,
    summarize_risk,
)
from cardiolake.reports.responses import default_responses
from cardiolake.reports.statistics import label_distribution, store_statistics
from cardiolake.sources.tables import read_table, stored_documents


def list_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 latest documents with all their clinical fields."""
    return patient_listing(stored_documents(spark, data_dir))


def list_patients_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the latest high-risk male patients, up to the patient listing's maximum limit."""
    return patient_listing(
        stored_documents(spark, data_dir), risk="alto", sex="m", limit=2000
    ).drop("total")


def list_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 200 latest predictions with only label, probability, scoring time, age and sex."""
    return prediction_listing(stored_documents(spark, data_dir))


def stats_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the store's document count, risk distribution, mean probability and breakdown by sex as one record."""
    return store_statistics(stored_documents(spark, data_dir))


def risk_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the stored documents by label."""
    return label_distribution(stored_documents(spark, data_dir))


def risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the 20 latest alerts, their clinical means and the latest scoring time for the medical team."""
    return summarize_risk(stored_documents(spark, data_dir))


def report_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render the four reports as JSON response bodies."""
    return default_responses(stored_documents(spark, data_dir))


def answer_listing_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged listing requests to reconstruct the documents each returned."""
    return request_log.replay_listing_requests(
        _read_requests(spark, data_dir), stored_documents(spark, data_dir)
    )


def answer_summary_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged summary requests to reconstruct the risk summary each returned."""
    return request_log.replay_summary_requests(
        _read_requests(spark, data_dir), stored_documents(spark, data_dir)
    )


def answer_stats_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay logged statistics requests to reconstruct the totals and breakdown by sex each returned."""
    return request_log.replay_statistics_requests(
        _read_requests(spark, data_dir), stored_documents(spark, data_dir)
    )


def request_argument_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests with rejected, capped or silently ignored arguments per day and endpoint."""
    return request_log.audit_arguments(_read_requests(spark, data_dir))


def alert_visibility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each alert's impression count and time to first impression, to identify alerts that were never shown."""
    return request_log.alert_impression_stats(
        _read_requests(spark, data_dir), stored_documents(spark, data_dir)
    )


def _read_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "report_requests")
