"""Model monitoring jobs over a data directory. Output is written to the shared scratch directory."""

from pyspark.sql import DataFrame, SparkSession

from cardiolake.monitoring import calibration, cases, drift, quality
from cardiolake.sources.scratch import scratch_path
from cardiolake.sources.tables import read_table, stored_documents


def live_metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate all stored predictions against their outcomes and write the metrics record as JSON."""
    return quality.publish_metrics(
        stored_documents(spark, data_dir), scratch_path(spark, "live-metrics")
    )


def daily_model_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily prediction metrics to detect changes or degradation in the deployed model."""
    return quality.daily_metrics(stored_documents(spark, data_dir))


def subgroup_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute prediction metrics by sex, age band and chest pain type."""
    return quality.metrics_by_subgroup(stored_documents(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact ROC and precision-recall curves from the stored probabilities."""
    return quality.roc_points(stored_documents(spark, data_dir))


def alert_threshold_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the thresholds that reach 80, 90, 95 and 99% recall, and the false positives at each."""
    return quality.thresholds_for_recall(stored_documents(spark, data_dir))


def approx_auc_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate ROC AUC at low cost, regardless of the number of distinct probabilities."""
    return quality.estimate_auc(stored_documents(spark, data_dir))


def calibration_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predicted probabilities with the observed disease rate."""
    return calibration.calibration_bins(stored_documents(spark, data_dir))


def recalibrate_probabilities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit Platt scaling per week to calibrate the probabilities against the outcomes."""
    return calibration.fit_weekly_platt_scaling(stored_documents(spark, data_dir))


def worst_missed_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the 100 false negatives most confidently predicted as low risk."""
    return cases.top_false_negatives(stored_documents(spark, data_dir))


def label_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records whose label changed on rescoring, to audit model changes."""
    return cases.find_label_flips(stored_documents(spark, data_dir))


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feature's weekly population stability index (PSI) against the study used for training."""
    return drift.weekly_psi(
        stored_documents(spark, data_dir), read_table(spark, data_dir, "study_records")
    )
