"""Commands that query and report on the prediction store."""

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from cardiolake.catalog import get_all_queries
from cardiolake.cli.command import (
    METRICS_OPTION,
    OUTPUT_OPTION,
    STORE_OPTION,
    TARGET_OPTION,
    Option,
    command,
    path_option,
    cli_option,
)
from cardiolake.dashboard.cohorts import Filters, select_cohort
from cardiolake.dashboard.refresh import refresh_datasets
from cardiolake.monitoring.quality import publish_metrics
from cardiolake.reports import responses
from cardiolake.reports.arguments import (
    PATIENTS,
    PREDICTIONS,
    RISK_ARGUMENTS,
    RISK_SUMMARY,
    Endpoint,
)
from cardiolake.reports.listings import (
    matches_listing_filters,
    patient_listing,
    prediction_listing,
    summarize_risk,
)
from cardiolake.reports.statistics import store_statistics
from cardiolake.schema import HIGH_RISK
from cardiolake.sources.recent import read_latest_partitions
from cardiolake.sources.tables import read_documents

_SEX_OPTION = cli_option("--sex", "M or F, in either case")
_RISK_OPTION = cli_option("--risk", "alto for high risk, bajo for low risk")
_FILTER_OPTIONS = (
    _SEX_OPTION,
    cli_option("--min-age", "the lowest age", type=int),
    cli_option("--max-age", "the highest age", type=int),
    cli_option("--chest-pain", "one or more chest pain types", nargs="+"),
)


def _build_filters(args: Namespace) -> Filters:
    return Filters(args.sex, args.min_age, args.max_age, args.chest_pain)


def _limit_option(endpoint: Endpoint) -> Option:
    return cli_option(
        "--limit",
        f"default {endpoint.default_limit}, at most {endpoint.max_limit}",
        type=endpoint.limit,
    )


def _read_recent_partitions(
    spark: SparkSession, args: Namespace, endpoint: Endpoint
) -> DataFrame:
    predicate = matches_listing_filters(RISK_ARGUMENTS.get(args.risk), args.sex)
    return read_latest_partitions(
        spark, args.store, predicate, endpoint.limit(args.limit)
    )


@command(STORE_OPTION, _RISK_OPTION, _SEX_OPTION, _limit_option(PATIENTS))
def patients(spark: SparkSession, args: Namespace) -> None:
    """List the latest documents with all their clinical fields."""
    listing = patient_listing(
        _read_recent_partitions(spark, args, PATIENTS), args.risk, args.sex, args.limit
    )
    print(responses.patients_response(listing).first().body)


@command(STORE_OPTION, _RISK_OPTION, _SEX_OPTION, _limit_option(PREDICTIONS))
def predictions(spark: SparkSession, args: Namespace) -> None:
    """List the latest predictions."""
    listing = prediction_listing(
        _read_recent_partitions(spark, args, PREDICTIONS),
        args.risk,
        args.sex,
        args.limit,
    )
    print(responses.predictions_response(listing).first().body)


@command(STORE_OPTION)
def stats(spark: SparkSession, args: Namespace) -> None:
    """Report the store's global statistics."""
    print(
        responses.stats_response(store_statistics(read_documents(spark, args.store)))
        .first()
        .body
    )


@command(STORE_OPTION, _limit_option(RISK_SUMMARY))
def risk_summary(spark: SparkSession, args: Namespace) -> None:
    """Summarise the latest alerts for the medical team."""
    recent_documents = read_latest_partitions(
        spark,
        args.store,
        matches_listing_filters(HIGH_RISK, None),
        RISK_SUMMARY.limit(args.limit),
    )
    print(
        responses.risk_summary_response(summarize_risk(recent_documents, args.limit))
        .first()
        .body
    )


@command(STORE_OPTION, *_FILTER_OPTIONS, OUTPUT_OPTION)
def cohort(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract the documents that match the dashboard filters."""
    return select_cohort(read_documents(spark, args.store), _build_filters(args))


@command(STORE_OPTION, *_FILTER_OPTIONS, TARGET_OPTION)
def dashboard(spark: SparkSession, args: Namespace) -> None:
    """Overwrite the four dashboard datasets using the documents that match the filters."""
    refresh_datasets(
        read_documents(spark, args.store), args.target, _build_filters(args)
    )


@command(STORE_OPTION, METRICS_OPTION)
def quality(spark: SparkSession, args: Namespace) -> DataFrame:
    """Evaluate the stored predictions against their ground-truth outcomes."""
    return publish_metrics(read_documents(spark, args.store), args.metrics)


@command(
    cli_option(
        "name",
        "one of the jobs that 'jobs' lists",
        choices=get_all_queries(),
        metavar="name",
    ),
    path_option("--data", "the folder with the tables, such as the home of 'process'"),
    OUTPUT_OPTION,
)
def job(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named job on a data directory."""
    return get_all_queries()[args.name](spark, args.data)


COMMANDS = (patients, predictions, stats, risk_summary, cohort, dashboard, quality, job)
