"""Argument auditing and point-in-time replay of the reporting service's request log."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.labels import has_risk_label, is_alert
from cardiolake.functions.times import to_microseconds
from cardiolake.operators.as_of import latest_entries_as_of
from cardiolake.operators.ordered import running_totals
from cardiolake.reports.arguments import (
    PATIENTS,
    PREDICTIONS,
    RISK_ARGUMENTS,
    RISK_SUMMARY,
    STATS_PATH,
    Endpoint,
)
from cardiolake.reports.listings import clinical_means
from cardiolake.reports.statistics import probability_sums, mean_probability_from_sums
from cardiolake.schema import HIGH_RISK, LOW_RISK, MEASURES
from cardiolake.sources.scratch import checkpoint

LISTING_ENDPOINTS = (PATIENTS, PREDICTIONS)

# Requests cannot filter on an empty string, so it is a safe sentinel for "no filter".
_WILDCARD = ""
_SEX_AND_LABEL = ("sex", "prediction_label")
_REQUESTS_PER_CHUNK = 100_000


def replay_listing_requests(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Return each listing request's effective limit, result count and prediction ids. All are null for an invalid limit."""
    return _build_request_pages(
        requests, store, LISTING_ENDPOINTS, F.col("prediction_id")
    ).select(
        F.col("id").alias("request_id"),
        "endpoint",
        "page_limit",
        F.array_size("page").alias("total"),
        F.col("page").alias("prediction_ids"),
    )


def alert_impression_stats(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Return each timestamped alert's impression count, the first request that showed it, and the delay until then.

    Requests for the same range of the store share a partition, so most impressions are aggregated before the shuffle.
    """
    pages = _build_request_pages(
        requests,
        store,
        (*LISTING_ENDPOINTS, RISK_SUMMARY),
        F.when(is_alert(), F.col("prediction_id")),
    )
    impressions = (
        pages.select(
            "at", "id", F.explode(F.array_compact("page")).alias("prediction_id")
        )
        .groupBy("prediction_id")
        .agg(
            F.count("*").alias("times_shown"),
            F.min(F.struct("at", "id")).alias("first"),
        )
    )
    return (
        _filter_timestamped(store)
        .filter(is_alert())
        .join(impressions, "prediction_id", "left")
        .select(
            "prediction_id",
            "scored_at",
            F.coalesce("times_shown", F.lit(0)).alias("times_shown"),
            F.col("first.id").alias("first_request_id"),
            to_microseconds(F.col("first.at") - F.col("scored_at")).alias("wait_us"),
        )
    )


def replay_summary_requests(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Return the active alert count, clinical means and latest scoring time for each summary request with a valid limit.

    Each request needs two as-of lookups: one for a page of alerts and one for the latest scoring time overall.
    """
    summary_requests = (
        _filter_by_endpoints(requests, RISK_SUMMARY)
        .filter(F.col("page_limit").isNotNull())
        .select(*_request_order_columns(), "page_limit")
        .distinct()
        .withColumn("of_alerts", F.explode(F.lit([True, False])))
        .withColumn(
            "page_limit", F.when(F.col("of_alerts"), F.col("page_limit")).otherwise(1)
        )
    )
    alerts = (
        _filter_timestamped(store)
        .filter(is_alert())
        .withColumn("of_alerts", F.lit(True))
    )
    scoring_times = (
        _filter_timestamped(store)
        .groupBy("scored_at")
        .agg(F.lit(0).alias("prediction_id"), F.lit(False).alias("of_alerts"))
    )
    entries = alerts.unionByName(scoring_times, allowMissingColumns=True).select(
        "of_alerts",
        *_document_order_columns(),
        F.struct("scored_at", *MEASURES).alias("item"),
    )
    return (
        latest_entries_as_of(
            summary_requests, entries, ["of_alerts"], RISK_SUMMARY.max_limit
        )
        .select(F.col("id").alias("request_id"), "of_alerts", F.inline_outer("page"))
        .groupBy("request_id")
        .agg(
            F.count(F.when(F.col("of_alerts"), F.col("scored_at")))
            .cast("int")
            .alias("active_alerts"),
            *clinical_means(),
            F.max("scored_at").alias("last_processed"),
        )
    )


def replay_statistics_requests(requests: DataFrame, store: DataFrame) -> DataFrame:
    """Return document counts (total, by label and by sex) and the mean probability as of each statistics request.

    The store is pre-aggregated by scoring time, sex and label. Requests are merged into the same timeline and take
    the running totals at their position.
    """
    agg_exprs = {
        "total_patients": F.count("*"),
        "high_risk": F.count_if(is_alert()),
        "low_risk": F.count_if(F.col("prediction_label") == LOW_RISK),
        **probability_sums(),
    }
    by_time = _filter_timestamped(store).groupBy(
        F.col("scored_at").alias("at"), *_SEX_AND_LABEL
    )
    batch_totals = by_time.agg(*(expr.alias(name) for name, expr in agg_exprs.items()))
    stats_requests = requests.filter(F.col("endpoint") == STATS_PATH).select(
        *_request_order_columns(), F.lit(1).alias("asked")
    )
    timeline = batch_totals.unionByName(
        stats_requests.distinct(), allowMissingColumns=True
    )
    totals = running_totals(
        timeline, [], ["at", F.asc_nulls_first("id")], [*agg_exprs, "asked"]
    )
    totals = checkpoint(totals.withColumnRenamed("asked_through", "turn"))
    return (
        totals.filter(F.col("id").isNotNull())
        .join(_sex_counts_by_request_index(totals), "turn", "left")
        .select(
            F.col("id").alias("request_id"),
            *(
                F.col(f"{name}_through").alias(name)
                for name in ("total_patients", "high_risk", "low_risk")
            ),
            mean_probability_from_sums(lambda name: F.col(f"{name}_through")),
            F.coalesce("by_sex", F.array()).alias("by_sex"),
        )
    )


def audit_arguments(requests: DataFrame) -> DataFrame:
    """Count requests, rejected limits, capped limits and ignored filters per day and endpoint that takes arguments.

    Unrecognized risk filters are ignored, and the risk summary ignores all filters.
    """
    is_listing = F.col("endpoint") != RISK_SUMMARY.path
    is_risk_ignored = (F.col("risk_arg") != "") & ~(
        is_listing & F.col("risk_arg").isin(*RISK_ARGUMENTS)
    )
    is_sex_ignored = (F.col("sex_arg") != "") & ~is_listing
    return (
        _filter_by_endpoints(requests.distinct(), *LISTING_ENDPOINTS, RISK_SUMMARY)
        .groupBy(F.col("requested_at").cast("date").alias("requested_day"), "endpoint")
        .agg(
            F.count("*").alias("requests"),
            F.count_if(F.col("page_limit").isNull()).alias("refused_limits"),
            F.count_if(
                F.col("limit_arg").try_cast("double") > F.col("page_limit")
            ).alias("capped_limits"),
            F.count_if(is_risk_ignored | is_sex_ignored).alias("ignored_filters"),
        )
    )


def _build_request_pages(
    requests: DataFrame,
    store: DataFrame,
    endpoints: Sequence[Endpoint],
    item_expr: Column,
) -> DataFrame:
    """Return deduplicated requests to the endpoints, each with a ``page`` holding ``item_expr`` per returned document.

    A document matches at most four filter combinations and is exploded into one entry for each.
    """
    is_summary = F.col("endpoint") == RISK_SUMMARY.path
    label_exprs = (
        F.when(F.col("risk_arg") == argument, label)
        for argument, label in RISK_ARGUMENTS.items()
    )
    parsed_requests = _filter_by_endpoints(requests, *endpoints).select(
        *_request_order_columns(),
        "endpoint",
        "page_limit",
        F.coalesce(F.when(is_summary, HIGH_RISK), *label_exprs, F.lit(_WILDCARD)).alias(
            "label_filter"
        ),
        F.coalesce(F.when(~is_summary, F.upper("sex_arg")), F.lit(_WILDCARD)).alias(
            "sex_filter"
        ),
    )
    entries = (
        _filter_timestamped(store)
        .withColumn(
            "label_filter",
            F.explode(
                _matching_filter_values(F.col("prediction_label"), has_risk_label())
            ),
        )
        .withColumn(
            "sex_filter",
            F.explode(_matching_filter_values(F.col("sex"), F.col("sex") != _WILDCARD)),
        )
        .select(
            "label_filter",
            "sex_filter",
            *_document_order_columns(),
            item_expr.alias("item"),
        )
    )
    max_limit = max(endpoint.max_limit for endpoint in endpoints)
    return latest_entries_as_of(
        parsed_requests.distinct(), entries, ["label_filter", "sex_filter"], max_limit
    )


def _sex_counts_by_request_index(totals: DataFrame) -> DataFrame:
    """Compute ``by_sex`` for each request index (``turn``). A document counts from the next request in the timeline onward."""
    eligible_rows = totals.filter(
        (F.col("sex") != "")
        & (F.col("prediction_label") != "")
        & F.expr("turn < asked_total")
    )
    increments = eligible_rows.select(
        *_SEX_AND_LABEL,
        (F.col("turn") + 1).alias("turn"),
        "total_patients",
        "asked_total",
    )
    # Generate the request indices in chunks so that no single array has to hold them all.
    request_indices = (
        increments.groupBy(*_SEX_AND_LABEL, "asked_total")
        .agg(F.min("turn").alias("first"))
        .withColumn(
            "first",
            F.expr(f"explode(sequence(first, asked_total, {_REQUESTS_PER_CHUNK}L))"),
        )
        .repartition(*_SEX_AND_LABEL, "first")
        .withColumn(
            "turn",
            F.expr(
                f"explode(sequence(first, least(first + {_REQUESTS_PER_CHUNK - 1}, asked_total)))"
            ),
        )
    )
    by_request_index = increments.unionByName(
        request_indices, allowMissingColumns=True
    ).groupBy(*_SEX_AND_LABEL, "turn")
    counts = running_totals(
        by_request_index.agg(F.sum("total_patients").alias("new")),
        _SEX_AND_LABEL,
        ["turn"],
        ["new"],
    )
    entry = F.struct(*_SEX_AND_LABEL, F.col("new_through").alias("documents"))
    return counts.groupBy("turn").agg(
        F.sort_array(F.collect_list(entry)).alias("by_sex")
    )


def _filter_by_endpoints(requests: DataFrame, *endpoints: Endpoint) -> DataFrame:
    """Filter requests to the given endpoints and add each request's effective ``page_limit``."""
    path = F.col("endpoint")
    limit_exprs = (
        F.when(path == endpoint.path, endpoint.logged_limit(F.col("limit_arg")))
        for endpoint in endpoints
    )
    matching_requests = requests.filter(
        path.isin(*(endpoint.path for endpoint in endpoints))
    )
    return matching_requests.withColumn("page_limit", F.coalesce(*limit_exprs))


def _filter_timestamped(store: DataFrame) -> DataFrame:
    """Drop documents with a null ``scored_at``, which are not visible to any request."""
    return store.filter(F.col("scored_at").isNotNull())


def _matching_filter_values(value: Column, is_filterable: Column) -> Column:
    return F.when(is_filterable, F.array(F.lit(_WILDCARD), value)).otherwise(
        F.array(F.lit(_WILDCARD))
    )


def _request_order_columns() -> list[Column]:
    return [F.col("requested_at").alias("at"), F.col("request_id").alias("id")]


def _document_order_columns() -> list[Column]:
    return [F.col("scored_at").alias("at"), F.col("prediction_id").alias("id")]
