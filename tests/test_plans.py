"""Test the physical plan properties that determine job performance at scale."""

import re

import pytest

from cardiolake.catalog import get_all_queries
from cardiolake.intake.lines import parse_csv_batch
from cardiolake.intake.records import get_accepted_records, rejected_lines
from cardiolake.messages.codec import decode_messages
from cardiolake.messages.validation import validate_messages
from cardiolake.risk.scoring import rescore, score_messages
from cardiolake.sources.tables import read_table
from tests.support import get_physical_plan

# The JVM does not JIT-compile methods above this size, and interpreting them is several times slower.
MAX_COMPILED_METHOD_BYTES = 8000


def get_query_plan(spark, data_dir, name):
    return get_physical_plan(get_all_queries()[name](spark, data_dir))


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("stats_report", {"sex", "prediction_label", "probability"}),
        ("alerts_over_time", {"prediction_label", "probability", "scored_at"}),
        ("approx_auc_roc", {"heart_disease", "probability"}),
        (
            "daily_model_quality",
            {"heart_disease", "prediction_label", "probability", "scored_at"},
        ),
        (
            "cohort_risk_cube",
            {"age", "sex", "chest_pain_type", "prediction_label", "probability"},
        ),
        ("approx_delivery_delays", {"sent_at", "received_at"}),
    ],
)
def test_query_uses_single_scan_with_column_pruning(spark, tiny_dir, name, columns):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>", get_query_plan(spark, tiny_dir, name)
    )
    assert set(re.findall(r"(\w+):", read_schema)) == columns


def test_listing_pushes_down_filters_and_avoids_global_sort(spark, tiny_dir):
    plan = get_query_plan(spark, tiny_dir, "list_patients_filtered")
    assert "EqualTo(prediction_label,riesgo), EqualTo(sex,M)" in plan
    assert "TakeOrderedAndProject" in plan
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    "name", ["newest_alerts_per_cohort", "scatter_sample", "sentiment_top_terms"]
)
def test_window_group_limit_is_applied_before_shuffle(spark, tiny_dir, name):
    assert re.search(
        r"row_number\(\), \d+, Partial", get_query_plan(spark, tiny_dir, name)
    )


@pytest.mark.parametrize(
    "name",
    ["answer_listing_requests", "answer_summary_requests", "answer_stats_requests"],
)
def test_request_queries_avoid_cartesian_and_nested_loop_joins(spark, tiny_dir, name):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin", get_query_plan(spark, tiny_dir, name)
    )


@pytest.mark.parametrize(
    "name", ["bucket_idf", "hashed_term_counts", "sentiment_top_terms"]
)
def test_filters_do_not_reevaluate_tokenizer_udf(spark, tiny_dir, name):
    assert not re.search("Condition : .*UDF", get_query_plan(spark, tiny_dir, name))


def test_filter_on_decoded_fields_does_not_reparse_json(spark, tiny_dir):
    decoded_df = decode_messages(read_table(spark, tiny_dir, "record_messages"))
    filtered_df = decoded_df.filter("age > 50 AND sex = 'F' AND readable")
    assert get_physical_plan(filtered_df).count("from_json") == get_physical_plan(
        decoded_df
    ).count("from_json")


def test_parsing_avoids_python_udfs_and_stays_below_jit_limit(
    spark, tiny_dir, without_adaptive_execution
):
    messages_df = read_table(spark, tiny_dir, "record_messages")
    batch = parse_csv_batch(read_table(spark, tiny_dir, "intake_lines"))
    parsed_dfs = [score_messages(messages_df, None), validate_messages(messages_df)]
    for result_df in (*parsed_dfs, get_accepted_records(batch), rejected_lines(batch)):
        assert "Python" not in get_physical_plan(result_df)
        method_sizes = re.findall(
            r"maxMethodCodeSize:(\d+)", get_physical_plan(result_df, "codegen")
        )
        assert max(map(int, method_sizes)) < MAX_COMPILED_METHOD_BYTES
