"""Test parsing raw CSV lines into accepted records and rejected lines."""

from cardiolake.intake.lines import parse_csv_batch
from cardiolake.intake.publishing import publish_csv_batch
from cardiolake.intake.records import get_accepted_records, get_training_records
from cardiolake.plain_sql import load_plain_sql
from cardiolake.sources.tables import read_table
from cardiolake.sources.topics import FolderTopic
from tests.awkward import VALID_LINE, HEADER
from tests.support import (
    PATIENT,
    assert_same_rows,
    frame,
    get_max_task_row_fraction,
    get_physical_plan,
    collect_rows,
    sql_rows,
    strict_loads,
)


def make_delivery(spark, *files, **options):
    rows = [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(files)
        for line_no, text in enumerate(lines, start=1)
    ]
    return parse_csv_batch(frame(spark, "intake_lines", rows), **options)


def test_records_are_unchanged_when_layouts_exceed_broadcast_limit(
    spark, awkward_dir, many_partitions
):
    lines_df = read_table(spark, awkward_dir, "intake_lines")
    records_df = get_accepted_records(
        parse_csv_batch(lines_df, stretch_bits=4, max_broadcast=0)
    )
    assert "Broadcast" not in get_physical_plan(records_df)
    assert_same_rows(
        collect_rows(records_df),
        sql_rows(awkward_dir, load_plain_sql("publish_intake_records")),
    )


def test_large_file_is_distributed_across_tasks(spark, many_partitions):
    batch = make_delivery(
        spark, [HEADER] + [VALID_LINE] * 2000, stretch_bits=4, max_broadcast=0
    )
    assert get_max_task_row_fraction(batch.data) < 0.3


def test_messages_include_all_fields_and_rejects_keep_raw_text(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    texts = ["", "Age,Ward,Sex", "70,north", "seventy,north,F"]
    lines_df = frame(
        spark,
        "intake_lines",
        ({"file_id": 0, "line_no": n, "line_text": t} for n, t in enumerate(texts, 1)),
    )
    assert publish_csv_batch(
        lines_df, topic, str(tmp_path / "rejects")
    ).totals.collect() == [(1, 1)]

    defaults = {name: type(value)() for name, value in PATIENT.items()} | {
        "heart_disease": -1
    }
    published = [
        strict_loads(message.payload) for message in topic.read(spark).collect()
    ]
    assert published == [defaults | {"age": 70, "sex": None}]
    rejects = spark.read.parquet(str(tmp_path / "rejects")).collect()
    assert rejects == [(0, 4, "age", "invalid", "seventy", "seventy,north,F")]


def test_training_records_require_complete_headers_and_known_labels(spark):
    unlabeled_line = VALID_LINE[:-1] + "-1"
    batch = make_delivery(
        spark,
        [HEADER, VALID_LINE, unlabeled_line, VALID_LINE],
        [HEADER.replace("Sex", "sex"), VALID_LINE],
    )
    expected = [{"file_id": 0, "line_no": line_no, **PATIENT} for line_no in (2, 4)]
    assert_same_rows(collect_rows(get_training_records(batch)), expected)
