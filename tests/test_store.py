"""Tests that writes to tables derived from the store are idempotent."""

from datetime import datetime

import pyarrow.parquet as pq
import pytest

from cardiolake.dashboard.refresh import to_long_format, refresh_datasets
from cardiolake.operators.reshape import create_local_dataframe
from cardiolake.plain_sql import load_plain_sql
from cardiolake.sources.tables import read_documents, stored_documents
from cardiolake.store.maintenance import (
    split_into_increments,
    compact_store,
    export_documents,
    latest_predictions_table,
    upsert_increment,
)
from cardiolake.store.queries import export_predictions_json
from cardiolake.store.repair import repair_store
from tests.support import (
    arrow_table,
    as_client_document,
    assert_same_rows,
    frame,
    json_lines,
    measure_input_and_shuffle_records,
    collect_rows,
    sql_rows,
    strict_loads,
    write_tables,
)


def test_json_export_round_trips_stored_values(spark, any_dir):
    exported = export_predictions_json(spark, any_dir).collect()
    expected = {
        row["id"]: as_client_document(row)
        for row in sql_rows(any_dir, load_plain_sql("client_documents"))
    }
    assert len(exported) == len(expected)
    assert {row.id: strict_loads(row.document) for row in exported} == expected
    assert all(row.scored_at_iso == expected[row.id]["timestamp"] for row in exported)


def test_export_overwrites_previous_output(spark, tmp_path):
    for prediction_id in (1, 2):
        export_documents(
            frame(spark, "stored_predictions", [{"prediction_id": prediction_id}]),
            str(tmp_path),
        )
    (document,) = json_lines(tmp_path)
    assert (document["_id"], len(document)) == ("2", 16)


def test_recompaction_preserves_rows_and_overwrites_output(
    spark, awkward_dir, tmp_path
):
    first_path = str(tmp_path / "once")
    second_path = str(tmp_path / "twice")
    compacted_df = compact_store(stored_documents(spark, awkward_dir), first_path)
    compact_store(
        frame(
            spark,
            "stored_predictions",
            [{"prediction_id": 0, "scored_at": datetime(1999, 1, 1)}],
        ),
        second_path,
    )
    recompacted_df = compact_store(read_documents(spark, first_path), second_path)
    assert_same_rows(
        collect_rows(recompacted_df),
        [row | {"copies": 1} for row in collect_rows(compacted_df)],
    )
    assert (
        len(list((tmp_path / "once").glob("scored_day=*")))
        == compacted_df.select("scored_day").distinct().count()
    )


def test_upsert_handles_out_of_order_and_duplicate_increments(
    spark, awkward_dir, tmp_path
):
    increments = split_into_increments(stored_documents(spark, awkward_dir), 2)
    for name in [*reversed(increments), *increments]:
        upsert_increment(
            latest_predictions_table(spark, str(tmp_path)), increments[name], name
        )
    merged_df = latest_predictions_table(spark, str(tmp_path)).read()
    assert_same_rows(
        collect_rows(merged_df),
        sql_rows(awkward_dir, load_plain_sql("upsert_latest_predictions")),
    )


def test_small_upsert_scans_increment_once_and_prunes_buckets(spark, tmp_path):
    table = latest_predictions_table(spark, str(tmp_path / "latest"))
    history = ({"prediction_id": i, "age": i} for i in range(4000))
    upsert_increment(table, frame(spark, "stored_predictions", history), "all")
    duplicates = [{"prediction_id": i, "age": 7} for i in range(4000, 5000)]
    increment_df = stored_documents(
        spark, write_tables(tmp_path, stored_predictions=duplicates)
    )

    first_metrics, replay_metrics = (
        measure_input_and_shuffle_records(
            spark, lambda: upsert_increment(table, increment_df, "small")
        )
        for _ in range(2)
    )
    assert first_metrics[0] == pytest.approx(len(duplicates) + 4000 / 8, rel=0.1)
    assert first_metrics[1] < 20
    assert replay_metrics == (0, 0)
    assert table.read().filter("times_scored > 1").select(
        "age", "times_scored"
    ).collect() == [(7, 1001)]


def test_repair_matches_on_partition_and_offset_and_is_idempotent(spark, tmp_path):
    def make_ts(second):
        return datetime(2025, 3, 7, 9, 0, second)

    base_message = {
        "topic_partition": 0,
        "received_at": make_ts(0),
        "payload": b'{"age": 63, "heart_disease": 1}',
    }
    messages_df = frame(
        spark,
        "record_messages",
        (base_message | {"topic_offset": offset} for offset in (1, 2, 3)),
    )
    stored_rows = [
        (1, 40, make_ts(2)),
        (2, 41, make_ts(9)),
        (2, 42, make_ts(5)),
        (2, 43, None),
        (8, 44, make_ts(0)),
        (8, 44, make_ts(0)),
    ]
    schema = (
        "topic_partition bigint, topic_offset bigint, age int, scored_at timestamp_ntz"
    )
    first_repair = repair_store(
        messages_df,
        create_local_dataframe(spark, schema, ((0, *row) for row in stored_rows)),
        str(tmp_path / "first"),
    )
    assert sorted(first_repair.findings.collect()) == [
        (0, 1, 1, 2_000_000),
        (0, 2, 3, 5_000_000),
        (0, 3, 0, None),
    ]
    assert [row[1:3] for row in sorted(first_repair.store.collect())] == [
        (1, 40),
        (2, 42),
        (3, 63),
        (8, 44),
        (8, 44),
    ]

    second_repair = repair_store(
        messages_df, first_repair.store, str(tmp_path / "second")
    )
    assert sorted(second_repair.store.collect()) == sorted(first_repair.store.collect())


def test_increments_cover_every_id_once(spark):
    ids = [-(2**63), -1, 0, 2**63 - 1]
    increments = split_into_increments(
        frame(spark, "stored_predictions", ({"prediction_id": n} for n in ids)), 3
    )
    assert [
        row.prediction_id
        for increment_df in increments.values()
        for row in increment_df.collect()
    ] == ids


def test_refresh_uses_consistent_store_snapshot(spark, tmp_path):
    store_path = tmp_path / "store"
    dashboard_path = str(tmp_path / "dashboard")
    store_path.mkdir()

    def add_alert(prediction_id):
        alert = {
            "prediction_id": prediction_id,
            "prediction_label": "riesgo",
            "scored_at": datetime(2025, 1, 31),
        }
        pq.write_table(
            arrow_table("stored_predictions", [alert]),
            store_path / f"{prediction_id}.parquet",
        )

    def refresh_and_count_documents(store_df):
        points = to_long_format(refresh_datasets(store_df, dashboard_path)).collect()
        counts = [
            point.amount
            for point in points
            if point.dataset in ("distribution", "timeline")
        ]
        return [*counts, sum(point.dataset == "alerts" for point in points)]

    add_alert(1)
    snapshot_df = read_documents(spark, str(store_path))
    add_alert(2)
    assert refresh_and_count_documents(snapshot_df) == [1, 1, 1]
    assert refresh_and_count_documents(read_documents(spark, str(store_path))) == [
        2,
        2,
        2,
    ]
