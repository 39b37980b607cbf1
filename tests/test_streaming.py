"""Tests that streaming results are unaffected by arrival order, micro-batch boundaries and crashes."""

import hashlib
import os
import random
from datetime import datetime, timedelta
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cardiolake.plain_sql import load_plain_sql
from cardiolake.plans.service import Deployment
from cardiolake.schema import MESSAGE_KEY, TABLE_SCHEMAS
from cardiolake.sources.batch_table import append_batch
from cardiolake.sources.models import save_model
from cardiolake.sources.streams import stream_backlog, stream_documents, stream_parquet
from cardiolake.sources.tables import read_table
from cardiolake.streaming import archive, live_tables, sessions
from cardiolake.streaming.queries import stream_drop_resends
from cardiolake.streaming.runs import StreamRun, await_streams
from cardiolake.streaming.scoring import read_store, start_scoring
from cardiolake.text.classifier import fit_classifier
from cardiolake.text.terms import deduplicate_texts, collect_stop_words
from tests.support import (
    arrow_table,
    assert_same_rows,
    crash_before_publishing,
    frame,
    measure_input_and_shuffle_records,
    collect_rows,
    sql_rows,
    read_table_rows,
)


class FileStreamSource:
    """A directory-backed source that streams a table's rows, one file per micro-batch."""

    def __init__(self, spark, home, table):
        self.spark = spark
        self.home = home
        self.table = table
        self.output = str(home / "output")
        self.run = StreamRun(str(home / "progress"))
        (home / "input").mkdir()

    def deliver(self, rows):
        file_index = len(list((self.home / "input").iterdir()))
        path = self.home / "input" / f"{file_index}.parquet"
        pq.write_table(arrow_table(self.table, rows), path)
        # Files are read in modification-time order, so each needs a distinct mtime.
        os.utime(path, (path.stat().st_atime, path.stat().st_mtime + file_index))

    def stream(self):
        return stream_parquet(
            self.spark,
            str(self.home / "input"),
            TABLE_SCHEMAS[self.table],
            files_per_batch=1,
        )

    def forget_last_commit(self):
        """Delete each checkpoint's last commit to simulate a crash between writing and committing a batch."""
        for commits_dir in (self.home / "progress").rglob("commits"):
            last_batch_id = max(int(entry.name) for entry in commits_dir.glob("[0-9]*"))
            (commits_dir / str(last_batch_id)).unlink()
            (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)

    def replay_roughly(self, data_dir, run_backlog):
        """Replay the table in random order over three micro-batches, simulating a crash after the second."""
        rows = read_table_rows(data_dir, self.table)
        random.Random(8).shuffle(rows)
        self.deliver(rows[0::3])
        self.deliver(rows[1::3])
        run_backlog(self.stream())
        self.forget_last_commit()
        self.deliver(rows[2::3])
        run_backlog(self.stream())


def assert_messages_deduplicated(deduplicated_df, data_dir):
    def get_dedup_key(message):
        digest = (
            None
            if message["payload"] is None
            else hashlib.sha256(message["payload"]).hexdigest()
        )
        return message["device_id"], message["sent_at"], digest

    dedup_keys = {
        tuple(map(row.get, MESSAGE_KEY)): get_dedup_key(row)
        for row in read_table_rows(data_dir, "record_messages")
    }
    actual = deduplicated_df.select(*archive.DEDUP_KEY, *MESSAGE_KEY).collect()
    assert (
        len(actual) == len({row[:3] for row in actual}) == len(set(dedup_keys.values()))
    )
    assert all(dedup_keys[row[3:]] == row[:3] for row in actual)


LIVE_TABLES = {
    "stream_running_stats": (
        "stored_predictions",
        live_tables.running_stats_table,
        live_tables.start_running_stats,
    ),
    "stream_sliding_alert_rate": (
        "stored_predictions",
        live_tables.alert_rate_table,
        live_tables.start_alert_rate,
    ),
    "stream_active_alerts": (
        "stored_predictions",
        live_tables.active_alerts_table,
        live_tables.start_active_alerts,
    ),
    "stream_device_status": (
        "record_messages",
        live_tables.device_status_table,
        live_tables.start_device_status,
    ),
    "stream_device_sessions": (
        "record_messages",
        sessions.sessions_table,
        sessions.start_sessions,
    ),
}


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_live_table_handles_out_of_order_data_and_crash(
    spark, awkward_dir, tmp_path, name
):
    source_table, open_table, start_query = LIVE_TABLES[name]
    source = FileStreamSource(spark, tmp_path, source_table)
    source.replay_roughly(
        awkward_dir,
        lambda df: await_streams(
            start_query(df, open_table(spark, source.output), source.run)
        ),
    )
    assert_same_rows(
        collect_rows(open_table(spark, source.output).read()),
        sql_rows(awkward_dir, load_plain_sql(name)),
    )


def test_each_message_is_counted_in_window_or_routed_to_late_output(
    spark, awkward_dir, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "record_messages")
    late_path = str(tmp_path / "late")
    table = live_tables.alert_windows_table(spark, source.output)
    source.replay_roughly(
        awkward_dir,
        lambda df: await_streams(
            *live_tables.start_alert_windows(df, table, late_path, source.run)
        ),
    )
    assert_same_rows(
        collect_rows(table.read()),
        sql_rows(awkward_dir, load_plain_sql("stream_alert_windows")),
    )
    late_sql = "FROM record_messages WHERE sent_at IS NULL OR sent_at < received_at - INTERVAL 10 MINUTE"
    assert_same_rows(
        collect_rows(spark.read.parquet(late_path)), sql_rows(awkward_dir, late_sql)
    )


def test_late_message_merges_two_sessions(spark, tmp_path):
    def make_message(minute, payload):
        return {
            "device_id": 1,
            "sent_at": start + timedelta(minutes=minute),
            "payload": payload,
        }

    start = datetime(2025, 3, 7, 9, 2)
    source = FileStreamSource(spark, tmp_path, "record_messages")
    table = sessions.sessions_table(spark, source.output)
    source.deliver(
        [make_message(0, b"a"), make_message(10, b"a"), make_message(11, b"b")]
    )
    await_streams(sessions.start_sessions(source.stream(), table, source.run))
    assert table.read().count() == 2
    source.deliver([make_message(5, None)])
    await_streams(sessions.start_sessions(source.stream(), table, source.run))
    assert table.read().collect() == [(1, start, start + timedelta(minutes=11), 4, 2)]


def test_counts_distinct_payloads_across_batches_for_long_and_short_sessions(
    spark, tmp_path
):
    start = datetime(2025, 3, 7, 9)
    minutes_by_device = {
        1: range(0, 60, 4),
        2: range(30, 60, 4),
        3: [0, 44, 48, 52],
        4: [47, 51],
    }
    source = FileStreamSource(spark, tmp_path, "record_messages")
    for batch_minutes in (range(50), range(50, 60)):
        source.deliver(
            {
                "device_id": device_id,
                "sent_at": start + timedelta(minutes=minute),
                "payload": bytes([minute % 52]),
            }
            for device_id in minutes_by_device
            for minute in minutes_by_device[device_id]
            if minute in batch_minutes
        )
    table = sessions.sessions_table(spark, source.output)
    await_streams(sessions.start_sessions(source.stream(), table, source.run))
    actual = sorted(
        table.read().select("device_id", "messages", "distinct_payloads").collect()
    )
    assert actual == [(1, 15, 13), (2, 8, 8), (3, 1, 1), (3, 3, 3), (4, 2, 2)]


def test_shuffle_per_batch_stays_bounded_as_session_grows(spark, tmp_path):
    def make_batch(batch_id):
        # Half of the payloads are new; the other half repeat in every batch.
        seconds = range(200 * batch_id, 200 * (batch_id + 1))
        events = (
            (start + timedelta(seconds=second), second if second % 2 else second % 200)
            for second in seconds
        )
        rows = (
            {"device_id": 1, "sent_at": sent_at, "payload": b"%d" % payload}
            for sent_at, payload in events
        )
        return frame(spark, "record_messages", rows).coalesce(1)

    start = datetime(2025, 3, 7)
    table = sessions.sessions_table(spark, str(tmp_path))
    shuffle_counts = [
        measure_input_and_shuffle_records(
            spark, partial(sessions.merge_batch, table, make_batch(n), n)
        )[1]
        for n in range(10)
    ]
    assert max(shuffle_counts[2:]) < 1.1 * shuffle_counts[2]
    assert table.read().collect() == [
        (1, start, start + timedelta(seconds=1999), 2000, 1100)
    ]

    with crash_before_publishing(spared=1):
        sessions.merge_batch(table, make_batch(10), 10)
    sessions.merge_batch(table, make_batch(10), 10)
    assert table.read().select("messages", "distinct_payloads").collect() == [
        (2200, 1200)
    ]


def test_store_stream_counts_retried_batch_exactly_once(spark, tmp_path):
    store_path = str(tmp_path / "store")
    table = live_tables.running_stats_table(spark, str(tmp_path / "stats"))
    documents_df = frame(
        spark, "stored_predictions", ({"prediction_id": i} for i in range(10))
    )

    def run_and_count_documents():
        await_streams(
            live_tables.start_running_stats(
                stream_documents(spark, store_path), table, StreamRun(f"{tmp_path}/run")
            )
        )
        return sum(row.documents for row in table.read().collect())

    with crash_before_publishing():
        append_batch(documents_df, f"{store_path}/scored_day=2025-03-07", 0)
    assert run_and_count_documents() == 0
    append_batch(documents_df, f"{store_path}/scored_day=2025-03-07", 0)
    assert run_and_count_documents() == 10


@pytest.mark.parametrize("file_count", [1, 6])
def test_backlog_streams_in_order_and_is_copied_only_if_too_few_files(
    spark, tmp_path, file_count
):
    source = FileStreamSource(spark, tmp_path, "record_messages")
    rows_per_file = 60 // file_count
    batches = []
    for first_minute in range(0, 60, rows_per_file):
        minutes = reversed(range(first_minute, first_minute + rows_per_file))
        source.deliver(
            {"topic_offset": n, "received_at": datetime(2025, 3, 7, 9, n)}
            for n in minutes
        )
    (tmp_path / "input").rename(tmp_path / "record_messages.parquet")

    backlog_df = stream_backlog(spark, str(tmp_path), 3).select(
        "topic_offset", F.input_file_name()
    )
    await_streams(
        source.run.for_each_batch(
            backlog_df,
            lambda batch_df, _: batches.append(sorted(batch_df.collect())),
            source.output,
        )
    )
    assert len(batches) == 3
    assert [offset for rows in batches for offset, _ in rows] == list(range(60))
    assert {
        str(tmp_path) in file_path for rows in batches for _, file_path in rows
    } == {file_count == 6}


def test_archive_stores_each_message_unchanged_exactly_once(
    spark, awkward_dir, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "record_messages")
    source.replay_roughly(
        awkward_dir,
        lambda df: await_streams(archive.start_archive(df, source.output, source.run)),
    )
    expected = sql_rows(
        awkward_dir, "SELECT *, received_at::DATE AS received_day FROM record_messages"
    )
    assert_same_rows(collect_rows(spark.read.parquet(source.output)), expected)


def test_deduplicates_resent_messages(spark, any_dir):
    assert_messages_deduplicated(stream_drop_resends(spark, any_dir), any_dir)


def test_deduplicates_resent_messages_after_restart(spark, awkward_dir, tmp_path):
    source = FileStreamSource(spark, tmp_path, "record_messages")
    source.replay_roughly(
        awkward_dir,
        lambda df: await_streams(
            archive.start_deduplication(df, source.output, source.run)
        ),
    )
    deduplicated_df = spark.read.parquet(source.output)
    assert_messages_deduplicated(
        deduplicated_df.withColumn("payload_sha256", F.sha2("payload", 256)),
        awkward_dir,
    )


def test_each_text_is_classified_once(spark, awkward_dir, tmp_path):
    source = FileStreamSource(spark, tmp_path, "sentiment_texts")
    model_path = str(tmp_path / "model")
    texts_df = deduplicate_texts(read_table(spark, awkward_dir, "sentiment_texts"))
    save_model(
        fit_classifier(
            texts_df, collect_stop_words(read_table(spark, awkward_dir, "stop_words"))
        ),
        model_path,
    )
    source.replay_roughly(
        awkward_dir,
        lambda df: await_streams(
            archive.start_text_classification(df, model_path, source.output, source.run)
        ),
    )
    classified_df = spark.read.parquet(source.output).drop("body")
    assert_same_rows(
        collect_rows(classified_df),
        sql_rows(awkward_dir, load_plain_sql("classified_texts")),
    )


def test_scoring_stores_each_message_once_with_batch_timestamp(
    spark, awkward_dir, tmp_path
):
    source = FileStreamSource(spark, tmp_path, "record_messages")
    missing_model_path = str(tmp_path / "model")
    source.deliver([])
    source.replay_roughly(
        awkward_dir,
        lambda df: await_streams(
            start_scoring(df, missing_model_path, source.output, source.run)
        ),
    )
    store_df = read_store(spark, source.output)
    expected = sql_rows(awkward_dir, load_plain_sql("stream_score_without_model"))
    assert_same_rows(collect_rows(store_df.select(*expected[0])), expected)
    assert store_df.select("prediction_id").distinct().count() == len(expected)
    batch_timestamps = (
        spark.read.parquet(source.output)
        .select("batch_id", "scored_at")
        .distinct()
        .collect()
    )
    assert (
        len(batch_timestamps)
        == len({row.scored_at for row in batch_timestamps})
        == len(list(tmp_path.glob("output/*/*")))
        == 3
    )
    assert all(
        (
            tmp_path / f"output/scored_day={scored_at.date()}/batch_id={batch_id}"
        ).is_dir()
        for batch_id, scored_at in batch_timestamps
    )


def test_scoring_preserves_store_layout_without_day_partitions(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "record_messages")
    missing_model_path = str(tmp_path / "model")
    flat_store_path = str(tmp_path / "flat")
    source.deliver([{"topic_partition": 0, "topic_offset": 7, "payload": b"{}"}])
    await_streams(
        start_scoring(source.stream(), missing_model_path, source.output, source.run)
    )
    append_batch(read_store(spark, source.output), flat_store_path, 0)
    source.deliver([{"topic_partition": 0, "topic_offset": 8, "payload": b"{}"}])
    await_streams(
        start_scoring(source.stream(), missing_model_path, flat_store_path, source.run)
    )
    assert sorted(
        read_store(spark, flat_store_path).select(*MESSAGE_KEY).collect()
    ) == [(0, 7), (0, 8)]


def test_batch_is_not_committed_when_write_fails(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "record_messages")
    missing_model_path = str(tmp_path / "model")
    source.deliver([{"topic_partition": 0, "topic_offset": 7, "payload": b"{}"}])
    blocking_file = tmp_path / "blocked"
    blocking_file.touch()
    with pytest.raises(StreamingQueryException):
        await_streams(
            start_scoring(
                source.stream(),
                missing_model_path,
                f"{blocking_file}/store",
                source.run,
            )
        )
    blocking_file.unlink()
    await_streams(
        start_scoring(
            source.stream(), missing_model_path, f"{blocking_file}/store", source.run
        )
    )
    assert read_store(spark, f"{blocking_file}/store").select(
        *MESSAGE_KEY
    ).collect() == [(0, 7)]


def test_rejects_new_checkpoint_for_existing_output(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "record_messages")
    (tmp_path / "output" / "batch_id=0").mkdir(parents=True)
    with pytest.raises(ValueError, match="output of another stream"):
        start_scoring(
            source.stream(), str(tmp_path / "model"), source.output, source.run
        )


def test_query_with_trigger_interval_stays_active(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path, "record_messages")
    query = archive.start_archive(
        source.stream(),
        source.output,
        StreamRun(source.run.progress_path, "50 milliseconds"),
    )
    try:
        query.processAllAvailable()
        incoming_df = spark.createDataFrame(
            [(1, datetime(2025, 3, 7))],
            "topic_offset bigint, received_at timestamp_ntz",
        )
        incoming_df.coalesce(1).write.mode("append").parquet(str(tmp_path / "input"))
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    assert spark.read.parquet(source.output).count() == 1


def test_recovery_drill_interrupts_and_resumes_stream(spark, tiny_dir, tmp_path):
    deployment = Deployment(spark, str(tmp_path))
    assert deployment.recovery_drill(
        stream_backlog(spark, tiny_dir, 3), stop_in_batch=0
    )
    assert deployment.store().count() == len(
        read_table_rows(tiny_dir, "record_messages")
    )
