"""Tests for file ingestion, table storage and topic publishing."""

from datetime import datetime, timezone
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cardiolake.operators.reshape import create_local_dataframe
from cardiolake.schema import FIELD_TYPES
from cardiolake.session import session_settings
from cardiolake.sources import files
from cardiolake.sources.batch_table import append_batch, read_batches
from cardiolake.sources.csv_files import read_csv_lines, read_inferred_csv
from cardiolake.sources.keyed_table import KeyedTable
from cardiolake.sources.scratch import get_scratch_root
from cardiolake.sources.tables import replace_json, replace_table
from cardiolake.sources.topics import (
    FolderTopic,
    KafkaTopic,
    from_kafka_columns,
    open_topic,
)
from tests.awkward import VALID_LINE, HEADER
from tests.support import PATIENT, crash_before_publishing, collect_rows

PAIR_SCHEMA = "name string, amount int"


def pairs(spark, *rows):
    return create_local_dataframe(spark, PAIR_SCHEMA, rows).coalesce(1)


def test_line_numbers_are_consecutive_across_file_splits(spark, tmp_path):
    contents = {
        "long.csv": [
            f"line {number}" if number % 9 else "" for number in range(1, 3000)
        ],
        "short.csv": ["é"],
    }
    for name, lines in contents.items():
        (tmp_path / name).write_bytes("\r\n".join(lines).encode("utf-8-sig"))
    with session_settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        rows = collect_rows(read_csv_lines(spark, str(tmp_path)))
    for name, lines in contents.items():
        numbered_lines = sorted(
            (row["line_no"], row["line_text"])
            for row in rows
            if row["file_path"].endswith(name)
        )
        assert numbered_lines == list(enumerate(lines, start=1))
    assert len({row["file_id"] for row in rows}) == 2


def test_infers_schema_from_valid_csv(spark, tmp_path):
    (tmp_path / "study.csv").write_text(f"{HEADER}\n{VALID_LINE}\n")
    df = read_inferred_csv(spark, str(tmp_path))
    assert dict(df.dtypes) == FIELD_TYPES
    assert collect_rows(df) == [PATIENT]


def test_overwrites_previous_output(spark, tmp_path):
    for write in (replace_table, replace_json):
        path = str(tmp_path / write.__name__)
        write(pairs(spark, ("old", 1)), path)
        assert collect_rows(write(pairs(spark, ("new", None)), path)) == [
            {"name": "new", "amount": None}
        ]


def test_does_not_overwrite_unrelated_files(spark, tmp_path):
    notes_path = tmp_path / "notes.txt"
    notes_path.write_text("keep me")
    for path in (tmp_path, notes_path):
        with pytest.raises(ValueError, match="holds no earlier output"):
            replace_table(pairs(spark, ("new", 1)), str(path))
    assert notes_path.read_text() == "keep me"


def test_overlap_compares_whole_path_components(spark):
    assert files.overlap(spark, "/data/store", "file:/data/store/")
    assert files.overlap(spark, "/data/store/batch_id=1", "/data/../data")
    assert not files.overlap(spark, "/data/store", "/data/store-by-day")


def test_replayed_batch_is_written_only_if_uncommitted(spark, tmp_path):
    path = str(tmp_path / "table")
    assert read_batches(spark, path, PAIR_SCHEMA).isEmpty()
    append_batch(pairs(spark, ("first attempt", 0)), path, 0)
    with crash_before_publishing():
        append_batch(pairs(spark, ("first attempt", 1)), path, 1)
    assert read_batches(spark, path, PAIR_SCHEMA).count() == 1
    for batch_id in (0, 1):
        append_batch(pairs(spark, ("replay", batch_id)), path, batch_id)
    assert sorted(read_batches(spark, path, PAIR_SCHEMA).collect()) == [
        ("first attempt", 0),
        ("replay", 1),
    ]


def test_keyed_table_applies_upserts_and_deletes_across_compactions(spark, tmp_path):
    def reopen_table():
        return KeyedTable(
            spark, str(tmp_path), ["name"], PAIR_SCHEMA, buckets=1, max_parts=2
        )

    expected = {}
    for step, changes in enumerate(
        [{"a": 1, None: 2}, {"a": None, "b": 3}, {None: 4, "b": None}, {"a": 5}]
    ):
        rows = [(name, amount, amount is None) for name, amount in changes.items()]
        reopen_table().upsert(
            create_local_dataframe(spark, f"{PAIR_SCHEMA}, gone boolean", rows),
            f"step{step}",
            removed="gone",
        )
        expected = {
            name: amount
            for name, amount in (expected | changes).items()
            if amount is not None
        }
        assert sorted(
            reopen_table().read().collect(), key=lambda row: row.amount
        ) == sorted(expected.items(), key=lambda item: item[1])

    table = reopen_table()
    table.upsert(pairs(spark, ("a", 99)), "step0")
    assert dict(table.read().collect()) == expected
    assert table.read(among=pairs(spark, (None, 0)).select("name")).collect() == [
        (None, 4)
    ]
    assert table.superseded() == sorted(
        f"{version_dir}" for version_dir in tmp_path.glob("rows/[12]-*")
    )


def test_keyed_table_compacts_only_modified_buckets(spark, tmp_path):
    table = KeyedTable(
        spark, str(tmp_path), ["name"], PAIR_SCHEMA, buckets=4, max_parts=2
    )
    table.upsert(pairs(spark, *((f"name {i}", 0) for i in range(40))), "all")
    for amount in (1, 2):
        table.upsert(pairs(spark, ("name 0", amount)), f"change{amount}")
    assert [
        len(list(tmp_path.glob(f"rows/{version}-*/bucket=*"))) for version in (1, 2, 3)
    ] == [4, 1, 1]
    assert len(table.superseded()) == 1
    reopened_table = KeyedTable(spark, str(tmp_path), ["name"], PAIR_SCHEMA)
    assert sorted(row.amount for row in reopened_table.read().collect()) == [0] * 39 + [
        2
    ]
    assert reopened_table.read(
        among=pairs(spark, ("name 0", 0)).select("name")
    ).collect() == [("name 0", 2)]


def test_keyed_table_ignores_incomplete_commit(spark, tmp_path):
    with crash_before_publishing():
        KeyedTable(spark, str(tmp_path), ["name"], PAIR_SCHEMA).upsert(
            pairs(spark, ("half written", 1)), "only"
        )
    table = KeyedTable(spark, str(tmp_path), ["name"], PAIR_SCHEMA)
    assert table.read().isEmpty()
    table.upsert(pairs(spark), "another")
    table.upsert(pairs(spark, ("whole", 2)), "only")
    assert table.read().collect() == [("whole", 2)]
    with pytest.raises(ValueError, match="a tag consists of"):
        table.upsert(pairs(spark), "../elsewhere")


def test_folder_topic_assigns_contiguous_offsets_per_partition(spark, tmp_path):
    topic = FolderTopic(str(tmp_path / "topic"))
    for payload, count, num_partitions in (("earlier", 5, 2), ("later", 3, 3)):
        topic.publish(
            spark.range(count, numPartitions=num_partitions).select(
                F.lit(payload).cast("binary").alias("payload")
            )
        )
    assert sorted(
        topic.read(spark).select("topic_partition", "topic_offset", "payload").collect()
    ) == [
        *((0, 0, b"earlier"), (0, 1, b"earlier"), (0, 2, b"later")),
        *((1, 0, b"earlier"), (1, 1, b"earlier"), (1, 2, b"earlier"), (1, 3, b"later")),
        (2, 0, b"later"),
    ]


def test_open_topic_parses_addresses():
    assert open_topic("/data/topic", 3) == FolderTopic("/data/topic", 3)
    # These broker addresses are placeholders.
    topic = open_topic("kafka://one:9092,two:9092/records", 500)
    assert topic == KafkaTopic("one:9092,two:9092", "records", 500)
    assert (
        topic.reader_options().items()
        >= {"startingOffsets": "earliest", "maxOffsetsPerTrigger": "500"}.items()
    )
    assert (
        int(
            open_topic("kafka://one:9092/records").reader_options()[
                "maxOffsetsPerTrigger"
            ]
        )
        > 0
    )
    assert topic.writer_options()["kafka.acks"] == "all"
    with pytest.raises(ValueError, match="a Kafka address looks like"):
        open_topic("kafka://one:9092")


def test_converts_kafka_records_to_messages(spark):
    naive_ts = datetime(2025, 3, 9, 2, 30)
    schema = "key binary, value binary, partition int, offset bigint, timestamp timestamp, timestampType int"
    utc_ts = naive_ts.replace(tzinfo=timezone.utc)
    kafka_df = create_local_dataframe(
        spark,
        schema,
        [(b"17", b"{}", 2, 40, utc_ts, 0), (b"ward-3", None, 0, 41, utc_ts, 1)],
    )
    assert from_kafka_columns(kafka_df).collect() == [
        (2, 40, 17, naive_ts, naive_ts, b"{}"),
        (0, 41, None, None, naive_ts, None),
    ]


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    def make_cluster_session(conf):
        context = SimpleNamespace(
            master="yarn",
            getCheckpointDir=lambda: None,
            setCheckpointDir=lambda path: None,
        )
        return SimpleNamespace(sparkContext=context, conf=conf)

    assert (
        get_scratch_root(
            make_cluster_session({"spark.checkpoint.dir": "hdfs:///shared/"})
        )
        == "hdfs:///shared"
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_scratch_root(make_cluster_session({}))
