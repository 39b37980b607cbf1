"""Test message decoding (against Python's JSON parser), quarantine routing and offset gap detection."""

import json
import math
import random
from itertools import pairwise

from cardiolake.messages.codec import decode_messages, encode_record_payload
from cardiolake.messages.traffic import OFFSET_BLOCK_BITS, find_offset_gaps
from cardiolake.messages.validation import sort_messages
from cardiolake.schema import (
    CATEGORICAL_FIELDS,
    FIELDS,
    FIELD_TYPES,
    MESSAGE_KEY,
    NUMERIC_FIELDS,
)
from cardiolake.sources.tables import read_table
from tests.awkward import VALID_JSON, EDGE_CASE_JSON_VALUES, EDGE_CASE_PAYLOADS
from tests.support import assert_same_rows, frame, collect_rows, strict_loads


def make_corrupt_payloads(count):
    """Yield synthetic fuzz payloads by randomly mutating a valid JSON record."""
    rng = random.Random(5)
    fragments = [
        *'{}[]",:\\ \t\n.e-0',
        "",
        "}}",
        '"}',
        "{}",
        ',"age":"x"',
        ',"extra":{"a":"}"}',
    ]
    for _ in range(count):
        duplicate_field = (
            f', "{rng.choice(NUMERIC_FIELDS)}": {rng.choice(EDGE_CASE_JSON_VALUES)}}}'
        )
        text = VALID_JSON[:-1] + rng.choice(["}", duplicate_field])
        for _ in range(rng.randint(0, 2)):
            position = rng.choice([rng.randrange(len(text)), len(text) - 1, len(text)])
            text = (
                text[:position]
                + rng.choice(fragments)
                + text[position + rng.randint(0, 1) :]
            )
        yield text.encode()


def parse_payload_or_none(payload):
    try:
        parsed = strict_loads(payload.decode())
    except (AttributeError, ValueError):
        return None
    return parsed if isinstance(parsed, dict) else None


def matches_type(value, data_type):
    if data_type == "int":
        return type(value) is int and -(2**31) <= value < 2**31
    return type(value) in (int, float) and math.isfinite(value)


def test_decoding_matches_strict_json_parser(spark):
    payloads = [*EDGE_CASE_PAYLOADS, *make_corrupt_payloads(4000)]
    decoded = collect_rows(
        decode_messages(
            frame(spark, "record_messages", ({"payload": p} for p in payloads))
        )
    )
    assert len(decoded) == len(payloads)
    for row in decoded:
        parsed = parse_payload_or_none(row["payload"])
        assert row["readable"] == (parsed is not None), row
        values = {name: (parsed or {}).get(name) for name in FIELDS}
        mistyped = [
            name
            for name in NUMERIC_FIELDS
            if values[name] is not None
            and not matches_type(values[name], FIELD_TYPES[name])
        ]
        assert row["mistyped_fields"] == mistyped, row
        for name in NUMERIC_FIELDS:
            assert row[name] == (None if name in mistyped else values[name]), row
        for name in CATEGORICAL_FIELDS:
            assert values[name] == (
                row[name]
                if isinstance(values[name], str | None)
                else json.loads(row[name])
            ), row


def test_encode_decode_round_trip(spark, awkward_dir):
    records_df = read_table(spark, awkward_dir, "study_records").filter(
        "oldpeak IS NULL OR abs(oldpeak) < 1e308"
    )
    decoded_df = decode_messages(
        records_df.select("record_id", encode_record_payload().alias("payload"))
    ).select(*records_df.columns)
    assert_same_rows(collect_rows(decoded_df), collect_rows(records_df))


def test_every_message_is_routed_to_complete_or_quarantine(
    spark, awkward_dir, tmp_path
):
    def index_by_message_key(df):
        return {
            tuple(row[name] for name in MESSAGE_KEY): row for row in collect_rows(df)
        }

    messages_df = read_table(spark, awkward_dir, "record_messages")
    source_rows = index_by_message_key(messages_df)
    complete, quarantined = map(
        index_by_message_key, sort_messages(messages_df, str(tmp_path))
    )
    assert complete and quarantined
    assert sorted([*complete, *quarantined]) == sorted(source_rows)
    assert all(row[name] is not None for row in complete.values() for name in FIELDS)
    assert all(
        row["payload"] == source_rows[key]["payload"]
        for key, row in quarantined.items()
    )


def test_finds_offset_gaps_regardless_of_row_order_and_partitioning(
    spark, many_partitions
):
    rng = random.Random(9)
    start_offset = 2**OFFSET_BLOCK_BITS - 200
    offsets = [
        offset
        for offset in range(start_offset, start_offset + 400)
        if rng.random() < 0.8
    ]
    messages = [
        {"topic_partition": partition, "topic_offset": offset}
        for partition in (0, 1)
        for offset in offsets
    ]
    rng.shuffle(messages)
    gaps_df = find_offset_gaps(frame(spark, "record_messages", messages).coalesce(2))
    expected_gaps = [
        (previous + 1, current - 1)
        for previous, current in pairwise(offsets)
        if current > previous + 1
    ]
    actual = sorted(
        gaps_df.select("topic_partition", "first_missing", "last_missing").collect()
    )
    assert actual == [
        (partition, *gap) for partition in (0, 1) for gap in expected_gaps
    ]
