"""Test column expressions against their Python standard library equivalents."""

import csv
import json
import math
import random
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from cardiolake.functions.csv_cells import split_cells
from cardiolake.functions.numbers import decimal_mean, floor_to_multiple, parse_number
from cardiolake.functions.strict_json import to_json_line
from cardiolake.functions.times import (
    to_microseconds,
    iso_timestamp,
    utc_now,
    week_start,
)
from cardiolake.operators.reshape import create_local_dataframe
from cardiolake.session import session_settings
from tests.awkward import BEFORE_DST_CHANGE, EDGE_CASE_CELLS, EDGE_CASE_TEXTS


def evaluate(spark, data_type, values, column_fn):
    df = create_local_dataframe(
        spark, f"value {data_type}", ([value] for value in values)
    )
    return [result for (result,) in df.select(column_fn(F.col("value"))).collect()]


def test_split_cells_matches_csv_module(spark):
    rng = random.Random(1)
    lines = ["".join(rng.choices('"",,a é', k=rng.randint(1, 12))) for _ in range(2000)]
    lines += [f"x,{cell},y" for cell in EDGE_CASE_CELLS]
    assert evaluate(spark, "string", lines, split_cells) == [
        next(csv.reader([line])) for line in lines
    ]


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_parse_number_accepts_only_plain_numeric_literals(spark, ansi):
    integers = {" +63 ": 63, "007": 7, "-2147483648": -(2**31)}
    integers |= dict.fromkeys(
        ["63.0", "2147483648", "1_0", "\t63", "63\n", "\u0666", "", None]
    )
    decimals = {".5": 0.5, "2.": 2.0, " -1.5E1 ": -15.0} | dict.fromkeys(
        ["1e999", "NaN", "1.5f", ".", "0x1p3"]
    )
    with session_settings(spark, {"spark.sql.ansi.enabled": ansi}):
        assert evaluate(
            spark, "string", integers, lambda text: parse_number(text, "int")
        ) == [*integers.values()]
        assert evaluate(
            spark, "string", decimals, lambda text: parse_number(text, "double")
        ) == [*decimals.values()]


def test_floor_to_multiple_rounds_down_without_overflow(spark):
    values = [-1, 0, 4, 5, -(2**31), 2**31 - 1]
    assert evaluate(
        spark, "int", values, lambda value: floor_to_multiple(value, 5)
    ) == [value // 5 * 5 for value in values]


@pytest.mark.parametrize(
    ("values", "mean"),
    [
        ([0.1, 4.1, 0.1, 0.0], 1.08),
        ([-1.0, -1.01], -1.01),
        ([math.nan, math.inf, None], None),
        ([1e30, 1e30], 1e30),
    ],
)
def test_decimal_mean_rounds_half_away_from_zero(spark, values, mean):
    assert evaluate(spark, "double", values, lambda value: decimal_mean(value, 2)) == [
        mean
    ]


def test_time_functions_ignore_session_time_zone(spark):
    dst_gap_time = BEFORE_DST_CHANGE + timedelta(minutes=30)
    times = [
        dst_gap_time + timedelta(microseconds=offset) for offset in (0, 1, 120_000)
    ] + [datetime(1969, 12, 31, 23)]
    mondays = [time.date() - timedelta(days=time.weekday()) for time in times]
    epoch_micros = [
        (time - datetime(1970, 1, 1)) // timedelta(microseconds=1) for time in times
    ]
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01'")
    assert evaluate(spark, "timestamp_ntz", times, iso_timestamp) == [
        time.isoformat() for time in times
    ]
    assert evaluate(spark, "timestamp_ntz", times, week_start) == mondays
    assert (
        evaluate(
            spark, "timestamp_ntz", times, lambda time: to_microseconds(time - epoch)
        )
        == epoch_micros
    )

    (now,) = spark.range(1).select(utc_now()).first()
    assert abs(
        now.replace(tzinfo=timezone.utc) - datetime.now(timezone.utc)
    ) < timedelta(minutes=5)


def test_json_line_is_single_line_and_round_trips(spark):
    texts = [*EDGE_CASE_TEXTS, "\x85\u2029\r"]
    lines = evaluate(spark, "string", texts, lambda text: to_json_line(F.struct(text)))
    assert [len(line.splitlines()) for line in lines] == [1] * len(texts)
    assert [json.loads(line) for line in lines] == [{"value": text} for text in texts]
