"""Helpers for building small test tables and comparing results."""

import io
import json
import math
import uuid
from bisect import bisect_left, bisect_right
from contextlib import contextmanager, redirect_stdout
from itertools import count
from unittest.mock import patch

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cardiolake.schema import FIELDS, TABLE_SCHEMAS
from cardiolake.sources import files

# Keep small shuffles spread over multiple partitions, as on large data, to exercise cross-partition logic.
MANY_PARTITIONS_SETTINGS = {
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}
# Maps each data directory fixture to the Spark settings it is tested with.
DATA_FOLDERS = {
    "sample_dir": {},
    "awkward_dir": MANY_PARTITIONS_SETTINGS,
    "empty_dir": {},
}

ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
}

# Synthetic patient record for the tests.
PATIENT = {
    "age": 63,
    "sex": "M",
    "chest_pain_type": "ASY",
    "resting_bp": 140,
    "cholesterol": 250,
    "fasting_bs": 0,
    "resting_ecg": "Normal",
    "max_hr": 120,
    "exercise_angina": "Y",
    "oldpeak": 1.5,
    "st_slope": "Flat",
    "heart_disease": 1,
}


def arrow_table(table_name, rows):
    """Build an Arrow table from dict rows using the named table's schema. Missing columns are null."""
    columns = (column.split() for column in TABLE_SCHEMAS[table_name].split(", "))
    return pa.Table.from_pylist(
        list(rows),
        pa.schema([(column, ARROW_TYPES[dtype]) for column, dtype in columns]),
    )


def frame(spark, table_name, rows):
    return spark.createDataFrame(
        arrow_table(table_name, rows), TABLE_SCHEMAS[table_name]
    )


def write_tables(data_dir, **tables):
    """Write every table as Parquet and return the directory path. Tables not provided are written empty."""
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            arrow_table(table_name, tables.get(table_name, [])),
            data_dir / f"{table_name}.parquet",
        )
    return str(data_dir)


def read_table_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def collect_rows(df):
    return df.toArrow().to_pylist()


def sql_table(data_dir, query):
    with duckdb.connect() as connection:
        for table_name in TABLE_SCHEMAS:
            connection.read_parquet(f"{data_dir}/{table_name}.parquet").create_view(
                table_name
            )
        return connection.sql(query).to_arrow_table()


def sql_rows(data_dir, query):
    return sql_table(data_dir, query).to_pylist()


def assert_same_rows(actual, expected):
    """Assert that the rows match, ignoring order. Floats use a tolerance because summation order can vary."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key), strict=True
    ):
        assert _values_match(
            actual_row, expected_row
        ), f"\n   found {actual_row}\nexpected {expected_row}"


def exact_auc(labels_and_scores):
    """Compute ROC AUC as the fraction of (positive, negative) pairs ranked correctly, counting ties as half."""
    pairs = list(labels_and_scores)
    negative_scores = sorted(score for label, score in pairs if label == 0)
    positive_scores = [score for label, score in pairs if label == 1]
    if not negative_scores or not positive_scores:
        return None
    u_statistic = (
        sum(
            bisect_left(negative_scores, score) + bisect_right(negative_scores, score)
            for score in positive_scores
        )
        / 2
    )
    return u_statistic / (len(negative_scores) * len(positive_scores))


def fit_logistic(features, labels, penalty=0.0, steps=200):
    """Return the intercept and weights that minimize mean log loss plus the L2 term ``penalty / 2 * ||weights||^2``."""
    features = np.column_stack([np.ones(len(features)), features])
    ridge = np.diag([0.0] + [penalty] * (features.shape[1] - 1))
    weights = np.zeros(features.shape[1])
    for step in range(steps):
        probabilities = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = (
            features.T @ (probabilities - labels) / len(features) + ridge @ weights
        )
        hessian = (features.T * probabilities * (1 - probabilities)) @ features / len(
            features
        ) + ridge
        weights -= (
            np.linalg.pinv(hessian, hermitian=True)
            @ gradient
            / (2 if step < steps / 2 else 1)
        )
    return weights.tolist()


def is_finite(value):
    return value is not None and math.isfinite(value)


def strict_loads(text):
    """Parse JSON, rejecting the non-standard NaN and Infinity constants."""

    def reject_constant(constant):
        raise ValueError(f"{constant} is not JSON")

    return json.loads(text, parse_constant=reject_constant)


def json_lines(output_dir):
    return [
        strict_loads(line)
        for part_file in output_dir.glob("part-*")
        for line in part_file.read_bytes().splitlines()
    ]


def as_client_document(row):
    """Convert a row with ``id`` and ``scored_at_iso`` to the document that the reporting service returns to clients."""
    values = {
        name: row[name]
        for name in (*FIELDS, "prediction_label", "probability")
        if name in row
    }
    non_finite_fields = [
        name
        for name, value in values.items()
        if isinstance(value, float) and not math.isfinite(value)
    ]
    return {
        "_id": row["id"],
        **values,
        **dict.fromkeys(non_finite_fields),
        "timestamp": row["scored_at_iso"],
    }


def get_physical_plan(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain(mode)
    return stdout.getvalue()


def get_max_task_row_fraction(df):
    """Return the fraction of rows produced by the largest task in the final stage."""
    partition_ids = (
        df.withColumn("task", F.spark_partition_id()).toArrow()["task"].to_numpy()
    )
    return np.bincount(partition_ids).max() / len(partition_ids)


@contextmanager
def crash_before_publishing(spared=0):
    """Simulate a crash after data is written but before it is published. The first ``spared`` publishes succeed."""
    original_publish = files.publish
    call_counter = count()

    def publish_or_crash(*args):
        if next(call_counter) == spared:
            raise InterruptedError
        original_publish(*args)

    with patch.object(files, "publish", publish_or_crash), pytest.raises(
        InterruptedError
    ):
        yield


def measure_input_and_shuffle_records(spark, action):
    """Run ``action()`` and return the total input and shuffle write record counts across its stages."""
    stages = _run_and_get_stages(spark, action)
    return sum(stage.inputRecords() for stage in stages), sum(
        stage.shuffleWriteRecords() for stage in stages
    )


def measure_max_stage_input_bytes(spark, action):
    """Run ``action()`` and return the maximum bytes that any one stage reads from files and the cache."""
    return max(stage.inputBytes() for stage in _run_and_get_stages(spark, action))


def _run_and_get_stages(spark, action):
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "measured")
    action()
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    return [
        sc._jsc.sc().statusStore().lastStageAttempt(stage_id) for stage_id in stage_ids
    ]


def _sort_key(row):
    exact_values = [
        repr(value)
        for value in row.values()
        if not isinstance(value, (float, list, dict))
    ]
    return exact_values, [
        f"{value + 0.0:.6e}" for value in row.values() if isinstance(value, float)
    ]


def _values_match(found, wanted):
    if type(found) is not type(wanted):
        return False
    if isinstance(found, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(found) and math.isnan(wanted)
        )
    if isinstance(found, dict):
        return list(found) == list(wanted) and _values_match(
            list(found.values()), list(wanted.values())
        )
    if isinstance(found, list):
        return len(found) == len(wanted) and all(map(_values_match, found, wanted))
    return found == wanted
