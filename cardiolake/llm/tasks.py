"""Helpers for running vectorised Python in Spark tasks, in batches small enough to bound worker memory."""

import os
from collections.abc import Callable, Hashable, Iterable, Iterator
from itertools import groupby
from operator import itemgetter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from cardiolake.llm.texts import Texts

BATCH_BYTES = 2**18
BATCH_ROWS = 256

_CHUNK_SIZE = 128
_CHUNK_SCHEMA = "name string, start long, values binary"

NamedVectors = Iterable[tuple[str, np.ndarray]]


def ship_library_to_workers() -> None:
    """Add this library's location to the Python workers' ``PYTHONPATH``, in case it is not installed for them."""
    environment = SparkSession.active().sparkContext.environment
    existing_paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    environment["PYTHONPATH"] = os.pathsep.join(
        dict.fromkeys([*existing_paths, str(Path(__file__).resolve().parents[2])])
    )


def pieces(column: pa.Array) -> Iterator[tuple[slice, Texts]]:
    """Split a text column into row batches. A text larger than ``BATCH_BYTES`` gets its own batch and is never split."""
    byte_lengths = pc.binary_length(column).to_numpy()
    start = 0
    while start < len(column):
        n_rows = np.searchsorted(
            np.cumsum(byte_lengths[start : start + BATCH_ROWS]), BATCH_BYTES, "right"
        )
        row_slice = slice(start, start + max(int(n_rows), 1))
        yield row_slice, Texts.of(column[row_slice])
        start = row_slice.stop


def map_text_batches(
    func: Callable[[Texts], pa.Array | list], text: Column, result_ddl: str
) -> Column:
    """Apply ``func`` to batches of non-null texts. It must return one value of SQL type ``result_ddl`` per text."""
    ship_library_to_workers()
    result_type = DataType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_type)

    def evaluate(column: pa.Array) -> pa.Array:
        batch_results = [
            pa.array(func(texts), arrow_type) for _, texts in pieces(column)
        ]
        return pa.concat_arrays(batch_results or [pa.array([], arrow_type)])

    return F.arrow_udf(evaluate, result_type)(text)


def sum_vectors(
    df: DataFrame, compute_vectors: Callable[[pa.RecordBatch], NamedVectors]
) -> dict[str, np.ndarray]:
    """Sum by name the arrays that ``compute_vectors`` produces for each record batch, returning flattened totals.

    Each partition emits its partial sums in small chunks, which are reduced in parallel. Only the totals are collected
    to the driver, so the number of distinct names must be small.
    """
    ship_library_to_workers()

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for name, total in _sum_by_key(
            pair for batch in batches for pair in compute_vectors(batch)
        ).items():
            starts = range(0, len(total), _CHUNK_SIZE)
            yield _chunks_to_record_batch(
                {(name, start): total[start : start + _CHUNK_SIZE] for start in starts}
            )

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        if sums := _sum_by_key(
            ((row["name"], row["start"]), np.frombuffer(row["values"])) for row in rows
        ):
            yield _chunks_to_record_batch(sums)

    partial_sums_df = df.mapInArrow(sum_partition, _CHUNK_SCHEMA)
    totals = sorted(
        partial_sums_df.repartition("name", "start")
        .mapInArrow(sum_chunks, _CHUNK_SCHEMA)
        .collect()
    )
    return {
        name: np.frombuffer(b"".join(row["values"] for row in chunks))
        for name, chunks in groupby(totals, itemgetter(0))
    }


def _sum_by_key(vectors: Iterable[tuple[Hashable, np.ndarray]]) -> dict:
    sums = {}
    for key, vector in vectors:
        sums[key] = sums.get(key, 0) + vector.astype(np.float64).ravel()
    return sums


def _chunks_to_record_batch(
    chunks: dict[tuple[str, int], np.ndarray],
) -> pa.RecordBatch:
    return pa.RecordBatch.from_pylist(
        [
            {"name": name, "start": start, "values": values.tobytes()}
            for (name, start), values in chunks.items()
        ]
    )
