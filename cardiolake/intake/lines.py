"""Parse CSV lines using each file's own header."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cardiolake.functions.csv_cells import split_cells
from cardiolake.operators.layout import (
    broadcast_if_small,
    repartition_if_needed,
    with_column_once,
)
from cardiolake.schema import LINE_KEY, RECORD_FIELDS, SOURCE_NAMES
from cardiolake.sources.scratch import checkpoint

LINE_BUCKET_BITS = 18
# Each layout row holds 17 numbers, so this caps the broadcast at about 30 MB.
MAX_BROADCAST_LAYOUTS = 200_000


@dataclass(frozen=True)
class CsvBatch:
    """A batch of CSV files, split into headers and data lines.

    ``headers`` has one row per file with a non-empty line: ``file_id`` and the ``header`` array.

    ``data`` has one row per non-empty line after the header: the input columns, the ``cells`` array, the header's
    ``width``, the ``has_all_columns`` flag and the ``column_of`` struct, which maps each field to its index in
    ``cells``, or to null if the column is missing from the file.
    """

    headers: DataFrame
    data: DataFrame


def parse_csv_batch(
    lines: DataFrame,
    stretch_bits: int = LINE_BUCKET_BITS,
    max_broadcast: int = MAX_BROADCAST_LAYOUTS,
) -> CsvBatch:
    """Parse each file's first non-empty line as its header, and join the header layout to the file's data lines.

    Each layout is replicated per bucket of ``2 ** stretch_bits`` lines. A small layout table is broadcast. A large one
    is shuffle-joined on file and bucket, which avoids skew by spreading large files across many tasks.
    """

    def bucket_non_empty_lines(df: DataFrame) -> DataFrame:
        return df.filter(F.col("line_text") != "").withColumn(
            "stretch", F.shiftright("line_no", stretch_bits)
        )

    # Find the headers by line number alone to avoid sorting the line text.
    header_keys = (
        bucket_non_empty_lines(lines)
        .groupBy("file_id", "stretch")
        .agg(F.min("line_no").alias("line_no"))
    )
    header_keys = checkpoint(
        header_keys.withColumn(
            "line_no", F.min("line_no").over(Window.partitionBy("file_id"))
        )
    )
    header_lines = lines.join(
        broadcast_if_small(header_keys, max_broadcast), list(LINE_KEY)
    )
    header = split_cells(F.col("line_text")).alias("header")
    bucket_headers = checkpoint(
        header_lines.select(
            "file_id", "stretch", F.col("line_no").alias("header_no"), header
        )
    )
    layouts = bucket_headers.select(
        "file_id",
        "stretch",
        "header_no",
        F.size("header").alias("width"),
        (F.size(missing_columns()) == 0).alias("has_all_columns"),
        F.struct(
            *(
                _last_header_index(F.col("header"), f.source_name).alias(f.name)
                for f in RECORD_FIELDS
            )
        ).alias("column_of"),
    )
    data = (
        bucket_non_empty_lines(repartition_if_needed(lines, *LINE_KEY))
        .join(broadcast_if_small(layouts, max_broadcast), ["file_id", "stretch"])
        .filter(F.col("line_no") > F.col("header_no"))
        .drop("stretch", "header_no")
    )
    headers = bucket_headers.filter(
        F.col("stretch") == F.shiftright("header_no", stretch_bits)
    ).select("file_id", "header")
    return CsvBatch(
        headers, with_column_once(data, "cells", split_cells(F.col("line_text")))
    )


def missing_columns() -> Column:
    """Return the source column names missing from ``header``, in schema order."""
    return F.array_except(F.lit(list(SOURCE_NAMES)), "header")


def _last_header_index(header: Column, name: str) -> Column:
    position_from_end = F.nullif(F.array_position(F.reverse(header), name), F.lit(0))
    return (F.size(header) - position_from_end).cast("int")
