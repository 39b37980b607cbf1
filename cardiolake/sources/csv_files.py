"""Readers for raw CSV files."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardiolake.operators.layout import broadcast_if_small, row_index_in_partition
from cardiolake.operators.ordered import exclusive_running_sum
from cardiolake.schema import RECORD_FIELDS
from cardiolake.sources.scratch import checkpoint

# At three numbers per split, this limit gives a hash table of about 100 MB and covers over 100 TB of large files.
MAX_BROADCAST_SPLITS = 1_000_000


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read files into one row per line, with ``file_id``, 1-based ``line_no``, ``line_text`` and ``file_path``.

    Spark's CSV reader applies one header to all files, but incoming files have different columns. Lines are therefore
    read as text so that intake can parse each file with its own header. Large files are still split across tasks:
    lines are numbered within each split, then offset by the line count of the file's preceding splits.
    """
    split_key = ["file_id", "split_start"]
    lines = checkpoint(
        spark.read.text(path).select(
            F.xxhash64("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("split_start"),
            row_index_in_partition().alias("place"),
            F.col("value").alias("line_text"),
            F.col("_metadata.file_path").alias("file_path"),
        )
    )
    preceding_line_count = exclusive_running_sum(
        "lines", Window.partitionBy("file_id").orderBy("split_start")
    )
    split_offsets = checkpoint(
        lines.groupBy(*split_key)
        .agg(F.count("*").alias("lines"), F.min("place").alias("first_place"))
        .select(
            *split_key, (preceding_line_count + 1 - F.col("first_place")).alias("shift")
        )
    )
    return lines.join(
        broadcast_if_small(split_offsets, MAX_BROADCAST_SPLITS), split_key
    ).select(
        "file_id",
        (F.col("place") + F.col("shift")).alias("line_no"),
        "line_text",
        "file_path",
    )


def read_inferred_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read well-formed CSV files that share a header, inferring types and renaming source columns to field names."""
    df = spark.read.csv(
        path, header=True, inferSchema=True, enforceSchema=False, escape='"'
    )
    return df.withColumnsRenamed(
        {field.source_name: field.name for field in RECORD_FIELDS}
    )
