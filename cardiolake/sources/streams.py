"""Streaming readers for Parquet directories and tables, with bounded micro-batch sizes."""

import itertools
import math
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession

from cardiolake.schema import DOCUMENT_SCHEMA, MESSAGE_KEY, TABLE_SCHEMAS, column_names
from cardiolake.sources import files
from cardiolake.sources.scratch import scratch_path
from cardiolake.sources.tables import read_table, table_path

DEFAULT_BATCH_BYTES = 256 * 2**30
MAX_FILES_PER_SLICE = 2000


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and newly arriving Parquet files at ``path``, oldest first.

    Each micro-batch is limited to ``files_per_batch`` files if set, and to ``DEFAULT_BATCH_BYTES`` otherwise.
    """
    if files.is_file(spark, path):
        # The file source requires a directory or a glob, so use a glob that matches only this file.
        parent, separator, filename = path.rpartition("/")
        path = f"{parent}{separator}{{{filename}}}"
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": DEFAULT_BATCH_BYTES}
    )
    return (
        spark.readStream.schema(schema)
        .options(**limit)
        .parquet(path)
        .selectExpr(*column_names(schema))
    )


def stream_documents(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream a prediction store. Partition columns are declared explicitly, so the store may start out empty."""
    part_ddl = "scored_day date, batch_id bigint"
    return stream_parquet(
        spark, path, f"{DOCUMENT_SCHEMA}, {part_ddl}", files_per_batch
    ).drop(*column_names(part_ddl))


def stream_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Stream a table directly from the data directory."""
    return stream_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def stream_backlog(spark: SparkSession, data_dir: str, slices: int) -> DataFrame:
    """Stream the messages in the data directory in at least ``slices`` micro-batches, given enough messages.

    Micro-batches consume whole files, oldest first. A table with enough files is read in place. Otherwise it is
    first copied to the scratch directory, range-partitioned so that its files are in arrival order.
    """
    table_name = "record_messages"
    path = table_path(data_dir, table_name)
    messages = read_table(spark, data_dir, table_name)
    files_per_slice = len(messages.inputFiles()) // slices
    if not files_per_slice:
        path = scratch_path(spark, table_name)
        files_per_slice = max(math.ceil(messages.rdd.getNumPartitions() / slices), 1)
        messages.repartitionByRange(
            slices * files_per_slice, "received_at", *MESSAGE_KEY
        ).write.parquet(path)
        files.set_increasing_mtimes(spark, files.matching(spark, f"{path}/part-*"))
    return stream_parquet(
        spark,
        path,
        TABLE_SCHEMAS[table_name],
        min(files_per_slice, MAX_FILES_PER_SLICE),
    )


def stream_in_phases(df: DataFrame, phase: Column, schema: str) -> Iterator[DataFrame]:
    """Yield the same stream indefinitely, publishing the rows of the next phase (starting at 0) before each yield.

    The rows are staged once, partitioned by phase. Each phase is published by renaming its partition directory.
    """
    spark = df.sparkSession
    path = scratch_path(spark, "phases")
    staging_path = files.new_staging_path(path)
    df.withColumn("phase", phase).write.partitionBy("phase").parquet(staging_path)
    for phase_index in itertools.count():
        if files.exists(spark, f"{staging_path}/phase={phase_index}"):
            files.publish(
                spark,
                f"{staging_path}/phase={phase_index}",
                f"{path}/phase={phase_index}",
            )
        yield stream_parquet(spark, path, f"{schema}, phase int").drop("phase")
