"""Readers and writers for the service's Parquet tables and small JSON reports."""

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from cardiolake.schema import DOCUMENT_SCHEMA, TABLE_SCHEMAS, column_names
from cardiolake.sources import files


def read_parquet(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read exactly the columns in ``schema``, regardless of partition layout and without schema inference."""
    return spark.read.schema(schema).parquet(path).selectExpr(*column_names(schema))


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in the data directory. It may be a single Parquet file or a directory."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table from the data directory."""
    return read_parquet(
        spark, table_path(data_dir, table_name), TABLE_SCHEMAS[table_name]
    )


def stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the data directory's prediction store, the source for all reports."""
    return read_table(spark, data_dir, "stored_predictions")


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Read the prediction store at ``path``: scoring stream output, a compacted store or plain Parquet files."""
    return read_parquet(spark, path, DOCUMENT_SCHEMA)


def overwrite_writer(rows: DataFrame, path: str) -> DataFrameWriter:
    """Return a writer that overwrites previous output at ``path``. Raises if the path holds anything else."""
    files.check_replaceable(rows.sparkSession, path)
    return rows.write.mode("overwrite").options(
        partitionOverwriteMode="static", **files.SUCCESS_MARKER_OPTIONS
    )


def replace_table(
    rows: DataFrame, path: str, partition_by: str | None = None
) -> DataFrame:
    """Write ``rows`` to ``path``, overwriting any existing table, and return the written table."""
    overwrite_writer(rows, path).parquet(path, partitionBy=partition_by)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def replace_json(report: DataFrame, path: str) -> DataFrame:
    """Write a report as JSON Lines with null fields included, overwriting any existing report, and read it back."""
    overwrite_writer(report, path).json(path, ignoreNullFields=False)
    return report.sparkSession.read.schema(report.schema).json(path)
