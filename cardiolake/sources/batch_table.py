"""An append-only Parquet table with one partition directory per micro-batch, compatible with any Parquet reader."""

from pyspark.sql import DataFrame, SparkSession

from cardiolake.operators.reshape import create_local_dataframe
from cardiolake.sources import files
from cardiolake.sources.tables import read_parquet


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Append a micro-batch idempotently by writing to a hidden staging path and committing with a single rename.

    Readers never see a partial batch and committed files are immutable, so the table can be a streaming source.
    """
    spark = df.sparkSession
    batch_path = f"{path}/batch_id={batch_id}"
    if not files.exists(spark, batch_path):
        staging_path = files.new_staging_path(path)
        df.write.parquet(staging_path)
        files.publish(spark, staging_path, batch_path)


def read_batches(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read all committed micro-batches, or return an empty DataFrame if there are none yet."""
    return (
        read_parquet(spark, path, schema)
        if files.exists(spark, path)
        else create_local_dataframe(spark, schema, [])
    )
