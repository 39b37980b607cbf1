"""Read only the latest partitions of a prediction store partitioned by day."""

from pyspark.sql import Column, DataFrame, SparkSession

from cardiolake.schema import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA
from cardiolake.sources import files
from cardiolake.sources.tables import read_documents

LOOKBACK_GROWTH_FACTOR = 4


def read_latest_partitions(
    spark: SparkSession, path: str, predicate: Column, min_matches: int
) -> DataFrame:
    """Read enough of the latest daily partitions to include ``min_matches`` documents that satisfy ``predicate``.

    The partitions are returned unfiltered, and files in older partitions are never listed. Every skipped document is
    older than those returned, so a newest-first page is the same as with a full scan. Falls back to a full scan if
    the store has too few matching documents or no ``scored_day`` partitions.
    """
    partitions, lookback = files.list_names(spark, path, "scored_day=????-??-??"), 1
    while lookback < len(partitions):
        reader = spark.read.schema(DOCUMENT_SCHEMA).option("basePath", path)
        recent = reader.parquet(
            *(f"{path}/{name}" for name in partitions[-lookback:])
        ).select(*DOCUMENT_COLUMNS)
        if recent.filter(predicate).limit(min_matches).count() == min_matches:
            return recent
        lookback *= LOOKBACK_GROWTH_FACTOR
    return read_documents(spark, path)
