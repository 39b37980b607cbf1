"""Tables derived from the store: a deduplicated copy, the latest prediction per record and a JSON export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardiolake.functions.labels import scored_day
from cardiolake.functions.strict_json import to_json_line
from cardiolake.operators.layout import split_by_id_range
from cardiolake.reports.listings import with_client_keys
from cardiolake.reports.responses import to_client_document
from cardiolake.schema import DOCUMENT_COLUMNS, DOCUMENT_SCHEMA, FIELDS, SCORE_COLUMNS
from cardiolake.sources.keyed_table import KeyedTable
from cardiolake.sources.scratch import checkpoint
from cardiolake.sources.tables import replace_table, overwrite_writer

LATEST_SCHEMA = f"{DOCUMENT_SCHEMA}, first_scored_at timestamp_ntz, times_scored bigint"


def compact_store(store: DataFrame, path: str) -> DataFrame:
    """Deduplicate documents that differ only by ID, write them partitioned by ``scored_day`` and return the table.

    Each row keeps the lowest ID and the number of ``copies``. Duplicates are pre-aggregated before the shuffle. The
    output is range-partitioned by day and ID, so a low-volume day becomes one file and a large one spans many tasks.
    """
    deduped = store.groupBy(*FIELDS, *SCORE_COLUMNS).agg(
        F.min("prediction_id").alias("prediction_id"), F.count("*").alias("copies")
    )
    by_day = deduped.select(
        *DOCUMENT_COLUMNS, scored_day(), "copies"
    ).repartitionByRange("scored_day", "prediction_id")
    return replace_table(by_day, path, partition_by="scored_day")


def latest_predictions_table(spark: SparkSession, path: str) -> KeyedTable:
    """Open the table that holds the latest prediction for each distinct record."""
    return KeyedTable(spark, path, FIELDS, LATEST_SCHEMA)


def split_into_increments(store: DataFrame, count: int) -> dict[str, DataFrame]:
    """Split the store into at most ``count`` increments, named by ID range and in ascending ID order."""
    return {
        f"{first}_to_{last}": df
        for (first, last), df in split_by_id_range(
            store, "prediction_id", count
        ).items()
    }


def upsert_increment(table: KeyedTable, documents: DataFrame, tag: str) -> None:
    """Upsert an increment of documents into the latest predictions table.

    Increments may arrive out of order: an older document is counted but never replaces a newer one. An increment
    whose ``tag`` is already committed is skipped. The documents are scanned once, and only matching buckets are read.
    """
    if table.has(tag):
        return
    with_stats = documents.withColumns(
        {"first_scored_at": F.col("scored_at"), "times_scored": F.lit(1)}
    )
    incoming = checkpoint(_latest_per_record(with_stats))
    existing = table.read(among=incoming.select(*FIELDS))
    table.upsert(_latest_per_record(existing.unionByName(incoming)), tag)


def _latest_per_record(df: DataFrame) -> DataFrame:
    # The max struct has the latest timestamp (nulls sort lowest), with ties broken by the lowest ID.
    recency = F.struct(
        "scored_at",
        F.bitwise_not("prediction_id"),
        "prediction_id",
        "prediction_label",
        "probability",
    )
    aggregated = df.groupBy(*FIELDS).agg(
        F.max(recency).alias("latest"),
        F.min("first_scored_at").alias("first_scored_at"),
        F.sum("times_scored").alias("times_scored"),
    )
    latest_columns = (f"latest.{name}" for name in ("prediction_id", *SCORE_COLUMNS))
    return aggregated.select(
        *FIELDS, *latest_columns, "first_scored_at", "times_scored"
    )


def export_documents(store: DataFrame, path: str) -> None:
    """Export all documents as JSON Lines in the client-facing format, overwriting any previous export."""
    overwrite_writer(
        with_client_keys(store).select(to_json_line(to_client_document())), path
    ).text(path)
