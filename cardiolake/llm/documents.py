"""Document keys, and helpers for joining per-document results back to the source rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.operators.layout import broadcast_if_small
from cardiolake.sources.scratch import checkpoint

MAX_BROADCAST_KEYS = 500_000


def readable_text() -> Column:
    """Return the ``text`` column as valid UTF-8, with nulls replaced by empty strings."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def document_key() -> Column:
    """Build a composite key that identifies a document even if its id is null or duplicated.

    Rows with the same id and text share a key. Keys sort by id, nulls last, and then by text digest.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("unnumbered"),
        F.col("doc_id").cast("long").alias("doc_id"),
        F.unhex(F.md5(readable_text())).alias("digest"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``key`` and ``text`` for every row."""
    return docs.select(document_key().alias("key"), readable_text().alias("text"))


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``key`` and nest all input columns in a ``row`` struct to avoid column name collisions."""
    return docs.select(document_key().alias("key"), F.struct("*").alias("row"))


def prepare_lookup(df: DataFrame) -> DataFrame:
    """Checkpoint a narrow DataFrame as the lookup side of a join: broadcast if its row count is small, else shuffled.

    Checkpointing lets the join read both sides directly from their shuffles. Adaptive query execution needs this
    plan shape to split a skewed key on the other side across multiple tasks.
    """
    return broadcast_if_small(checkpoint(df), MAX_BROADCAST_KEYS)


def exclude_documents(docs: DataFrame, exclusions: DataFrame) -> DataFrame:
    """Drop rows whose document key appears in the ``key`` column of ``exclusions``, preserving all columns."""
    return (
        select_keyed_rows(docs)
        .join(prepare_lookup(exclusions.select("key")), "key", "left_anti")
        .select("row.*")
    )
