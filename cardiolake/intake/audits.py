"""Data quality audits for ingested CSV files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.numbers import DECIMAL_PATTERN, INTEGER_PATTERN
from cardiolake.intake.lines import CsvBatch, missing_columns
from cardiolake.intake.records import parse_typed_lines
from cardiolake.schema import SOURCE_NAMES

# Ordered from narrowest to widest: each type accepts every value that the preceding types accept.
INFERRED_TYPES = ("int", "bigint", "double", "string")


def audit_files(batch: CsvBatch) -> DataFrame:
    """Report each file's missing and extra columns, and its accepted, rejected and ragged line counts."""
    count_exprs = {
        "data_lines": F.count("*"),
        "accepted_lines": F.count_if(F.col("failed_field").isNull()),
        "rejected_lines": F.count("failed_field"),
        "ragged_lines": F.count_if(F.size("cells") != F.col("width")),
    }
    counts = (
        parse_typed_lines(batch)
        .groupBy("file_id")
        .agg(*(expr.alias(name) for name, expr in count_exprs.items()))
    )
    return batch.headers.join(counts, "file_id", "left").select(
        "file_id",
        missing_columns().alias("missing_columns"),
        F.filter("header", lambda cell: ~cell.isin(*SOURCE_NAMES)).alias(
            "extra_columns"
        ),
        *(F.coalesce(name, F.lit(0)).alias(name) for name in count_exprs),
    )


def infer_column_types(batch: CsvBatch) -> DataFrame:
    """Infer the narrowest type for each column of each file, and count its non-empty and null cells."""
    cell = F.nullif(F.get("cells", F.col("place")), F.lit(""))
    column_stats = (
        batch.data.select(
            "file_id",
            "cells",
            F.explode(F.sequence(F.lit(0), F.col("width") - 1)).alias("place"),
        )
        .withColumn("cell", cell)
        .groupBy("file_id", "place")
        .agg(
            F.max(_narrowest_type_index(F.col("cell"))).alias("type_no"),
            F.count("cell").alias("filled_cells"),
            F.count_if(F.col("cell").isNull()).alias("null_cells"),
        )
    )
    columns = batch.headers.select(
        "file_id", F.posexplode("header").alias("place", "column_name")
    )
    return columns.join(column_stats, ["file_id", "place"], "left").select(
        "file_id",
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        F.coalesce(
            F.get(F.lit(list(INFERRED_TYPES)), "type_no"), F.lit("string")
        ).alias("inferred_type"),
        *(
            F.coalesce(name, F.lit(0)).alias(name)
            for name in ("filled_cells", "null_cells")
        ),
    )


def _narrowest_type_index(cell: Column) -> Column:
    """Return the index of the first matching type in ``INFERRED_TYPES``. Space-padded integers count as doubles."""
    type_index = INFERRED_TYPES.index
    long_value = F.when(
        cell.rlike(INTEGER_PATTERN) & ~cell.contains(" "), cell.try_cast("bigint")
    )
    return (
        F.when(long_value.try_cast("int").isNotNull(), type_index("int"))
        .when(long_value.isNotNull(), type_index("bigint"))
        .when(cell.rlike(DECIMAL_PATTERN), type_index("double"))
        .when(cell.isNotNull(), type_index("string"))
    )
