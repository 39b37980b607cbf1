"""Parse CSV lines into typed records and quarantine invalid lines."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.functions.labels import has_outcome
from cardiolake.functions.numbers import parse_number
from cardiolake.intake.lines import CsvBatch
from cardiolake.operators.layout import with_column_once
from cardiolake.schema import (
    CATEGORICAL_FIELDS,
    FIELDS,
    LINE_KEY,
    NUMERIC_FIELDS,
    RECORD_FIELDS,
    Field,
)


def parse_typed_lines(batch: CsvBatch) -> DataFrame:
    """Add the twelve typed fields to each data line, plus ``failed_field``, the first unparseable numeric field.

    Columns missing from a file use the field's default. Categorical values are left unchanged.
    """
    field_exprs = {
        field.name: _parse_field(field).alias(field.name) for field in RECORD_FIELDS
    }
    parsed = with_column_once(
        batch.data, "numbers", F.struct(*(field_exprs[name] for name in NUMERIC_FIELDS))
    )
    typed = parsed.select(
        *batch.data.columns,
        "numbers.*",
        *(field_exprs[name] for name in CATEGORICAL_FIELDS)
    )
    failures = (F.when(F.col(name).isNull(), name) for name in NUMERIC_FIELDS)
    return typed.withColumn("failed_field", F.coalesce(*failures))


def get_accepted_records(batch: CsvBatch) -> DataFrame:
    """Return the records whose numeric fields all parse. Value ranges are not validated."""
    return (
        parse_typed_lines(batch)
        .filter(F.col("failed_field").isNull())
        .select(*LINE_KEY, *FIELDS)
    )


def get_training_records(batch: CsvBatch) -> DataFrame:
    """Return accepted records with a known outcome, from files that have all twelve columns and need no defaults."""
    complete_lines = batch.data.filter("has_all_columns")
    return get_accepted_records(CsvBatch(batch.headers, complete_lines)).filter(
        has_outcome()
    )


def reject_columns(lines: DataFrame) -> list[Column | str]:
    """Return the columns that explain why a row from ``parse_typed_lines`` was rejected.

    The reason describes the first failing cell: ``missing``, ``blank`` or ``invalid``.
    """
    failed_field = F.col("failed_field")
    cell_index = F.coalesce(
        *(
            F.when(failed_field == name, F.col("column_of")[name])
            for name in NUMERIC_FIELDS
        )
    )
    raw_cell = F.get("cells", cell_index)
    reason = (
        F.when(raw_cell.isNull(), "missing")
        .when(F.trim(raw_cell) == "", "blank")
        .otherwise("invalid")
    )
    lineage_columns = ["file_path"] if "file_path" in lines.columns else []
    return [
        failed_field,
        reason.alias("reason"),
        raw_cell.alias("raw_cell"),
        "line_text",
        *lineage_columns,
    ]


def rejected_lines(batch: CsvBatch) -> DataFrame:
    """Return the rejected data lines with their ``reject_columns``."""
    rejects = parse_typed_lines(batch).filter(F.col("failed_field").isNotNull())
    return rejects.select(*LINE_KEY, *reject_columns(batch.data))


def quarantine_lines(batch: CsvBatch, path: str) -> DataFrame:
    """Append the rejected lines to a quarantine table, and return that table."""
    rejects = rejected_lines(batch)
    rejects.write.mode("append").parquet(path)
    return rejects.sparkSession.read.schema(rejects.schema).parquet(path)


def _get_cell(name: str) -> Column:
    return F.get("cells", F.col("column_of")[name])


def _parse_field(field: Field) -> Column:
    cell = _get_cell(field.name)
    value = cell if field.name in CATEGORICAL_FIELDS else parse_number(cell, field.kind)
    return F.when(F.col("column_of")[field.name].isNull(), field.default).otherwise(
        value
    )
