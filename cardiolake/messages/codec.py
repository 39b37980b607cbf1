"""Serialisation of records to and from JSON payloads."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardiolake.functions import strict_json
from cardiolake.functions.numbers import finite_or_null
from cardiolake.functions.strict_json import CORRUPT_RECORD_COLUMN, STRING_MARKER
from cardiolake.operators.layout import with_column_once
from cardiolake.schema import CATEGORICAL_FIELDS, FIELDS, FIELD_TYPES


def encode_record_payload() -> Column:
    """Encode a row's twelve fields as a UTF-8 JSON object, including null fields."""
    return F.to_json(F.struct(*FIELDS), {"ignoreNullFields": "false"}).cast("binary")


def decode_messages(messages: DataFrame, fields: Sequence[str] = FIELDS) -> DataFrame:
    """Parse ``fields`` from each ``payload`` and add them with a ``readable`` flag and a ``mistyped_fields`` array.

    A payload is readable if it is exactly one UTF-8 JSON object; otherwise its fields are null. Duplicate keys resolve
    to the last value. A numeric field that is not a JSON number of its declared type is mistyped and decodes to null
    without affecting other fields. A categorical value that is not a JSON string decodes to its JSON text.

    Nearly all payloads match the schema and are parsed once. The rest are reparsed with numbers as strings, to
    distinguish a type mismatch from malformed JSON or to preserve the raw text of a number in a categorical field.
    """
    numeric_fields = [name for name in fields if name not in CATEGORICAL_FIELDS]
    typed = F.col("_typed")
    raw_numbers = F.col("_as_sent")
    readable = F.col("readable")
    text = F.col("payload").cast("string")
    parsed = with_column_once(messages, "_typed", _parse_typed(text, fields))
    parsed = with_column_once(
        parsed,
        "_as_sent",
        _parse_with_string_markers(typed[CORRUPT_RECORD_COLUMN], numeric_fields),
    )
    categorical_fields = [name for name in fields if name in CATEGORICAL_FIELDS]
    if categorical_fields:
        parsed = with_column_once(
            parsed,
            "_spelled",
            _parse_with_quoted_numbers(text, typed, categorical_fields),
        )
    flagged = parsed.withColumn(
        "readable", typed.isNotNull() & raw_numbers[CORRUPT_RECORD_COLUMN].isNull()
    ).withColumns(
        {
            f"_mistyped_{name}": readable & _is_mistyped(name, typed, raw_numbers)
            for name in numeric_fields
        }
    )

    mistyped_flags = {name: F.col(f"_mistyped_{name}") for name in numeric_fields}
    mistyped_names = F.array_compact(
        F.array(*(F.when(flag, name) for name, flag in mistyped_flags.items()))
    )
    decoded = {
        name: F.when(readable & ~flag, typed[name])
        for name, flag in mistyped_flags.items()
    }
    decoded |= {
        name: F.when(readable, _resolve_category(name, typed, F.col("_spelled")))
        for name in categorical_fields
    }
    values = (decoded[name].alias(name) for name in fields)
    return flagged.select(
        *messages.columns,
        readable,
        mistyped_names.cast("array<string>").alias("mistyped_fields"),
        *values,
    )


def _parse_typed(text: Column, fields: Sequence[str]) -> Column:
    checked_text = F.when(
        F.is_valid_utf8(text) & strict_json.has_no_trailing_content(text), text
    )
    return strict_json.parse_object(
        checked_text, {name: FIELD_TYPES[name] for name in fields}
    )


def _parse_with_string_markers(text: Column, fields: Sequence[str]) -> Column:
    return strict_json.parse_object(
        strict_json.mark_strings(text),
        {STRING_MARKER + name: "string" for name in fields},
    )


def _may_be_number(category: Column) -> Column:
    """Check whether the value starts like a number reformatted by Spark: a digit, a minus sign or a quote (infinity)."""
    return category.between('"', ":")


def _parse_with_quoted_numbers(
    text: Column, typed: Column, categorical_fields: Sequence[str]
) -> Column:
    needs_reparse = reduce(
        or_, (_may_be_number(typed[name]) for name in categorical_fields)
    )
    quoted = F.when(needs_reparse, strict_json.quote_numbers(text))
    return strict_json.parse_object(quoted, dict.fromkeys(categorical_fields, "string"))


def _resolve_category(name: str, typed: Column, raw_categories: Column) -> Column:
    return F.when(_may_be_number(typed[name]), raw_categories[name]).otherwise(
        typed[name]
    )


def _is_mistyped(name: str, typed: Column, raw_numbers: Column) -> Column:
    """Check whether a numeric field was sent as a string or another value invalid for its type. Never null."""
    text = raw_numbers[STRING_MARKER + name]
    type_mismatch = text.isNotNull() & (
        text.startswith(STRING_MARKER) | text.try_cast(FIELD_TYPES[name]).isNull()
    )
    if FIELD_TYPES[name] == "double":
        # A number that overflows a double is parsed as infinity.
        return type_mismatch | (
            typed[name].isNotNull() & finite_or_null(typed[name]).isNull()
        )
    return type_mismatch
