"""Strict JSON parsing and serialization built on Spark's lenient ``from_json`` and ``to_json``."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

CORRUPT_RECORD_COLUMN = "_fault"
STRING_MARKER = " "

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": CORRUPT_RECORD_COLUMN,
}
_SPACE = r" \t\r\n"
_UNICODE_LINE_BREAKS = "\N{NEXT LINE}\N{LINE SEPARATOR}\N{PARAGRAPH SEPARATOR}"


def has_no_trailing_content(text: Column) -> Column:
    """Check that only whitespace follows the leading JSON object, since ``from_json`` ignores trailing content.

    If the object spans the whole string, removing the last non-whitespace character makes it invalid. This second
    parse is only needed in the rare case that content follows the first closing brace.
    """
    after_brace = F.get(F.split(text, r"\}", 2), 1)
    truncated = F.regexp_replace(text, rf"[^{_SPACE}][{_SPACE}]*+\z", "")
    return F.when(
        after_brace.rlike(f"[^{_SPACE}]"), F.json_object_keys(truncated).isNull()
    ).otherwise(True)


def parse_object(text: Column, field_types: Mapping[str, str]) -> Column:
    """Parse JSON into a struct of the given fields plus ``CORRUPT_RECORD_COLUMN``. Null or blank input returns null.

    ``CORRUPT_RECORD_COLUMN`` holds the raw text if it is not a JSON object or a value does not match its type, and is
    null otherwise.
    """
    fields_ddl = "".join(
        f"`{name}` {data_type}, " for name, data_type in field_types.items()
    )
    return F.from_json(
        text, f"{fields_ddl}{CORRUPT_RECORD_COLUMN} string", _STRICT_JSON_OPTIONS
    )


def mark_strings(text: Column) -> Column:
    """Prefix every JSON key and string value with ``STRING_MARKER``.

    This distinguishes ``63`` from ``"63"`` when both are parsed as strings. The marker is whitespace, so the extra
    one inserted after a closing quote does not affect whether the JSON is valid.
    """
    return F.replace(text, F.lit('"'), F.lit('"' + STRING_MARKER))


def quote_numbers(text: Column) -> Column:
    """Convert every JSON number to a string, preserving its original formatting."""
    return F.regexp_replace(
        text, r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"0-9-])*+)(-?[0-9][0-9.eE+-]*+)', '$1"$2"'
    )


def to_json_line(record: Column) -> Column:
    """Serialize a struct as a single-line JSON object, including null fields."""
    text = F.to_json(record, {"ignoreNullFields": "false"})
    for character in _UNICODE_LINE_BREAKS:
        text = F.replace(text, F.lit(character), F.lit(f"\\u{ord(character):04x}"))
    return text
