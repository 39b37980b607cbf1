"""Parsing of CSV lines with an unknown number of cells, which ``from_csv`` does not support."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid stack overflows on long cells.
_INSIDE_QUOTES = r'(?:[^"]++|"")*+'
_CELL_AFTER_COMMA = rf',((?:"{_INSIDE_QUOTES}"?)?[^,]*+)'
_QUOTED_CELL = rf'(?s)\A"({_INSIDE_QUOTES})"?(.*)'


def split_cells(line: Column) -> Column:
    """Split a CSV line into an array of unquoted cells.

    A cell that starts with a double quote is quoted up to the closing quote or the end of the line, and a doubled
    quote inside it is an escaped quote. A quote anywhere else is treated as a literal character.
    """
    raw_cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(_CELL_AFTER_COMMA), 1
    )
    return F.when(line.contains('"'), F.transform(raw_cells, _unquote_cell)).otherwise(
        F.split(line, ",")
    )


def _unquote_cell(cell: Column) -> Column:
    unescaped = F.replace(
        F.regexp_extract(cell, _QUOTED_CELL, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(cell, _QUOTED_CELL, 2)
    return F.when(cell.startswith('"'), F.concat(unescaped, suffix)).otherwise(cell)
