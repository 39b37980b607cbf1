"""Reference queries in plain SQL (DuckDB dialect), used as readable specifications that tests compare against.

Each statement is stored in the ``sql`` directory next to its query. ``{{name}}`` includes the named statement.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def has_plain_sql(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def load_plain_sql(name: str) -> str:
    """Load the named SQL statement, recursively expanding placeholders into subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_plain_sql(match[1])})", template
    )
