"""Load the reference SQL, stored next to the queries, that defines their expected results.

The statements use the DuckDB dialect and refer to the input tables by name. They favour readability
over performance and share no code with the library. A ``{{name}}`` placeholder includes
``name.sql`` as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)\}\}")


def has_statement(name: str) -> bool:
    """Return whether a SQL statement with this name exists."""
    return name in _SQL_FILES


def load_statement(name: str) -> str:
    """Load the named statement as a self-contained query with its includes expanded."""
    return expand_includes(_SQL_FILES[name].read_text(encoding="utf-8"))


def expand_includes(sql: str) -> str:
    """Recursively replace each ``{{name}}`` placeholder with that statement as a subquery."""
    return _INCLUDE_PATTERN.sub(lambda match: f"(\n{load_statement(match[1])})", sql)
