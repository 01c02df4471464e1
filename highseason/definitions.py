"""Reference SQL queries that define each job's expected output under default settings.

The queries are stored in the `sql` directory next to the jobs and are named after them. They run on
DuckDB against views named after the input tables, and tests compare job outputs with their results.
A `{{name}}` placeholder inlines another query as a subquery.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/**/*.sql")}


def has_sql_definition(name: str) -> bool:
    return name in _SQL_FILES


def load_sql_definition(name: str) -> str:
    """Load a SQL query, recursively expanding its placeholders into subqueries."""
    template = _SQL_FILES[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda match: f"(\n{load_sql_definition(match[1])})", template
    )
