"""Reference SQL queries, in DuckDB's dialect, that define the expected output of the exact jobs.

The queries live in ``sql`` directories next to the jobs. They are written for readability and for
validating results on small tables, not for performance. ``$name`` inlines another query as a subquery.
"""

import re
from pathlib import Path

SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}


def load_sql(name: str) -> str:
    """Load the named query and expand it into a self-contained statement over the input tables."""
    return expand_sql_references(SQL_FILES[name].read_text(encoding="utf-8"))


def expand_sql_references(query: str) -> str:
    """Recursively replace each ``$name`` reference with the named query as a subquery."""
    return re.sub(r"\$([a-z_]+)", lambda match: f"(\n{load_sql(match[1])})", query)
