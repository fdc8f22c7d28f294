"""Load and render the SQL files stored alongside the queries."""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.rglob("*.sql")}


def list_statement_names() -> list[str]:
    """Return the sorted names of all SQL statements, including shared subqueries."""
    return sorted(_SQL_FILES)


def render_statement(name: str) -> str:
    """Render a statement as DuckDB SQL, expanding each ``${other}`` placeholder to a subquery."""
    template = _SQL_FILES[name].read_text()
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{render_statement(match[1])})", template
    )
