"""Reference definitions of the jobs in DuckDB SQL.

Each job has a file of the same name in the adjacent ``sql`` directory. It is a straightforward,
unoptimized query for the job's result with default settings, over views named after the input tables.
The jobs never run this SQL. It serves as documentation and provides the expected results in tests.
"""

from __future__ import annotations

from pathlib import Path

_PACKAGE = Path(__file__).parent


def list_sql_definitions() -> dict[str, Path]:
    return {path.stem: path for path in sorted(_PACKAGE.glob("*/sql/*.sql"))}


def with_shared_views(query: str) -> str:
    """Prepend the views in ``shared_views.sql``, such as current rows and run windows, to a query."""
    views = (_PACKAGE / "shared_views.sql").read_text(encoding="utf-8")
    return f"{views}SELECT * FROM (\n{query}\n)"


def load_definition_sql(name: str) -> str:
    """Return the named reference query, including the shared views."""
    return with_shared_views(list_sql_definitions()[name].read_text(encoding="utf-8"))
