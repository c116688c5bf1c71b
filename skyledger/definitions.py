"""Unoptimized reference SQL that defines each job's expected output.

Each query is stored in the ``sql`` directory next to its job and is named after the job. Queries
target DuckDB, over views named after the tables, so results can be validated on a second engine.
"""

from importlib.resources import files

_PACKAGE = files(__package__)


def with_shared_ctes(query: str) -> str:
    """Prepend the CTEs shared by all reference queries to ``query``."""
    ctes = (_PACKAGE / "plans" / "blocks.sql").read_text("utf-8")
    return f"{ctes}SELECT * FROM (\n{query}\n)"


def load_sql_definitions() -> dict[str, str]:
    """Load the full reference query for each job that has one, keyed by job name."""
    return {
        path.name.removesuffix(".sql"): with_shared_ctes(path.read_text("utf-8"))
        for package in ("plans", "streaming", "models")
        for path in sorted(
            (_PACKAGE / package / "sql").iterdir(), key=lambda path: path.name
        )
    }
