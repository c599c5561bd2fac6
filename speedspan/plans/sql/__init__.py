"""Each plan's result stated plainly in DuckDB SQL, over views named like the input tables.

The statements make no concession to scale. They say what a plan must return, and the tests compare
the two.
"""

from pathlib import Path

_SQL_DIR = Path(__file__).parent
_SHARED_VIEWS_PATH = _SQL_DIR / "shared_views.sql"


def list_sql_plans() -> list[str]:
    """The names of the plans whose result SQL can state."""
    return sorted(
        file.stem for file in _SQL_DIR.glob("*.sql") if file != _SHARED_VIEWS_PATH
    )


def statement(plan: str) -> str:
    """The plan's statement, complete with the views that it builds on."""
    return with_shared_views((_SQL_DIR / f"{plan}.sql").read_text(encoding="utf-8"))


def with_shared_views(query: str) -> str:
    return f"{_SHARED_VIEWS_PATH.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"
