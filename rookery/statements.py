"""Reference DuckDB statements that define the expected query results.

Each ``.sql`` file is stored next to the code it specifies, and the tests compare their results.
A ``${name}`` placeholder expands to the statement in ``name.sql``, in parentheses.
"""

import re
from functools import cache
from pathlib import Path


def list_statement_names(*folders: Path) -> set[str]:
    """Return the names of the statements in this package and in ``folders``."""
    return set(_find_statement_paths(folders))


def statement(name: str, *folders: Path) -> str:
    """Load the statement ``name`` from this package or ``folders`` and expand its placeholders."""
    sql = _find_statement_paths(folders)[name].read_text(encoding="utf-8")
    return re.sub(
        r"\$\{(\w+)\}", lambda match: f"(\n{statement(match[1], *folders)})", sql
    )


@cache
def _find_statement_paths(folders: tuple[Path, ...]) -> dict[str, Path]:
    return {
        path.stem: path
        for folder in (Path(__file__).parent, *folders)
        for path in folder.rglob("*.sql")
    }
