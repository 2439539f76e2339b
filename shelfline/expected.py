"""Reference SQL for validating report and job results against DuckDB.

A function's reference query is stored in ``sql/<function name>.sql`` next to its module. It reads the
stored tables and feeds by name and assumes the function's default parameters. It can include another
query as a subquery with ``{{package/name}}``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)/(\w+)\}\}")


def expected_sql(function: Callable) -> str | None:
    """Return the reference query for ``function``, or ``None`` if it has no SQL equivalent."""
    path = Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"
    return _read(path) if path.exists() else None


def expand_includes(sql: str) -> str:
    """Replace each ``{{package/name}}`` in ``sql`` with the referenced query, in parentheses."""
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{_read(_PACKAGE_DIR / match[1] / 'sql' / f'{match[2]}.sql')})",
        sql,
    )


def _read(path: Path) -> str:
    return expand_includes(path.read_text(encoding="utf-8"))
