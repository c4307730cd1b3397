"""Load the reference SQL definitions that tests use to validate job results."""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

_SHARED_SQL_DIR = Path(__file__).parent / "sources" / "sql"


def load_sql_definition(job: Callable) -> str | None:
    """Return the DuckDB reference query for ``job``, or None if it has none.

    The query is read from the ``sql`` directory next to the job's module. Each ``{{name}}`` placeholder expands to the
    subquery in ``name.sql``, resolved from the same directory or, for shared subqueries, from ``sources/sql``.
    """
    path = Path(inspect.getfile(job)).parent / "sql" / f"{job.__name__}.sql"
    return _expand_sql_template(path) if path.exists() else None


def _expand_sql_template(path: Path) -> str:
    def expand_placeholder(placeholder: re.Match) -> str:
        local_path = path.with_stem(placeholder[1])
        return f"(\n{_expand_sql_template(local_path if local_path.exists() else _SHARED_SQL_DIR / local_path.name)})"

    return re.sub(
        r"\{\{(\w+)\}\}", expand_placeholder, path.read_text(encoding="utf-8")
    )
