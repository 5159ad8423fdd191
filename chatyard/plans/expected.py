"""Independent DuckDB reference queries for the jobs' expected results.

A job's query is stored as ``<job>.sql`` in the job's package. It reads each extract through a view
of the same name, and can use the shared CTEs and macros in ``definitions/``.
"""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib.resources import files
from pathlib import Path

# In dependency order: a CTE can only reference those listed before it.
_DEFINITIONS = (
    "judged_responses",
    "pulled_chats",
    "delivered_chats",
    "table_chats",
    "drifted_rows",
    "current_chats",
    "current_messages",
    "first_exchanges",
)


def has_expected_sql(job: Callable) -> bool:
    """Return whether the job has a reference query. Approximate and ML jobs do not."""
    return _get_sql_path(job).is_file()


def expected_sql(job: Callable) -> str:
    """Return a self-contained reference query for the job with its default parameters."""
    return with_definitions(_get_sql_path(job).read_text())


def with_definitions(query: str) -> str:
    """Prepend the CTEs that a query depends on and expand all macros."""
    ctes: list[str] = []
    for name in reversed(_DEFINITIONS):
        if re.search(rf"\b{name}\b", " ".join([query, *ctes])):
            ctes.insert(0, f"{name} AS (\n{_read_definition(name)})")
    if ctes:
        query = f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{query})"
    return _expand_macros(query)


def _expand_macros(query: str) -> str:
    """Expand each ``{name argument}`` macro, substituting the argument for ``$value``."""
    return re.sub(
        r"\{([a-z_]+) ([\w.]+)\}",
        lambda match: _read_definition(match[1]).replace("$value", match[2]),
        query,
    )


def _read_definition(name: str) -> str:
    return (files(__package__) / "definitions" / f"{name}.sql").read_text()


def _get_sql_path(job: Callable) -> Path:
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")
