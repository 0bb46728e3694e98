"""Reference SQL queries that define each job's expected output, stored as ``sql/<job>.sql`` next to its code.

The queries use the DuckDB dialect and refer to a data folder's tables by name. They favor clarity over performance:
tests compare each job's output with its query, and the jobs themselves never run them. A query can reference
another by file name, including the shared queries in ``model/sql``.
"""

import re
from collections.abc import Iterable, Mapping
from pathlib import Path

_PACKAGE = Path(__file__).parent
_SHARED = _PACKAGE / "model" / "sql"


def load_specifications(root: Path = _PACKAGE) -> dict[str, str]:
    """Load the queries under ``root``, keyed by job name, with their dependencies inlined as CTEs."""
    job_queries = _read(path for path in root.rglob("*.sql") if path.parent != _SHARED)
    queries = {**_read(_SHARED.glob("*.sql")), **job_queries}
    return {
        name: _with_dependency_ctes(query, queries)
        for name, query in job_queries.items()
    }


def _read(paths: Iterable[Path]) -> dict[str, str]:
    return {path.stem: path.read_text(encoding="utf-8") for path in sorted(paths)}


def _with_dependency_ctes(query: str, queries: Mapping[str, str]) -> str:
    ctes = ",\n".join(
        f"{name} AS (\n{queries[name]})"
        for name in dict.fromkeys(_resolve_dependencies(query, queries))
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{query})" if ctes else query


def _resolve_dependencies(query: str, queries: Mapping[str, str]) -> list[str]:
    """Return the names of the query's transitive dependencies in topological order."""
    references = (
        name
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", query)
        if name in queries
    )
    return [
        dependency
        for name in references
        for dependency in (*_resolve_dependencies(queries[name], queries), name)
    ]
