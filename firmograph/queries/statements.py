"""Loader for the DuckDB statements in the ``sql`` folder, each named after its result.

A statement can reference others as tables by declaring them in a ``-- uses: a, b`` comment.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def exists(name: str) -> bool:
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def own_sql(name: str) -> str:
    """Read a statement's SQL file without expanding its dependencies."""
    return (_SQL_FOLDER / f"{name}.sql").read_text(encoding="utf-8")


def resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    direct_deps = re.findall(
        r"\w+", " ".join(re.findall(r"^-- uses:(.*)", own_sql(name), re.MULTILINE))
    )
    return list(
        dict.fromkeys(
            dep
            for direct_dep in direct_deps
            for dep in (*resolve_dependencies(direct_dep), direct_dep)
        )
    )


def build_full_sql(name: str) -> str:
    """Build a query that reads only source tables by including all dependencies as CTEs."""
    ctes = (
        f"{cte_name} AS MATERIALIZED (\n{own_sql(cte_name)})"
        for cte_name in (*resolve_dependencies(name), name)
    )
    return "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM {name}"
