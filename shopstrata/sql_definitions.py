"""Reference implementations of each job in plain DuckDB SQL.

The statements live in ``sql`` folders next to the code. They are written for clarity, not for scale, and the tests
compare every job with its statement. A statement may select from any other by its file name.
"""

from __future__ import annotations

import re
from functools import cache
from importlib import resources

_PACKAGES = ("shopstrata.operators", "shopstrata.plans", "shopstrata.streaming")


@cache
def _load_statements() -> dict[str, str]:
    files = (
        file
        for package in _PACKAGES
        for file in (resources.files(package) / "sql").iterdir()
    )
    return {
        file.name.removesuffix(".sql"): file.read_text("utf-8")
        for file in files
        if file.name.endswith(".sql")
    }


def has_definition(name: str) -> bool:
    return name in _load_statements()


def _resolve_dependencies(name: str) -> list[str]:
    """Return the transitive dependencies of statement ``name`` in topological order."""
    direct_deps = filter(
        has_definition, re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", _load_statements()[name])
    )
    return list(
        dict.fromkeys(
            dep
            for source in direct_deps
            for dep in (*_resolve_dependencies(source), source)
        )
    )


def build_query(name: str) -> str:
    """Build a single query over the input tables for the named statement, with its dependencies as CTEs."""
    ctes = ",\n".join(
        f"{cte} AS (\n{_load_statements()[cte]})"
        for cte in (*_resolve_dependencies(name), name)
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
