"""Reference SQL definitions used to document and validate query results.

They target DuckDB views named after the input tables and are stored in the ``sql`` directories
next to the queries. A first line ``-- uses: a, b`` declares dependencies on other definitions.
"""

import re
from importlib import resources

_PACKAGES = ("evenhand.plans", "evenhand.streaming")


def get_sql_definition(name: str) -> str:
    """Return a self-contained SQL statement with its dependencies included as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _read_definition(cte_name)
        if uses_match := re.match(r"-- uses: (.*)", sql):
            for dependency in uses_match[1].split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, f"{cte_name} AS (\n{sql})")

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def has_sql_definition(name: str) -> bool:
    """Return whether a SQL definition exists.

    Results that depend on trained models or random sampling have none.
    """
    return any(file.is_file() for file in _candidates(name))


def _read_definition(name: str) -> str:
    for file in _candidates(name):
        if file.is_file():
            return file.read_text(encoding="utf-8")
    raise KeyError(f"There is no SQL definition of {name!r}")


def _candidates(name: str) -> list:
    return [resources.files(package) / "sql" / f"{name}.sql" for package in _PACKAGES]
