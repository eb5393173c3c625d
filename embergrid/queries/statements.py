"""DuckDB SQL stored alongside the queries, which defines their expected results independently of Spark."""

import re
from functools import cache
from pathlib import Path


def has_sql(name: str) -> bool:
    return name in _load_statements()


def expected_sql(name: str) -> str:
    """Build the DuckDB query `name`, including the dependencies on its `-- uses:` line as CTEs.

    An entry `step=other` on that line overrides `step` with the statement `other` throughout the query.
    """
    overrides = dict(
        entry.split("=") for entry in _parse_dependencies(name) if "=" in entry
    )
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        if cte_name not in ctes:
            statement_name = overrides.get(cte_name, cte_name)
            for dependency in _parse_dependencies(statement_name):
                add_cte(dependency.partition("=")[0])
            ctes[cte_name] = (
                f"{cte_name} AS MATERIALIZED (\n{_load_statements()[statement_name]})"
            )

    add_cte(name)
    return "WITH " + ",\n".join(ctes.values()) + f"\nSELECT * FROM {name}"


def _parse_dependencies(name: str) -> list[str]:
    match = re.search(r"^-- uses: (.*)$", _load_statements()[name], re.MULTILINE)
    return match[1].split(", ") if match else []


@cache
def _load_statements() -> dict[str, str]:
    return {
        path.stem: path.read_text("utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }
