"""Reference SQL that reproduces each named query's result in DuckDB, over the same tables.

A SQL file declares its dependencies in a line such as `-- uses: current_readings, seam_ratios`.
"""

import re
from pathlib import Path

_SQL_FILES = {path.stem: path for path in Path(__file__).parent.glob("*/*.sql")}


def sql_names() -> list[str]:
    """Return the sorted names of all SQL files, including intermediate steps shared between queries."""
    return sorted(_SQL_FILES)


def reference_sql(name: str) -> str:
    """Build a self-contained statement with the named SQL file and its transitive dependencies as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(cte_name: str) -> None:
        sql = _SQL_FILES[cte_name].read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                add_cte(dependency)
        ctes.setdefault(cte_name, sql)

    add_cte(name)
    cte_definitions = ",\n".join(
        f"{cte_name} AS MATERIALIZED (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {cte_definitions}\nSELECT * FROM {name}"
