"""Reference SQL defining each job's expected output, for validation with DuckDB on the landing tables."""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path

_TABLE_NAME = re.compile(r"\b(?:FROM|JOIN)\s+(\w+)")


@cache
def sql_files() -> dict[str, str]:
    """Return the contents of every `.sql` file in this package, keyed by file stem."""
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.rglob("*.sql")
    }


def load_expected_sql(name: str) -> str:
    """Build a self-contained query for `name`, including the SQL files it references as CTEs in dependency order."""
    sql_by_name, ctes = sql_files(), {}

    def add_cte(cte_name: str) -> None:
        for table in _TABLE_NAME.findall(sql_by_name[cte_name]):
            if table in sql_by_name and table not in ctes:
                add_cte(table)
        ctes[cte_name] = sql_by_name[cte_name]

    add_cte(name)
    definitions = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in ctes.items()
    )
    return f"WITH {definitions}\nSELECT * FROM {name}"
