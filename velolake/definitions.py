"""Reference implementations of the queries in DuckDB SQL.

Each package keeps these statements in its ``sql`` directory, one file per query. They favour
clear correctness over speed, and the tests compare the Spark results against them.
"""

import re
from pathlib import Path

_PACKAGE_DIR = Path(__file__).parent
_SHARED_SQL_DIR = _PACKAGE_DIR / "plans" / "sql" / "shared"


def sql_definitions() -> dict[str, str]:
    """Return self-contained SQL by query name; it reads views named after the input tables."""
    files = sorted(_PACKAGE_DIR.glob("*/sql/*.sql"))
    return {file.stem: with_shared_ctes(file.read_text()) for file in files}


def with_shared_ctes(statement: str) -> str:
    """Prepend the shared CTEs that ``statement`` depends on, such as ``station_hours``."""
    ctes: dict[str, str] = {}

    def collect_ctes(sql: str) -> None:
        for name in re.findall(r"\b(?:FROM|JOIN)\s+(\w+)", sql):
            file = _SHARED_SQL_DIR / f"{name}.sql"
            if name not in ctes and file.exists():
                collect_ctes(text := file.read_text())
                ctes[name] = text

    collect_ctes(statement)
    if not ctes:
        return statement
    clauses = ",\n".join(f"{name} AS (\n{text})" for name, text in ctes.items())
    return f"WITH {clauses}\nSELECT * FROM (\n{statement})"
