"""DuckDB SQL equivalents of the plans, for cross-checking results on a sample without Spark."""

import re
from functools import cache
from pathlib import Path


def has_statement(name: str) -> bool:
    """Return whether the named plan has a SQL equivalent."""
    return name in _load_sql_files()


def get_statement(name: str) -> str:
    """Return the named SQL query over the input tables, with its ``-- uses:`` dependencies prepended as CTEs."""
    *dependencies, _ = _resolve_dependencies(name)
    if not dependencies:
        return _load_sql_files()[name]
    ctes = ",\n".join(f"{dep} AS (\n{_load_sql_files()[dep]})" for dep in dependencies)
    return f"WITH {ctes}\nSELECT * FROM (\n{_load_sql_files()[name]})"


@cache
def _load_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text(encoding="utf-8")
        for path in Path(__file__).parent.glob("*/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    lines = re.findall(r"^-- uses: (.+)$", _load_sql_files()[name], re.MULTILINE)
    dependencies = [
        dep
        for line in lines
        for direct_dep in line.split(", ")
        for dep in _resolve_dependencies(direct_dep)
    ]
    return list(dict.fromkeys([*dependencies, name]))
