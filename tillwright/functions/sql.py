"""Helpers for building Spark SQL expression strings and passing them to the DataFrame API."""

from collections.abc import Iterable, Mapping
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(**columns: str) -> list[Column]:
    """Build aliased columns for ``select`` or ``agg``, e.g. ``exprs(gross="sum(pay_amt)")``."""
    return [expr(f"{sql} AS {identifier(name)}") for name, sql in columns.items()]


def identifier(name: str) -> str:
    """Quote a column or field name so that it can contain any character."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str | date) -> str:
    """Render a string, date or naive datetime as a SQL literal."""
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
        + "'"
    )


def is_in(value: str, choices: Iterable[str | date]) -> str:
    """Build an ``IN`` predicate that tests ``value`` against the given literals."""
    return f"{value} IN ({', '.join(map(literal, choices))})"


def case_when_label(conditions: Mapping[str, str], otherwise: str | None = None) -> str:
    """Build a ``CASE`` expression that returns the label of the first true condition, else ``otherwise`` or null."""
    when_clauses = " ".join(
        f"WHEN {condition} THEN {literal(name)}"
        for name, condition in conditions.items()
    )
    return f"CASE {when_clauses} ELSE {'NULL' if otherwise is None else literal(otherwise)} END"


def sum_where(value: str, where: str | None = None) -> str:
    """Sum a value over a group, optionally filtered by ``where``. Return null if there are no non-null values."""
    return f"sum({value})" if where is None else f"sum({value}) FILTER (WHERE {where})"


def named_struct(fields: Mapping[str, str] | None = None, /, **more: str) -> str:
    """Build a struct with the given fields, in order."""
    pairs = (
        f"{literal(name)}, {sql}" for name, sql in {**(fields or {}), **more}.items()
    )
    return f"named_struct({', '.join(pairs)})"


def array(items: Iterable[str]) -> str:
    """Build an array of the given expressions."""
    return f"array({', '.join(items)})"
