"""Aggregate rows into nested maps keyed by the values of successive columns.

Each ``group`` produces one nested map, which must be small enough to fit in a single row. Rows are deduplicated by
key before collection, keeping the last row, and rows with a null key are dropped.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwright.functions.sql import exprs, identifier


def nest_by(
    rows: DataFrame,
    group: Sequence[str],
    keys: Sequence[str],
    order: Sequence[str],
    name: str = "tree",
) -> DataFrame:
    """Return one row per group, with a nested map over ``keys`` in column ``name`` and its leaf count in ``leaves``.

    Each leaf holds the remaining columns of the last row by ``order``, or the value of the last key if no
    columns remain.
    """
    value_cols = _get_remaining_columns(rows, group, keys, order)
    leaf_expr = _build_struct_expr(value_cols) if value_cols else identifier(keys[-1])
    return _nest(rows, group, keys, order, leaf_expr, name)


def nest_to_scalar(
    rows: DataFrame,
    group: Sequence[str],
    keys: Sequence[str],
    order: Sequence[str],
    name: str = "tree",
) -> DataFrame:
    """Nest rows like ``nest_by``, but if no columns remain, use the last key as the leaf instead of as a map level."""
    if _get_remaining_columns(rows, group, keys, order):
        return nest_by(rows, group, keys, order, name)
    if len(keys) < 2:
        raise ValueError("A tree of plain values needs at least two keys")
    return _nest(rows, group, keys[:-1], order, identifier(keys[-1]), name)


def _nest(
    rows: DataFrame,
    group: Sequence[str],
    keys: Sequence[str],
    order: Sequence[str],
    leaf_expr: str,
    name: str,
) -> DataFrame:
    group_cols = [identifier(column) for column in (*group, *keys)]
    valid_rows = rows.where(
        " AND ".join(f"{identifier(key)} IS NOT NULL" for key in keys)
    )
    # Break ties on the leaf value so that the result is deterministic regardless of partitioning.
    last_leaf = f"max(named_struct('place', {_build_struct_expr(order)}, 'leaf', {leaf_expr})).leaf"
    nested = valid_rows.groupBy(*group_cols).agg(*exprs(_node=last_leaf, _leaves="1L"))
    for _ in keys:
        map_expr = f"map_from_entries(collect_list(struct({group_cols.pop()}, _node)))"
        nested = nested.groupBy(*group_cols).agg(
            *exprs(_node=map_expr, _leaves="sum(_leaves)")
        )
    return nested.withColumnsRenamed({"_node": name, "_leaves": "leaves"})


def _get_remaining_columns(rows: DataFrame, *excluded: Sequence[str]) -> list[str]:
    return [
        column
        for column in rows.columns
        if not any(column in columns for columns in excluded)
    ]


def _build_struct_expr(columns: Sequence[str]) -> str:
    return f"struct({', '.join(map(identifier, columns))})"
