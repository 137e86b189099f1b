"""Convert between numeric values and display strings in DataFrames with nested schemas."""

from collections.abc import Callable, Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DecimalType,
    LongType,
    MapType,
    StringType,
    StructType,
)

from tillwright.functions.dates import format_timestamp
from tillwright.functions.money import format_money, parse_money
from tillwright.functions.sql import identifier, literal, named_struct
from tillwright.operators.conventions import CURRENT_STYLE, ReportStyle

# Takes a value's SQL expression, data type and dotted field path; returns the replacement expression.
ValueTransform = Callable[[str, DataType, str], str]


def format_amounts(df: DataFrame) -> DataFrame:
    """Format all decimals like ``-1,234.50``, including those in structs, arrays and maps. Nulls are preserved."""
    return _transform_nested_values(
        df,
        lambda expr, dtype, _: (
            format_money(expr) if isinstance(dtype, DecimalType) else expr
        ),
    )


def parse_amounts(df: DataFrame, paths: Collection[str]) -> DataFrame:
    """Parse the strings at ``paths``, such as ``payment.lines.amount``, into amounts. Invalid strings become 0."""
    unmatched_paths = set(paths)

    def parse_value(expr: str, dtype: DataType, path: str) -> str:
        if path not in paths or not isinstance(dtype, StringType):
            return expr
        unmatched_paths.discard(path)
        return f"IF({expr} IS NULL, NULL, {parse_money(expr)})"

    result = _transform_nested_values(df, parse_value)
    if unmatched_paths:
        raise ValueError(f"No text at {', '.join(sorted(unmatched_paths))}")
    return result


def format_dates(
    df: DataFrame, style: ReportStyle = CURRENT_STYLE, print_column: str = "print_text"
) -> DataFrame:
    """Add the business date as ``date_text`` and the print time as ``print_column``, formatted using ``style``."""
    return df.withColumns(
        {
            "date_text": F.expr(f"date_format(dt, {literal(style.date_pattern)})"),
            print_column: F.expr(format_timestamp("print_at", style.time_pattern)),
        }
    )


def format_documents(
    documents: DataFrame, style: ReportStyle = CURRENT_STYLE
) -> DataFrame:
    """Format report amounts and dates as strings for printing, and fill the separator line with dashes."""

    def format_value(expr: str, dtype: DataType, path: str) -> str:
        if path == "payment.lines.amount":
            return f"coalesce({format_money(expr)}, '{'-' * style.rule_dashes}')"
        if isinstance(dtype, DecimalType):
            return format_money(expr)
        if (
            style.counts_with_decimals
            and isinstance(dtype, LongType)
            and path.endswith("count")
        ):
            return f"concat({expr}, '.00')"
        return expr

    return format_dates(
        _transform_nested_values(documents, format_value),
        style,
        print_column="print_at",
    )


def _transform_nested_values(df: DataFrame, transform: ValueTransform) -> DataFrame:
    """Apply ``transform`` to each leaf using built-in expressions. The schema is traversed once, at planning time."""
    columns = ((identifier(column.name), column) for column in df.schema)
    return df.selectExpr(
        *(
            f"{_build_transform_expr(name, column.dataType, column.name, transform)} AS {name}"
            for name, column in columns
        )
    )


def _build_transform_expr(
    expr: str, dtype: DataType, path: str, transform: ValueTransform
) -> str:
    if isinstance(dtype, StructType):
        before = {field.name: f"{expr}.{identifier(field.name)}" for field in dtype}
        after = {
            name: _build_transform_expr(
                before[name], dtype[name].dataType, f"{path}.{name}", transform
            )
            for name in before
        }
        return (
            expr
            if after == before
            else f"IF({expr} IS NULL, NULL, {named_struct(after)})"
        )
    if isinstance(dtype, ArrayType):
        item_expr = _build_transform_expr("item", dtype.elementType, path, transform)
        return (
            expr if item_expr == "item" else f"transform({expr}, item -> {item_expr})"
        )
    if isinstance(dtype, MapType):
        item_expr = _build_transform_expr("item", dtype.valueType, path, transform)
        return (
            expr
            if item_expr == "item"
            else f"transform_values({expr}, (name, item) -> {item_expr})"
        )
    return transform(expr, dtype, path)
