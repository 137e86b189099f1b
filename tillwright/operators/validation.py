"""Check till rows for missing or invalid values that would break a staging load."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from tillwright.functions.frames import union_all
from tillwright.functions.money import total
from tillwright.functions.sql import exprs, case_when_label, literal, is_in
from tillwright.schemas import ACTION_CODES, AMOUNT_COLUMNS

# Error conditions for each table, in evaluation order. Empty strings do not count as missing.
_COMMON_ERROR_CONDITIONS = {"no_ws": "ws IS NULL", "no_emp": "emp IS NULL"}
_TABLE_ERROR_CONDITIONS = {
    "payments": {"no_amount": "pay_amt IS NULL", "no_method": "method IS NULL"},
    "payouts": {"no_amount": "line_amt IS NULL"},
    "invoices": {"no_time": "invoice_time IS NULL"},
    "action_log": {
        "no_amount": "affected_amt IS NULL",
        "unknown_action": f"({is_in('action_code', ACTION_CODES.values())}) IS NOT TRUE",
    },
}


def with_validation_result(df: DataFrame, table_name: str) -> DataFrame:
    """Add ``verdict`` to each row of the named till table: its first failed check, or ``ok``."""
    return df.select(
        "*",
        *exprs(
            verdict=case_when_label(
                _COMMON_ERROR_CONDITIONS | _TABLE_ERROR_CONDITIONS[table_name],
                otherwise="ok",
            )
        ),
    )


def summarize_validation_results(
    validated_tables: Mapping[str, DataFrame],
) -> DataFrame:
    """Compute the row count and total amount per table, store and verdict from validated tables keyed by name."""
    combined_df = union_all(
        df.select(
            "store",
            "verdict",
            *exprs(source=literal(name), amount=AMOUNT_COLUMNS[name]),
        )
        for name, df in validated_tables.items()
    )
    return combined_df.groupBy("source", "store", "verdict").agg(
        *exprs(row_count="count(*)", amount=total("amount"))
    )
