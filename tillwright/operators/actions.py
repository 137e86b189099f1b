"""Build the operator actions section of a report: deletes, refunds, voids and discounts, with signs as logged."""

from pyspark.sql import DataFrame

from tillwright.functions.money import cast_money
from tillwright.functions.sql import array, exprs, literal, is_in, named_struct
from tillwright.operators import ledger
from tillwright.schemas import ACTION_CODES, CASHIER

# Loss prevention monitors sale reversals, which include both refunds and voids.
IS_REVERSAL = is_in("action_code", (ACTION_CODES["refund"], ACTION_CODES["void"]))

# Labels for each operator's eight report lines, in print order.
ACTION_LABELS = {
    "delete_count": "Delete Items",
    "delete_amount": "Delete Amt",
    "refund_count": "Refund Items",
    "refund_amount": "Refund Amt",
    "void_count": "Void Items",
    "void_amount": "Void Amt",
    "discount_count": "Disc Txns",
    "discount_amount": "Disc Amt",
}


def action_matrix(action_log: DataFrame) -> DataFrame:
    """Pivot the four action counts and amounts to one row per operator. Operators with only unknown codes get zeros."""
    zero_filled = {name: f"coalesce({name}, 0)" for name in ledger.ACTION_MEASURES}
    return ledger.build_action_entries(action_log).select(
        *CASHIER, *exprs(**zero_filled)
    )


def action_lines(action_log: DataFrame) -> DataFrame:
    """Return eight numbered lines per operator, each with either a count or an amount."""
    return ledger.build_action_entries(action_log).selectExpr(
        *CASHIER, f"inline({_build_action_lines('')})"
    )


def collect_operator_blocks() -> str:
    """Build a SQL aggregate that collects a drawer's per-cashier totals into one block per operator.

    Blocks are sorted by operator name, with nulls last.
    """
    operator = named_struct(
        anonymous="emp IS NULL", emp="emp", **{name: name for name in ACTION_LABELS}
    )
    operators = (
        f"sort_array(collect_list(IF(action_rows IS NOT NULL, {operator}, NULL)))"
    )
    return f"transform({operators}, operator -> {named_struct(emp='operator.emp', lines=_build_action_lines('operator.'))})"


def _build_action_lines(prefix: str) -> str:
    lines = []
    for pos, (measure, label) in enumerate(ACTION_LABELS.items(), start=1):
        value = f"coalesce({prefix}{measure}, 0)"
        count, amount = (
            (value, cast_money("NULL"))
            if measure in ledger.COUNT_MEASURES
            else ("CAST(NULL AS BIGINT)", value)
        )
        lines.append(
            named_struct(pos=str(pos), label=literal(label), count=count, amount=amount)
        )
    return array(lines)
