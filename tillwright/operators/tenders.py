"""Build the payment sections of a report: each cashier's payments received and balance due.

Drawer subtotals are flagged by ``is_all``, so they never collide with a cashier whose name is ALL or null.
"""

from pyspark.sql import Column, DataFrame

from tillwright.functions.frames import union_all
from tillwright.functions.money import cast_money, total
from tillwright.functions.sql import array, exprs, literal, named_struct
from tillwright.operators import ledger
from tillwright.operators.conventions import (
    CURRENT_RULES,
    CURRENT_STYLE,
    CalculationRules,
    ReportStyle,
)
from tillwright.schemas import CASHIER, DRAWER_KEY

SUMMARY_LABEL = "SUMMARY:      ALL"


def roll_up_tenders(payments_by_method: DataFrame) -> DataFrame:
    """Sum payments per cashier and method, with a drawer subtotal for each method."""
    rollup_df = _aggregate_with_subtotals(
        payments_by_method, exprs(amount=total("pay_amt")), "method"
    )
    return rollup_df.select(*DRAWER_KEY, "is_all", "emp", "method", "amount")


def roll_up_payouts(
    payouts_by_cashier: DataFrame, rules: CalculationRules = CURRENT_RULES
) -> DataFrame:
    """Sum cash payouts per cashier as negative amounts, with a subtotal for each drawer."""
    rollup_df = _aggregate_with_subtotals(
        payouts_by_cashier, exprs(payout=f"-{total(rules.payout_column)}")
    )
    return rollup_df.select(*DRAWER_KEY, "is_all", "emp", "payout")


def compute_cashier_balance(
    payments: DataFrame, payouts: DataFrame, rules: CalculationRules = CURRENT_RULES
) -> DataFrame:
    """Compute the balance due per cashier and per drawer: cash net of payouts, plus card payments."""
    return _roll_up_cashier_entries(payments, payouts).select(
        *DRAWER_KEY, "is_all", "emp", *exprs(**_build_balance_exprs(rules))
    )


def build_payment_lines(
    payments: DataFrame,
    payouts: DataFrame,
    rules: CalculationRules = CURRENT_RULES,
    style: ReportStyle = CURRENT_STYLE,
) -> DataFrame:
    """Build the numbered tender lines for each cashier and each drawer subtotal."""
    rollup_df = _roll_up_cashier_entries(payments, payouts)
    return rollup_df.selectExpr(
        *DRAWER_KEY, "is_all", "emp", f"inline({_build_lines_expr(rules, style)})"
    )


def build_payment_sections(
    payments: DataFrame,
    payouts: DataFrame,
    rules: CalculationRules = CURRENT_RULES,
    style: ReportStyle = CURRENT_STYLE,
) -> DataFrame:
    """Build each drawer's numbered sections: one per cashier, sorted by name, then a summary if the drawer was shared."""
    cashiers_df = ledger.aggregate_entries(
        _build_tender_entries(payments, payouts), CASHIER
    ).repartition(*DRAWER_KEY)
    drawers_df = ledger.aggregate_entries(
        cashiers_df, cashiers=collect_cashiers(rules, style)
    )
    sections_df = drawers_df.selectExpr(
        *DRAWER_KEY, f"inline({build_sections_expr('cashiers', rules, style)})"
    )
    return sections_df.drop("lines")


def collect_cashiers(rules: CalculationRules, style: ReportStyle) -> str:
    """Build a SQL aggregate that collects a drawer's cashiers with payments or payouts, sorted by name, nulls last.

    The input entries must already be aggregated per cashier.
    """
    cashier = named_struct(
        anonymous="emp IS NULL",
        emp="emp",
        lines=_build_lines_expr(rules, style),
        total=_build_balance_exprs(rules)["total"],
    )
    return f"sort_array(collect_list(IF(gross IS NOT NULL OR line_amt IS NOT NULL, {cashier}, NULL)))"


def build_sections_expr(
    cashiers_expr: str, rules: CalculationRules, style: ReportStyle
) -> str:
    """Build SQL for a drawer's sections from the result of ``collect_cashiers`` and the drawer-level aggregates."""
    label = f"concat_ws('', {literal(style.cashier_prefix)}, cashier.emp)"
    cashier_section = named_struct(
        pos="i + 1",
        is_all="false",
        emp="cashier.emp",
        label=label,
        lines="cashier.lines",
        total="cashier.total",
    )
    summary_section = named_struct(
        pos=f"size({cashiers_expr}) + 1",
        is_all="true",
        emp="CAST(NULL AS STRING)",
        label=literal(SUMMARY_LABEL),
        lines=_build_lines_expr(rules, style),
        total=_build_balance_exprs(rules)["total"],
    )
    show_summary = f"size({cashiers_expr}) >= {1 if style.always_summary else 2}"
    return f"concat(transform({cashiers_expr}, (cashier, i) -> {cashier_section}), IF({show_summary}, array({summary_section}), array()))"


def _build_balance_exprs(rules: CalculationRules) -> dict[str, str]:
    payout_col = rules.payout_column
    net_cash = f"coalesce(cash, 0) - coalesce({payout_col}, 0)"
    return {
        "sales_cash": f"IF({payout_col} IS NOT NULL, coalesce(cash, 0), NULL)",
        "payout": f"-{payout_col}",
        "net_cash": cast_money(net_cash),
        "debit": "debit",
        "credit": "credit",
        "total": cast_money(f"{net_cash} + coalesce(debit, 0) + coalesce(credit, 0)"),
    }


def _build_lines_expr(rules: CalculationRules, style: ReportStyle) -> str:
    balance = _build_balance_exprs(rules)
    has_payout = f"{rules.payout_column} IS NOT NULL"
    # Each tuple is (label, amount, display condition). The line with an empty label is a horizontal separator.
    line_specs = [
        ("Sales Cash", balance["sales_cash"], has_payout),
        ("Pay Out", balance["payout"], has_payout),
        ("", cast_money("NULL"), has_payout),
        (
            "Net Cash",
            balance["net_cash"],
            "true" if style.show_zero_net_cash else f"{balance['net_cash']} <> 0",
        ),
        ("Net Debit", "debit", "debit IS NOT NULL"),
        ("Net Credit", "credit", "credit IS NOT NULL"),
    ]
    visible_lines = array(
        f"IF({condition}, {named_struct(label=literal(label), amount=amount)}, NULL)"
        for label, amount, condition in line_specs
    )
    numbered_line = named_struct(pos="i + 1", label="line.label", amount="line.amount")
    return f"transform(array_compact({visible_lines}), (line, i) -> {numbered_line})"


def _build_tender_entries(payments: DataFrame, payouts: DataFrame) -> DataFrame:
    return union_all(
        [ledger.build_payment_entries(payments), ledger.build_payout_entries(payouts)]
    )


def _roll_up_cashier_entries(payments: DataFrame, payouts: DataFrame) -> DataFrame:
    entries_df = _build_tender_entries(payments, payouts)
    return _aggregate_with_subtotals(
        entries_df, ledger.build_measure_aggregates(entries_df)
    )


def _aggregate_with_subtotals(
    df: DataFrame, measures: list[Column], *extra_group_cols: str
) -> DataFrame:
    grouping_sets = [[*CASHIER, *extra_group_cols], [*DRAWER_KEY, *extra_group_cols]]
    return df.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        *exprs(is_all="grouping(emp) = 1"), *measures
    )
