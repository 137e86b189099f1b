"""Compute the daily cash drawer summary, its variants and its individual metrics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwright.functions.dates import format_time_of_day
from tillwright.functions.frames import union_all
from tillwright.functions.money import average_money, cast_money
from tillwright.functions.sql import exprs
from tillwright.operators import ledger
from tillwright.operators.conventions import CURRENT_RULES, CalculationRules
from tillwright.operators.selection import filter_drawer_rows
from tillwright.schemas import DRAWER_KEY
from tillwright.sources.inputs import Tills

TILL_TOTALS = ("ext_net_sales", "ext_tax1", "ext_tax2", "ext_total_sales")
_OPENING_FIGURES = {
    "first_emp": "opening.emp",
    "start_time": format_time_of_day("opening.time"),
}


def build_summary_exprs(rules: CalculationRules = CURRENT_RULES) -> dict[str, str]:
    """Map each summary column to a SQL expression over a drawer's aggregated ledger entries."""
    measures = {
        name: f"coalesce({name}, 0)"
        for name in (*ledger.COUNT_MEASURES, *ledger.AMOUNT_MEASURES)
    }
    payout = measures[rules.payout_column]
    cash_and_cards = f"{measures['cash']} + {measures['debit']} + {measures['credit']}"
    retail = cast_money(
        measures["gross"]
        if rules.coupons_are_sales
        else f"{measures['gross']} - {measures['coupon']}"
    )
    rounding = (
        measures["payment_discount"]
        if rules.rounding_as_recorded
        else f"-{measures['payment_discount']}"
    )
    action_exprs = {name: measures[name] for name in ledger.ACTION_MEASURES}
    if rules.reverse_refunds:
        action_exprs["refund_amount"] = f"-{measures['refund_amount']}"
    return {
        **_OPENING_FIGURES,
        "num_txn": measures["num_txn"],
        "retail_sales": retail,
        "coupon": measures["coupon"],
        "five_cent_round": rounding,
        "tax1": measures["tax1"],
        "tax2": measures["tax2"],
        "net_sales": cast_money(
            f"{retail} + {rounding} - {measures['tax1']} - {measures['tax2']}"
        ),
        "avg_txn_amt": average_money(retail, "num_txn"),
        "cash_amount": measures["cash"],
        "debit_amount": measures["debit"],
        "credit_amount": measures["credit"],
        "charge_amount": cast_money("0"),
        "total_payment": (
            cast_money(cash_and_cards)
            if rules.cash_and_cards_only
            else measures["gross"]
        ),
        "payout": payout if rules.positive_payouts else f"-{payout}",
        "cash_in_drawer": cast_money(f"{measures['cash']} - {payout}"),
        "total_in_drawer": cast_money(f"{cash_and_cards} - {payout}"),
        **action_exprs,
    }


def summarize(
    entries: DataFrame,
    rules: CalculationRules = CURRENT_RULES,
    only: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ledger entries to one row per drawer, with all summary columns or those listed in ``only``."""
    columns = build_summary_exprs(rules)
    return ledger.aggregate_entries(entries).select(
        *DRAWER_KEY, *exprs(**{name: columns[name] for name in only or columns})
    )


def drawer_summary(
    tills: Tills, rules: CalculationRules = CURRENT_RULES, only: Sequence[str] = ()
) -> DataFrame:
    """Summarize sales, taxes, tenders, payouts and operator actions for every drawer found in any till table."""
    with_opening = not only or any(name in _OPENING_FIGURES for name in only)
    return summarize(
        ledger.build_till_ledger(tills, DRAWER_KEY, with_opening), rules, only
    )


def compute_drawer_amounts(tills: Tills) -> DataFrame:
    """Compute the summary without the opening cashier and start time, which saves a shuffle."""
    return drawer_summary(
        tills,
        only=[name for name in build_summary_exprs() if name not in _OPENING_FIGURES],
    )


def compare_rules(
    tills: Tills, rules: CalculationRules, amount_cols: Sequence[str]
) -> DataFrame:
    """Compute the given amounts under ``rules``. ``<amount>_gap`` is each amount minus its value under the current rules."""
    alternative_exprs = {name: build_summary_exprs(rules)[name] for name in amount_cols}
    current_exprs = build_summary_exprs()
    diff_exprs = {
        f"{name}_gap": cast_money(
            f"({alternative_exprs[name]}) - ({current_exprs[name]})"
        )
        for name in amount_cols
    }
    drawers_df = ledger.aggregate_entries(
        ledger.build_till_ledger(tills, DRAWER_KEY, with_opening=False)
    )
    return drawers_df.select(*DRAWER_KEY, *exprs(**alternative_exprs, **diff_exprs))


def get_closing_totals(sales_totals: DataFrame) -> DataFrame:
    """Return the latest till counters for each drawer. All values come from the same record, including nulls."""
    latest_reading = exprs(closing=f"max_by(struct({', '.join(TILL_TOTALS)}), seq)")
    return (
        filter_drawer_rows(sales_totals)
        .groupBy(*DRAWER_KEY)
        .agg(*latest_reading)
        .select(*DRAWER_KEY, "closing.*")
    )


def attach_sales_totals(summary: DataFrame, sales_totals: DataFrame) -> DataFrame:
    """Left-join the till's reported closing totals to the summary; null for drawers that reported none."""
    return summary.join(get_closing_totals(sales_totals), list(DRAWER_KEY), "left")


def cash_rounding(
    payments: DataFrame, rules: CalculationRules = CURRENT_RULES
) -> DataFrame:
    """Compute each drawer's gain or loss from rounding cash to five cents."""
    return summarize(
        ledger.build_payment_entries(payments, DRAWER_KEY), rules, ["five_cent_round"]
    )


def retail_sales(
    payments: DataFrame, rules: CalculationRules = CURRENT_RULES
) -> DataFrame:
    """Compute each drawer's coupon total and tax-inclusive retail sales, which exclude coupons by default."""
    return summarize(
        ledger.build_payment_entries(payments, DRAWER_KEY),
        rules,
        ["coupon", "retail_sales"],
    )


def tender_totals(
    payments: DataFrame, rules: CalculationRules = CURRENT_RULES
) -> DataFrame:
    """Compute each drawer's cash, debit, credit and total payment. Tills accept no charges, so that amount is 0."""
    tender_cols = [
        "cash_amount",
        "debit_amount",
        "credit_amount",
        "charge_amount",
        "total_payment",
    ]
    return summarize(
        ledger.build_payment_entries(payments, DRAWER_KEY), rules, tender_cols
    )


def net_sales(
    payments: DataFrame, invoices: DataFrame, rules: CalculationRules = CURRENT_RULES
) -> DataFrame:
    """Compute each drawer's net sales: retail sales adjusted for cash rounding, minus both taxes."""
    entries_df = union_all(
        [
            ledger.build_payment_entries(payments, DRAWER_KEY),
            ledger.build_invoice_entries(invoices, DRAWER_KEY),
        ]
    )
    return summarize(
        entries_df,
        rules,
        ["retail_sales", "five_cent_round", "tax1", "tax2", "net_sales"],
    )


def compute_average_ticket(
    payments: DataFrame, invoices: DataFrame, rules: CalculationRules = CURRENT_RULES
) -> DataFrame:
    """Compute each drawer's average retail sales per invoice; null if it has no invoices."""
    entries_df = union_all(
        [
            ledger.build_payment_entries(payments, DRAWER_KEY),
            ledger.build_invoice_entries(invoices, DRAWER_KEY),
        ]
    )
    return summarize(entries_df, rules, ["retail_sales", "num_txn", "avg_txn_amt"])


def compute_drawer_balance(
    payments: DataFrame, payouts: DataFrame, rules: CalculationRules = CURRENT_RULES
) -> DataFrame:
    """Compute each drawer's expected closing balance: cash minus payouts, with and without card payments."""
    entries_df = union_all(
        [
            ledger.build_payment_entries(payments, DRAWER_KEY),
            ledger.build_payout_entries(payouts, DRAWER_KEY),
        ]
    )
    return summarize(entries_df, rules, ["payout", "cash_in_drawer", "total_in_drawer"])


def compute_action_totals(
    action_log: DataFrame, rules: CalculationRules = CURRENT_RULES
) -> DataFrame:
    """Compute the count and amount of deletes, refunds, voids and discounts per drawer."""
    return summarize(
        ledger.build_action_entries(action_log, DRAWER_KEY),
        rules,
        ledger.ACTION_MEASURES,
    )
