"""Build a ledger of additive entries from the till tables.

Each table is partially aggregated before any shuffle, so even a high-volume drawer produces one entry per input
split. Entries from all tables are then unioned and aggregated, which avoids joining the tables to each other.
A measure is null in entries from other tables, and remains null after aggregation if no row contributed to it.
This lets reports distinguish an unused tender from one that sums to zero.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from tillwright.functions.frames import union_all
from tillwright.functions.money import cast_money
from tillwright.functions.sql import exprs, named_struct, sum_where
from tillwright.operators.selection import filter_drawer_rows
from tillwright.operators.staging import StagingTables
from tillwright.schemas import ACTION_CODES, CASHIER, DRAWER_KEY
from tillwright.sources.inputs import Tills

ACTION_MEASURES = tuple(
    f"{action}_{measure}" for action in ACTION_CODES for measure in ("count", "amount")
)
COUNT_MEASURES = ("num_txn", "action_rows", *ACTION_MEASURES[::2])
TENDERS = {"cash": "Cash", "debit": "Debit", "credit": "Credit", "coupon": "Coupon"}
AMOUNT_MEASURES = (
    "gross",
    *TENDERS,
    "payment_discount",
    "line_amt",
    "pay_total",
    "tax1",
    "tax2",
    *ACTION_MEASURES[1::2],
)


class _Measure(NamedTuple):
    """A SQL expression to sum, with an optional filter condition."""

    value: str
    where: str | None = None


_PAYMENT_MEASURES = {
    "gross": _Measure("coalesce(pay_amt, 0)"),
    **{
        name: _Measure("coalesce(pay_amt, 0)", f"method = '{method}'")
        for name, method in TENDERS.items()
    },
}
_PAYOUT_MEASURES = {
    name: _Measure(f"coalesce({name}, 0)") for name in ("line_amt", "pay_total")
}


def build_till_ledger(
    tills: Tills, group_cols: Sequence[str] = CASHIER, with_opening: bool = True
) -> DataFrame:
    """Union the entries of all four till tables, per cashier or, if only drawer figures are needed, per drawer."""
    return union_all(
        [
            build_payment_entries(tills.payments, group_cols),
            build_payout_entries(tills.payouts, group_cols),
            build_invoice_entries(tills.invoices, group_cols, with_opening),
            build_action_entries(tills.action_log, group_cols),
        ]
    )


def build_staged_ledger(staging: StagingTables) -> DataFrame:
    """Build ledger entries from the staging tables. They aggregate to the same totals as the raw till rows."""
    return union_all(
        [
            _project_measures(staging.payments_by_method, _PAYMENT_MEASURES),
            staging.gross_sales.select(*DRAWER_KEY, "payment_discount"),
            _project_measures(staging.payouts_by_cashier, _PAYOUT_MEASURES),
            staging.invoice_stats.select(*DRAWER_KEY, "num_txn", "tax1", "tax2"),
            staging.first_cashier.select(
                *DRAWER_KEY, *exprs(opening=opening("first_time", "emp"))
            ),
            _project_measures(
                staging.action_stats, _build_action_measures(items="affected_items")
            ),
        ]
    )


def build_payment_entries(
    payments: DataFrame, group_cols: Sequence[str] = CASHIER
) -> DataFrame:
    """Aggregate payments into ``gross``, the four tender totals and ``payment_discount``."""
    return _aggregate_measures(
        payments,
        group_cols,
        _PAYMENT_MEASURES | {"payment_discount": _Measure("payment_discount")},
    )


def build_payout_entries(
    payouts: DataFrame, group_cols: Sequence[str] = CASHIER
) -> DataFrame:
    """Aggregate payouts into ``line_amt`` and ``pay_total``."""
    return _aggregate_measures(payouts, group_cols, _PAYOUT_MEASURES)


def build_action_entries(
    action_log: DataFrame, group_cols: Sequence[str] = CASHIER
) -> DataFrame:
    """Aggregate the action log into ``action_rows`` plus a count and amount for each of the four known actions."""
    return _aggregate_measures(
        action_log, group_cols, _build_action_measures(items="1")
    )


def build_invoice_entries(
    invoices: DataFrame, group_cols: Sequence[str] = CASHIER, with_opening: bool = False
) -> DataFrame:
    """Aggregate invoices into ``num_txn``, both tax totals and, optionally, the ``opening`` sale.

    To find the opening sale, invoices are aggregated per cashier first: the minimum time alone can use hash
    aggregation, whereas the minimum of time and cashier together would require sorting every invoice.
    """
    aggs = {"num_txn": "count(*)", "tax1": "sum(tax1)", "tax2": "sum(tax2)"}
    if not with_opening:
        return filter_drawer_rows(invoices).groupBy(*group_cols).agg(*exprs(**aggs))
    cashier_totals = (
        filter_drawer_rows(invoices)
        .groupBy(*CASHIER)
        .agg(*exprs(**aggs, opening=opening("min(invoice_time)", "emp")))
    )
    return (
        cashier_totals
        if "emp" in group_cols
        else aggregate_entries(cashier_totals, group_cols)
    )


def aggregate_entries(
    entries: DataFrame, group_cols: Sequence[str] = DRAWER_KEY, **extra_aggs: str
) -> DataFrame:
    """Aggregate entries to one row per group, including any ``extra_aggs``. The result is also a ledger."""
    return entries.groupBy(*group_cols).agg(
        *build_measure_aggregates(entries), *exprs(**extra_aggs)
    )


def build_measure_aggregates(entries: DataFrame) -> list[Column]:
    """Return an aggregate expression for each measure column present in ``entries``."""
    aggs = {
        **{name: f"sum({name})" for name in COUNT_MEASURES},
        **{name: cast_money(f"sum({name})") for name in AMOUNT_MEASURES},
        "opening": "min(opening)",
    }
    return exprs(**{name: aggs[name] for name in entries.columns if name in aggs})


def opening(time: str, emp: str) -> str:
    """Build a sort key whose minimum is the opening sale, ordering by time and then by cashier with nulls last."""
    return f"IF({time} IS NOT NULL, {named_struct(time=time, anonymous=f'{emp} IS NULL', emp=emp)}, NULL)"


def _build_action_measures(items: str) -> dict[str, _Measure]:
    measures = {"action_rows": _Measure(items)}
    for action, code in ACTION_CODES.items():
        measures[f"{action}_count"] = _Measure(items, f"action_code = '{code}'")
        measures[f"{action}_amount"] = _Measure(
            "affected_amt", f"action_code = '{code}'"
        )
    return measures


def _aggregate_measures(
    df: DataFrame, group_cols: Sequence[str], measures: dict[str, _Measure]
) -> DataFrame:
    return (
        filter_drawer_rows(df)
        .groupBy(*group_cols)
        .agg(
            *exprs(**{name: sum_where(*measure) for name, measure in measures.items()})
        )
    )


def _project_measures(df: DataFrame, measures: dict[str, _Measure]) -> DataFrame:
    measure_exprs = {
        name: f"IF({condition or 'true'}, {value}, NULL)"
        for name, (value, condition) in measures.items()
    }
    return df.select(*CASHIER, *exprs(**measure_exprs))
