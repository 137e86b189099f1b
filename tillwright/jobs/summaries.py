"""Jobs that write the drawer summary and refresh it incrementally as till rows arrive."""

from datetime import date, datetime

from pyspark.sql import DataFrame

from tillwright.functions.frames import union_all
from tillwright.functions.money import cast_money
from tillwright.functions.sql import exprs, literal
from tillwright.jobs.extraction import StagingArea
from tillwright.operators import ledger
from tillwright.operators.conventions import CURRENT_RULES, CalculationRules
from tillwright.operators.selection import Scope, select_drawers
from tillwright.operators.summary import (
    attach_sales_totals,
    build_summary_exprs,
    summarize,
)
from tillwright.schemas import DRAWER_KEY
from tillwright.session import checkpointed
from tillwright.sources.arrivals import IncrementalSource
from tillwright.sources.inputs import InputTables
from tillwright.sources.table import Table


def write_drawer_summary(
    inputs: InputTables,
    output: str,
    store: str | None = None,
    day: date | str | None = None,
    ws: str | None = None,
    *,
    rules: CalculationRules = CURRENT_RULES,
    staging: str | None = None,
    till_totals: bool = False,
) -> Table:
    """Overwrite ``drawer_summary`` with the summary of the selected drawers (all by default).

    The summary is computed from the till rows, or from the staging tables if a ``staging`` folder is given.
    ``till_totals`` adds the closing counters reported by the tills.
    """
    if staging is None:
        entries_df = ledger.build_till_ledger(inputs.tills(), DRAWER_KEY)
    else:
        entries_df = ledger.build_staged_ledger(
            StagingArea(inputs.spark, staging).read()
        )
    summary_df = summarize(entries_df, rules)
    if till_totals:
        summary_df = attach_sales_totals(summary_df, inputs.read("sales_totals"))
    table = Table(inputs.spark, f"{output}/drawer_summary", DRAWER_KEY)
    table.replace(select_drawers(summary_df, store, day, ws))
    return table


def refresh_drawer_summary(
    inputs: InputTables, output: str, until: datetime | None = None
) -> Table:
    """Merge unprocessed till rows into ``current_summary``, optionally only those loaded before ``until``.

    Only new files are read and only affected drawers are upserted: each existing row is converted back to a ledger
    entry and aggregated with the new entries. The bookmark of processed files is committed in the same write, so
    every row is counted exactly once, even if it arrives late or out of order.
    """
    table = Table(inputs.spark, f"{output}/current_summary", DRAWER_KEY)
    source = IncrementalSource(
        inputs, f"{output}/checkpoints/current_summary", table.bookmark(), until
    )
    entries_df = ledger.build_till_ledger(source.tills(), DRAWER_KEY)
    if table.exists():
        entries_df = checkpointed(entries_df)
        stored_df = _to_ledger_entries(
            Scope(entries_df.select(*DRAWER_KEY)).keep(table.read())
        )
        entries_df = union_all(
            [
                entries_df,
                (
                    stored_df.select(*DRAWER_KEY, "stored_net_sales")
                    if source.starts_over
                    else stored_df
                ),
            ]
        )
    else:
        entries_df = entries_df.select("*", *exprs(stored_net_sales=cast_money("NULL")))
    audit_cols = {
        "first_time": "opening.time",
        "change": "IF(previous_net_sales IS NULL, 'inserted', 'updated')",
        "previous_net_sales": "previous_net_sales",
        "refresh": literal(source.bookmark),
    }
    updates_df = ledger.aggregate_entries(
        entries_df, previous_net_sales="max(stored_net_sales)"
    )
    table.merge(
        updates_df.select(*DRAWER_KEY, *exprs(**build_summary_exprs(), **audit_cols)),
        bookmark=source.bookmark,
    )
    return table


def latest_changes(current_summary: Table) -> DataFrame:
    """Return the current summary, marking drawers unaffected by the latest refresh as ``kept``."""
    df = current_summary.read()
    in_latest_refresh = f"refresh = {literal(current_summary.bookmark())}"
    overrides = {
        "change": f"IF({in_latest_refresh}, change, 'kept')",
        "previous_net_sales": f"IF({in_latest_refresh}, previous_net_sales, net_sales)",
    }
    return df.select(*exprs(**{name: overrides.get(name, name) for name in df.columns}))


def _to_ledger_entries(summary_df: DataFrame) -> DataFrame:
    measures = exprs(
        gross="total_payment",
        cash="cash_amount",
        debit="debit_amount",
        credit="credit_amount",
        payment_discount="-five_cent_round",
        line_amt="-payout",
        opening=ledger.opening("first_time", "first_emp"),
        stored_net_sales="net_sales",
    )
    return summary_df.select(
        *DRAWER_KEY,
        "coupon",
        "num_txn",
        "tax1",
        "tax2",
        *ledger.ACTION_MEASURES,
        *measures,
    )
