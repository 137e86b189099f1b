"""Current-state tables. They accept arbitrarily late data, so their state never expires.

Each is an order-independent aggregation with partial aggregation before the shuffle, so a skewed key costs no more
than any other.
"""

from pyspark.sql import DataFrame

from tillwright.analytics.invoices import EARLIEST_RECORD, INVOICE_VALUE_COLUMNS
from tillwright.functions.frames import broadcast_if_small, union_all
from tillwright.functions.sql import exprs, sum_where
from tillwright.operators.ledger import TENDERS
from tillwright.operators.selection import filter_drawer_rows
from tillwright.operators.staging import extract_store_settings
from tillwright.operators.summary import build_summary_exprs
from tillwright.schemas import DRAWER_KEY
from tillwright.session import checkpointed
from tillwright.sources.inputs import InputTables
from tillwright.sources.table import Table
from tillwright.streaming.runner import (
    AppendStream,
    ChangeSet,
    IncrementalMergeStream,
    UpsertStream,
    run_streams,
)

_BALANCE_COLUMNS = (
    "cash_amount",
    "debit_amount",
    "credit_amount",
    "payout",
    "cash_in_drawer",
    "total_in_drawer",
)


def stream_drawer_balances(inputs: InputTables, output: str) -> Table:
    """Update ``drawer_balances`` with cash and card totals per drawer, using the same formulas as the summary."""
    transactions_df = filter_drawer_rows(
        union_all([inputs.stream("payments"), inputs.stream("payouts")])
    )
    tender_aggs = {
        name: sum_where("pay_amt", f"method = '{TENDERS[name]}'")
        for name in ("cash", "debit", "credit")
    }
    drawers_df = transactions_df.groupBy(*DRAWER_KEY).agg(
        *exprs(
            rows_seen="count(*)",
            last_loaded_at="max(loaded_at)",
            **tender_aggs,
            line_amt="sum(line_amt)",
        )
    )

    def build_changes(updated_df: DataFrame) -> ChangeSet:
        balance_exprs = {
            name: expr
            for name, expr in build_summary_exprs().items()
            if name in _BALANCE_COLUMNS
        }
        return ChangeSet(
            updated_df.select(
                *DRAWER_KEY, "rows_seen", "last_loaded_at", *exprs(**balance_exprs)
            )
        )

    stream = UpsertStream(
        drawers_df, output, "drawer_balances", DRAWER_KEY, build_changes
    )
    run_streams(stream, input_bytes=inputs.size("payments", "payouts"))
    return stream.table


def stream_store_settings(inputs: InputTables, output: str) -> Table:
    """Update ``current_settings`` with the latest value (highest ``seq``) of each printed store setting."""
    versions_df = extract_store_settings(inputs.stream("store_params")).replace(
        "STANDARD_TC1", "COMP_HOMEPAGE", "name"
    )
    key = ["store", "name"]
    settings_df = versions_df.groupBy(*key).agg(
        *exprs(latest="max(struct(seq, value))", versions="count(*)")
    )

    def build_changes(updated_df: DataFrame) -> ChangeSet:
        return ChangeSet(
            updated_df.select(*key, "latest.value", "latest.seq", "versions")
        )

    stream = UpsertStream(settings_df, output, "current_settings", key, build_changes)
    run_streams(stream, input_bytes=inputs.size("store_params"))
    return stream.table


def stream_first_invoices(inputs: InputTables, output: str) -> Table:
    """Deduplicate invoices into ``first_invoices`` and quarantine rows without an invoice number.

    The record with the earliest load time is kept even if it is read later, which ``dropDuplicates`` would not
    guarantee. New rows are compared with the target table, since streaming state would hold a second copy of every
    invoice ever seen.
    """
    invoices_df = inputs.stream("invoices")
    key = ["store", "invoice_no"]
    value_columns = [*INVOICE_VALUE_COLUMNS, "loaded_at"]

    def deduplicate(df: DataFrame) -> DataFrame:
        return (
            df.groupBy(*key)
            .agg(*exprs(first=EARLIEST_RECORD))
            .select(*key, *(f"first.{name}" for name in value_columns))
        )

    def build_changes(batch_df: DataFrame) -> ChangeSet:
        if not stream.table.exists():
            return ChangeSet(deduplicate(batch_df))
        # A duplicate may have a different date from the existing record, so search all partitions.
        batch_keys_df = broadcast_if_small(
            batch_df.select(*key).distinct(), batch_df.count()
        )
        existing_df = checkpointed(
            stream.table.read().join(batch_keys_df, key, "left_semi")
        )
        return ChangeSet(
            deduplicate(existing_df.unionByName(batch_df.select(*key, *value_columns))),
            covering=existing_df,
        )

    stream = IncrementalMergeStream(
        invoices_df.where("invoice_no IS NOT NULL"),
        output,
        "first_invoices",
        key,
        build_changes,
    )
    quarantine_stream = AppendStream(
        invoices_df.where("invoice_no IS NULL"),
        output,
        "quarantine/unnumbered_invoices",
    )
    run_streams(stream, quarantine_stream, input_bytes=inputs.size("invoices"))
    return stream.table
