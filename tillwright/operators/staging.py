"""Aggregate till rows into the nightly staging tables for reporting. Sums over all-null values remain null."""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillwright.functions.dates import format_time_of_day
from tillwright.functions.money import cast_money
from tillwright.functions.sql import exprs, case_when_label, is_in
from tillwright.operators.conventions import PRINTED_SETTINGS
from tillwright.operators.headers import select_settings
from tillwright.operators.selection import filter_drawer_rows
from tillwright.schemas import ACTION_CODES, CASHIER, DRAWER_KEY
from tillwright.session import checkpointed
from tillwright.sources.inputs import Tills


class StagingTables(NamedTuple):
    """The eight staging tables."""

    store_settings: DataFrame
    payments_by_method: DataFrame
    payouts_by_cashier: DataFrame
    gross_sales: DataFrame
    invoice_stats: DataFrame
    first_cashier: DataFrame
    action_stats: DataFrame
    coupon_totals: DataFrame


class TillAggregates(NamedTuple):
    """Till aggregates at the coarsest grain that supports all staging tables. Can be pushed down to a store's database."""

    takings: DataFrame
    payouts: DataFrame
    sales: DataFrame
    openings: DataFrame
    actions: DataFrame


def till_totals(tills: Tills) -> TillAggregates:
    """Pre-aggregate the given till tables."""
    return TillAggregates(
        takings=_sums(
            tills.payments,
            (*CASHIER, "method"),
            pay_amt="pay_amt",
            payment_discount="payment_discount",
        ),
        payouts=payouts_by_cashier(tills.payouts),
        sales=_aggregate_sales(tills.invoices),
        openings=_get_opening_invoices(tills.invoices),
        actions=_aggregate_actions(tills.action_log),
    )


def stage_totals(aggregates: TillAggregates, store_params: DataFrame) -> StagingTables:
    """Build all eight staging tables from pre-aggregated data. Three of them read ``aggregates.takings``."""
    return StagingTables(
        store_settings=extract_store_settings(store_params),
        payments_by_method=aggregates.takings.drop("payment_discount"),
        payouts_by_cashier=aggregates.payouts,
        gross_sales=gross_sales(aggregates.takings),
        invoice_stats=_with_start_time(aggregates.sales),
        first_cashier=_with_chosen_flag(aggregates.openings),
        action_stats=_with_action_name(aggregates.actions),
        coupon_totals=coupon_totals(aggregates.takings),
    )


def build_staging_tables(tills: Tills, store_params: DataFrame) -> StagingTables:
    """Build all eight staging tables from the till tables, scanning the payments only once."""
    aggregates = till_totals(tills)
    return stage_totals(
        aggregates._replace(takings=checkpointed(aggregates.takings)), store_params
    )


def extract_store_settings(store_params: DataFrame) -> DataFrame:
    """Return every value that a store has sent for any of the ten printed settings."""
    return select_settings(store_params).where(is_in("name", PRINTED_SETTINGS))


def payments_by_method(payments: DataFrame) -> DataFrame:
    """Sum payments per drawer, cashier and method."""
    return _sums(payments, (*CASHIER, "method"), pay_amt="pay_amt")


def gross_sales(payments: DataFrame) -> DataFrame:
    """Sum payments across all methods, and the recorded cash rounding, per drawer."""
    return _sums(
        payments, DRAWER_KEY, gross="pay_amt", payment_discount="payment_discount"
    )


def coupon_totals(payments: DataFrame) -> DataFrame:
    """Sum coupon payments per drawer, omitting drawers without any."""
    return _sums(payments.where("method = 'Coupon'"), DRAWER_KEY, coupon="pay_amt")


def payouts_by_cashier(payouts: DataFrame) -> DataFrame:
    """Sum cash payouts per drawer and cashier, both by line amount and by the voucher total repeated on each line."""
    return _sums(payouts, CASHIER, line_amt="line_amt", pay_total="pay_total")


def invoice_stats(invoices: DataFrame) -> DataFrame:
    """Compute the transaction count, first transaction time and both tax totals per drawer."""
    return _with_start_time(_aggregate_sales(invoices))


def first_cashier(invoices: DataFrame, keep_ties: bool = True) -> DataFrame:
    """Return the cashiers with each drawer's earliest invoice time. ``chosen`` flags the one shown on the report."""
    first_cashiers_df = _with_chosen_flag(_get_opening_invoices(invoices))
    return first_cashiers_df if keep_ties else first_cashiers_df.where("chosen")


def decode_actions(action_log: DataFrame) -> DataFrame:
    """Add ``action``: Delete, Refund, Void or Discount, and null for any other code."""
    conditions = {
        action.title(): f"action_code = '{code}'"
        for action, code in ACTION_CODES.items()
    }
    return action_log.select("*", *exprs(action=case_when_label(conditions)))


def action_stats(action_log: DataFrame) -> DataFrame:
    """Compute the action count and amount per drawer, operator and code. Unknown codes remain as separate rows."""
    return _with_action_name(_aggregate_actions(action_log))


def _sums(df: DataFrame, group_cols: tuple[str, ...], **amount_cols: str) -> DataFrame:
    sum_exprs = {
        name: cast_money(f"sum({column})") for name, column in amount_cols.items()
    }
    return filter_drawer_rows(df).groupBy(*group_cols).agg(*exprs(**sum_exprs))


def _aggregate_sales(invoices: DataFrame) -> DataFrame:
    measures = exprs(
        num_txn="count(*)",
        first_time="min(invoice_time)",
        tax1="sum(tax1)",
        tax2="sum(tax2)",
    )
    return filter_drawer_rows(invoices).groupBy(*DRAWER_KEY).agg(*measures)


def _with_start_time(sales: DataFrame) -> DataFrame:
    return sales.select(
        *DRAWER_KEY,
        "num_txn",
        *exprs(start_time=format_time_of_day("first_time")),
        "tax1",
        "tax2",
    )


def _get_opening_invoices(invoices: DataFrame) -> DataFrame:
    """Count each drawer's earliest invoices per cashier, pre-filtering each input partition to reduce the shuffle.

    This also avoids skew: if a stuck clock makes all of a drawer's invoices tie, they stay distributed until counted.
    """
    timestamped_df = filter_drawer_rows(invoices).where("invoice_time IS NOT NULL")
    tagged_df = timestamped_df.selectExpr(
        *CASHIER, "invoice_time AS first_time", "spark_partition_id() AS split"
    )
    candidates_df = _get_earliest_records(tagged_df, "store, dt, ws, split")
    return _get_earliest_records(
        candidates_df.groupBy(*CASHIER, "first_time").agg(
            *exprs(tied_invoices="count(*)")
        ),
        "store, dt, ws",
    )


def _with_chosen_flag(openings: DataFrame) -> DataFrame:
    is_first = (
        "row_number() OVER (PARTITION BY store, dt, ws ORDER BY emp NULLS LAST) = 1"
    )
    return openings.select("*", *exprs(chosen=is_first))


def _aggregate_actions(action_log: DataFrame) -> DataFrame:
    measures = exprs(affected_items="count(*)", affected_amt="sum(affected_amt)")
    return (
        filter_drawer_rows(action_log).groupBy(*CASHIER, "action_code").agg(*measures)
    )


def _with_action_name(actions: DataFrame) -> DataFrame:
    return decode_actions(actions).select(
        *CASHIER, "action_code", "action", "affected_items", "affected_amt"
    )


def _get_earliest_records(df: DataFrame, partition_by: str) -> DataFrame:
    ranked_df = df.selectExpr(
        "*", f"rank() OVER (PARTITION BY {partition_by} ORDER BY first_time) AS place"
    )
    return ranked_df.where("place = 1").drop("place")
