"""Plans that transform raw till rows into staging tables."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.dates import IS_LATE
from tillwright.functions.frames import union_all
from tillwright.functions.sql import literal
from tillwright.jobs import intake
from tillwright.operators import requests, selection, staging
from tillwright.schemas import CASHIER, STORE_DAY_KEY
from tillwright.session import checkpointed, run_concurrently, create_scratch_folder
from tillwright.sources import tsv
from tillwright.sources.inputs import InputTables
from tillwright.sources.table import Table

# One example per selection type: a drawer, a store-day, a day across all stores, and a till's full history.
EXAMPLE_SELECTIONS = {
    "drawer": {"store": "HUB", "day": "2024-02-10", "ws": "1"},
    "store_day": {"store": "HUB", "day": "2024/02/29"},
    "day": {"day": "2024/01/15"},
    "till": {"store": "HUB", "ws": "1"},
}

# Column headers that the back office expects in the payment extract.
PAYMENT_HEADINGS = {
    "store": "Store",
    "dt": "Dt",
    "ws": "WS",
    "emp": "Emp",
    "method": "Method",
    "pay_amt": "PayAmt",
}


def validate_till_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine incomplete till rows and return the row count and amount per table, store and validation result."""
    return intake.validate_till_rows(
        InputTables(spark, folder), create_scratch_folder(spark)
    )


def append_stage(spark: SparkSession, folder: str) -> DataFrame:
    """Append on-time payouts to a staging table as load 1, then late-arriving payouts as load 2."""
    payouts = InputTables(spark, folder).read("payouts")
    table = Table(spark, f"{create_scratch_folder(spark)}/payouts_by_cashier")
    for load_no, arrival_filter in enumerate((f"NOT {IS_LATE}", IS_LATE), start=1):
        extract = staging.payouts_by_cashier(payouts.where(arrival_filter))
        table.append(extract.selectExpr(f"{load_no} AS load_no", *CASHIER, "line_amt"))
    return table.read()


def export_tsv(spark: SparkSession, folder: str) -> DataFrame:
    """Export the payment extract as TSV and return the ``record`` written for each row."""
    extract = checkpointed(payments_by_method(spark, folder))
    tsv.export_tsv(
        extract, f"{create_scratch_folder(spark)}/payments_by_method", PAYMENT_HEADINGS
    )
    return tsv.with_tsv_record(extract, PAYMENT_HEADINGS).drop("pay_amt")


def select_drawers(
    spark: SparkSession,
    folder: str,
    selections: Mapping[str, Mapping[str, str]] = EXAMPLE_SELECTIONS,
) -> DataFrame:
    """Return the payments matching each named selection of store, day and workstation."""
    payments = (
        InputTables(spark, folder)
        .read("payments")
        .select(*CASHIER, "method", "pay_amt")
    )
    return selection.label_selections(payments, selections)


def list_drawers(spark: SparkSession, folder: str) -> DataFrame:
    """List every reportable drawer with its row count in each till table."""
    return selection.list_drawers(InputTables(spark, folder).tills())


def store_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Extract every value received for the ten store settings printed on reports."""
    return staging.extract_store_settings(
        InputTables(spark, folder).read("store_params")
    )


def payments_by_method(spark: SparkSession, folder: str) -> DataFrame:
    """Sum payments per drawer, cashier and method."""
    return staging.payments_by_method(InputTables(spark, folder).read("payments"))


def payouts_by_cashier(spark: SparkSession, folder: str) -> DataFrame:
    """Sum cash payouts per drawer and cashier, from both line amounts and voucher totals."""
    return staging.payouts_by_cashier(InputTables(spark, folder).read("payouts"))


def gross_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gross sales and recorded cash rounding per drawer."""
    return staging.gross_sales(InputTables(spark, folder).read("payments"))


def coupon_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the value of redeemed coupons per drawer."""
    return staging.coupon_totals(InputTables(spark, folder).read("payments"))


def invoice_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the transaction count, start time and taxes per drawer."""
    return staging.invoice_stats(InputTables(spark, folder).read("invoices"))


def first_cashier(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cashier of each drawer's first sale, keeping ties and flagging the one printed on the report."""
    return staging.first_cashier(InputTables(spark, folder).read("invoices"))


def decode_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Add the action name for each code in the operator log."""
    return staging.decode_actions(InputTables(spark, folder).read("action_log"))


def action_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the count and amount of operator actions per drawer, operator and code."""
    return staging.action_stats(InputTables(spark, folder).read("action_log"))
