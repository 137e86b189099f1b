"""Plans that compute the daily cash drawer summary metrics."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwright.jobs import summaries
from tillwright.operators import actions, staging, summary, tenders
from tillwright.operators.conventions import EARLIEST_RULES, TILL_MATCHED_RULES
from tillwright.schemas import DRAWER_KEY
from tillwright.session import create_scratch_folder
from tillwright.sources.inputs import InputTables

FIRST_REFRESH = datetime(2024, 2, 26, 6)


def drawer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Write each drawer's sales, taxes, tenders, payouts and operator actions, and return the written rows."""
    return summaries.write_drawer_summary(
        InputTables(spark, folder), create_scratch_folder(spark)
    ).read()


def till_matched_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute summary metrics under the till's own rules and join the till's closing totals."""
    inputs = InputTables(spark, folder)
    amount_columns = [
        "total_payment",
        "payout",
        "cash_in_drawer",
        "total_in_drawer",
        "refund_amount",
        "net_sales",
    ]
    summary_df = summary.drawer_summary(
        inputs.tills(), TILL_MATCHED_RULES, amount_columns
    )
    return summary.attach_sales_totals(summary_df, inputs.read("sales_totals"))


def legacy_drawer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute sales and payouts under the earliest report rules, with their differences from the current rules."""
    amount_columns = ["retail_sales", "five_cent_round", "net_sales", "payout"]
    comparison_df = summary.compare_rules(
        InputTables(spark, folder).tills(), EARLIEST_RULES, amount_columns
    )
    return comparison_df.select(
        *DRAWER_KEY, *amount_columns, "net_sales_gap", "payout_gap"
    )


def refresh_drawer_summary(
    spark: SparkSession, folder: str, first_run: datetime = FIRST_REFRESH
) -> DataFrame:
    """Write the summary as of ``first_run``, incrementally load all later rows, and return the changes per drawer."""
    inputs = InputTables(spark, folder)
    output = create_scratch_folder(spark)
    summaries.refresh_drawer_summary(inputs, output, until=first_run)
    return summaries.latest_changes(
        summaries.refresh_drawer_summary(inputs, output)
    ).select(
        *DRAWER_KEY,
        "change",
        "num_txn",
        "net_sales",
        "total_in_drawer",
        "previous_net_sales"
    )


def attach_sales_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the full summary under the current rules and join the tills' closing totals."""
    inputs = InputTables(spark, folder)
    return summary.attach_sales_totals(
        summary.drawer_summary(inputs.tills()), inputs.read("sales_totals")
    )


def cash_rounding(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the gain or loss from five-cent cash rounding for each drawer with payments."""
    return summary.cash_rounding(InputTables(spark, folder).read("payments"))


def retail_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the coupon total and sales excluding coupons for each drawer with payments."""
    return summary.retail_sales(InputTables(spark, folder).read("payments"))


def tender_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Compute cash, debit, credit and total payment for each drawer with payments."""
    return summary.tender_totals(InputTables(spark, folder).read("payments"))


def net_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net sales and its components for each drawer with payments or invoices."""
    inputs = InputTables(spark, folder)
    return summary.net_sales(inputs.read("payments"), inputs.read("invoices"))


def average_ticket(spark: SparkSession, folder: str) -> DataFrame:
    """Compute average retail sales per invoice for each drawer with payments or invoices."""
    inputs = InputTables(spark, folder)
    return summary.compute_average_ticket(
        inputs.read("payments"), inputs.read("invoices")
    )


def drawer_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the expected closing balance for each drawer with payments or payouts."""
    inputs = InputTables(spark, folder)
    return summary.compute_drawer_balance(
        inputs.read("payments"), inputs.read("payouts")
    )


def action_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate deletes, refunds, voids and discounts for each drawer with operator actions."""
    return summary.compute_action_totals(InputTables(spark, folder).read("action_log"))


def tender_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sum amounts per drawer, cashier and method, with an all-cashier subtotal per method."""
    return tenders.roll_up_tenders(
        staging.payments_by_method(InputTables(spark, folder).read("payments"))
    )


def payout_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Sum cash payouts per drawer and cashier as negative amounts, with a total per drawer."""
    return tenders.roll_up_payouts(
        staging.payouts_by_cashier(InputTables(spark, folder).read("payouts"))
    )


def cashier_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the balance due from each cashier and from each drawer overall."""
    inputs = InputTables(spark, folder)
    return tenders.compute_cashier_balance(
        inputs.read("payments"), inputs.read("payouts")
    )


def action_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot deletes, refunds, voids and discounts into columns per drawer and operator."""
    return actions.action_matrix(InputTables(spark, folder).read("action_log"))
