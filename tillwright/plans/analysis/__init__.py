"""Chain-wide sales and cashier analytics."""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tillwright.analytics import (
    behaviour,
    cashiers,
    forecast,
    handovers,
    sales,
    sketches,
)
from tillwright.operators.summary import compute_drawer_amounts
from tillwright.sources.inputs import InputTables


def sales_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up drawer summaries per store and chain-wide, by day, by month and overall."""
    return sales.sales_rollup(
        compute_drawer_amounts(InputTables(spark, folder).tills())
    )


def sales_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each store's daily net sales with month-to-date, trailing-week, same-day-last-week and chain rank metrics."""
    return sales.sales_trend(compute_drawer_amounts(InputTables(spark, folder).tills()))


def tax_by_province(spark: SparkSession, folder: str) -> DataFrame:
    """Sum the sales tax collected and refunded per province and month, for tax filing."""
    inputs = InputTables(spark, folder)
    return sales.tax_by_province(inputs.read("invoices"), inputs.read("store_params"))


def tender_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Break down each store's weekly payments by tender, alongside the chain-wide breakdown."""
    return sales.tender_mix(InputTables(spark, folder).read("payments"))


def bank_deposit_schedule(
    spark: SparkSession, folder: str, limit: Decimal = Decimal(1000)
) -> DataFrame:
    """Compute each store's daily cash carryover and when a bank deposit is due."""
    inputs = InputTables(spark, folder)
    return sales.bank_deposit_schedule(
        inputs.read("payments"), inputs.read("payouts"), limit
    )


def forecast_store_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each store's retail sales for the final week, training on the preceding weeks."""
    return forecast.forecast_store_sales(InputTables(spark, folder).read("payments"))


def approx_payment_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate central and upper quantiles of payment amounts by tender, per store and chain-wide."""
    return sketches.approx_payment_quantiles(
        InputTables(spark, folder).read("payments")
    )


def approx_active_cashiers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate chain-wide distinct counts of cashiers, tills and paid invoices per day, week, month and overall."""
    return sketches.approx_active_cashiers(InputTables(spark, folder).read("payments"))


def cashier_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each cashier's monthly payments, payouts, refunds and voids, ranked within the store."""
    return cashiers.cashier_scorecard(InputTables(spark, folder).tills())


def cashier_handovers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cashier sessions on each drawer, with the previous cashier for each session."""
    return handovers.cashier_handovers(InputTables(spark, folder).read("invoices"))


def shared_drawer_crews(spark: SparkSession, folder: str) -> DataFrame:
    """Find each week's connected components of cashiers who shared drawers, directly or transitively."""
    inputs = InputTables(spark, folder)
    return cashiers.shared_drawer_crews(inputs.read("payments"), inputs.read("payouts"))


def cashier_or_till_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate whether high line-delete rates are associated with the cashier or the workstation."""
    inputs = InputTables(spark, folder)
    return behaviour.cashier_or_till_effects(
        inputs.read("invoices"), inputs.read("action_log")
    )


def cashier_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster cashiers into four segments by their delete, refund, void and discount rates."""
    inputs = InputTables(spark, folder)
    return behaviour.cashier_segments(
        inputs.read("invoices"), inputs.read("action_log")
    )
