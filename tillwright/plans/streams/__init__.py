"""Plans that run each streaming job over all available data from a fresh checkpoint."""

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from tillwright.plans import RUN_TIME
from tillwright.session import create_scratch_folder
from tillwright.sources.inputs import InputTables
from tillwright.streaming import activity, alerts, current, matching, requests


def stream_drawer_balances(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current cash and card balance of every drawer."""
    return current.stream_drawer_balances(
        InputTables(spark, folder), create_scratch_folder(spark)
    ).read()


def stream_store_settings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the current value of every store setting printed on reports."""
    return current.stream_store_settings(
        InputTables(spark, folder), create_scratch_folder(spark)
    ).read()


def stream_first_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate invoices, keeping the first loaded version of each."""
    return current.stream_first_invoices(
        InputTables(spark, folder), create_scratch_folder(spark)
    ).read()


def stream_hourly_traffic(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate transactions and tax per store and hour of sale."""
    return activity.stream_hourly_traffic(
        InputTables(spark, folder), create_scratch_folder(spark)
    ).read()


def stream_cashier_sessions(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionize sales per cashier and till, using a 30-minute inactivity gap."""
    return activity.stream_cashier_sessions(
        InputTables(spark, folder), create_scratch_folder(spark)
    ).read()


def stream_unpaid_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize invoices without a payment and payments without an invoice, per drawer."""
    unmatched = matching.stream_unmatched_rows(
        InputTables(spark, folder), create_scratch_folder(spark)
    )
    return matching.summarize_unmatched_by_drawer(unmatched.read())


def stream_reversal_alerts(
    spark: SparkSession, folder: str, limit: Decimal = Decimal(100)
) -> DataFrame:
    """Emit one alert per operator and business day when refunds and voids reach ``limit``."""
    return alerts.stream_reversal_alerts(
        InputTables(spark, folder), create_scratch_folder(spark), limit
    ).read()
