"""Data quality checks and audits for till data and the reports built from it."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.analytics import anomalies, audits, invoices, reports
from tillwright.operators.summary import compute_drawer_amounts
from tillwright.sources.inputs import InputTables


def reconcile_till_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile each till's closing totals against its recorded payments and taxes."""
    inputs = InputTables(spark, folder)
    return audits.reconcile_till_totals(
        inputs.read("payments"), inputs.read("invoices"), inputs.read("sales_totals")
    )


def drawer_exceptions(spark: SparkSession, folder: str) -> DataFrame:
    """List the drawers whose report needs review, with the reasons."""
    return audits.drawer_exceptions(InputTables(spark, folder).tills())


def stale_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find reports that need reprinting because till rows arrived after they were generated."""
    inputs = InputTables(spark, folder)
    return reports.stale_reports(inputs.tills(), inputs.read("report_requests"))


def unreported_drawers(spark: SparkSession, folder: str) -> DataFrame:
    """Find drawers that have payments but no completed summary."""
    inputs = InputTables(spark, folder)
    return reports.unreported_drawers(
        inputs.read("payments"), inputs.read("report_requests")
    )


def missing_store_days(spark: SparkSession, folder: str) -> DataFrame:
    """Find the date ranges for which a store sent no payments."""
    return audits.missing_store_days(InputTables(spark, folder).read("payments"))


def arrival_delays(spark: SparkSession, folder: str) -> DataFrame:
    """Measure each store's ingestion lag after the business day, to help schedule its reports."""
    return audits.arrival_delays(InputTables(spark, folder).tills())


def invoice_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Find gaps in each store's invoice number sequence, whose sales appear in no report."""
    return invoices.invoice_number_gaps(InputTables(spark, folder).read("invoices"))


def invoice_tax_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find invoices whose tax is inconsistent with their payments."""
    inputs = InputTables(spark, folder)
    return invoices.invoice_tax_check(inputs.read("invoices"), inputs.read("payments"))


def shared_logins(spark: SparkSession, folder: str) -> DataFrame:
    """Find cashier logins used on two tills at once, whose report sections therefore mix two people's cash."""
    return invoices.shared_logins(InputTables(spark, folder).read("invoices"))


def repeated_row_impact(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much suspected duplicate rows add to each store-day's figures."""
    return audits.repeated_row_impact(InputTables(spark, folder).tills())


def payout_voucher_check(spark: SparkSession, folder: str) -> DataFrame:
    """Find payout vouchers whose line amounts do not sum to the stated total."""
    return audits.payout_voucher_check(InputTables(spark, folder).read("payouts"))


def cash_rounding_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize the recorded five-cent rounding, and the rows where it is invalid, per store and month."""
    return audits.cash_rounding_audit(InputTables(spark, folder).read("payments"))


def audit_sample(spark: SparkSession, folder: str, seed: int = 1) -> DataFrame:
    """Draw a reproducible 10% sample of drawers for a cash recount, stratified by store and month."""
    return audits.audit_sample(InputTables(spark, folder).read("payments"), seed=seed)


def expected_cash_model(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each drawer's expected cash from its transactions and flag large shortfalls."""
    inputs = InputTables(spark, folder)
    return anomalies.expected_cash_model(
        inputs.read("invoices"), inputs.read("payments")
    )


def drawer_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each drawer's anomaly score relative to its store, with the main contributing factor."""
    return anomalies.drawer_anomaly_scores(
        compute_drawer_amounts(InputTables(spark, folder).tills())
    )
