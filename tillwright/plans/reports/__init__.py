"""Plans for report sections, the full nested document and its rendered formats."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tillwright.functions.sql import exprs
from tillwright.operators import (
    actions,
    documents,
    formatting,
    headers,
    selection,
    snapshots,
    tenders,
)
from tillwright.operators.conventions import CURRENT_STYLE, ReportStyle
from tillwright.operators.ledger import build_till_ledger
from tillwright.plans import RUN_TIME
from tillwright.schemas import DRAWER_KEY
from tillwright.session import create_scratch_folder
from tillwright.sources.inputs import InputTables


def store_header(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report header record for each store."""
    inputs = InputTables(spark, folder)
    return headers.build_store_headers(
        headers.select_settings(inputs.read("store_params")), inputs.read("overrides")
    )


def store_overrides(spark: SparkSession, folder: str) -> DataFrame:
    """Return each store's own title and the extra titles from head office overrides."""
    return store_header(spark, folder).select("store", "title", "title1", "title2")


def attach_print_info(
    spark: SparkSession,
    folder: str,
    run_time: datetime = RUN_TIME,
    style: ReportStyle = CURRENT_STYLE,
) -> DataFrame:
    """Return who printed each drawer's report and when, with dates formatted for receipts."""
    inputs = InputTables(spark, folder)
    drawers = selection.list_drawers(inputs.tills()).select(*DRAWER_KEY)
    print_info = documents.attach_print_info(
        drawers, inputs.read("report_requests"), run_time
    )
    return formatting.format_dates(print_info, style)


def format_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Format the business date and print time of each drawer's report for display."""
    return attach_print_info(spark, folder).select(
        *DRAWER_KEY, "date_text", "print_text"
    )


def payment_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Build the report's tender lines for each cashier and each drawer subtotal."""
    inputs = InputTables(spark, folder)
    return tenders.build_payment_lines(inputs.read("payments"), inputs.read("payouts"))


def payment_sections(spark: SparkSession, folder: str) -> DataFrame:
    """Build the ordered, labelled payment sections of each drawer's report."""
    inputs = InputTables(spark, folder)
    return tenders.build_payment_sections(
        inputs.read("payments"), inputs.read("payouts")
    )


def action_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Build the eight action lines printed for each operator of a drawer."""
    return actions.action_lines(InputTables(spark, folder).read("action_log"))
