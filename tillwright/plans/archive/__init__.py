"""Plans for the saved JSON report archive and for nested lookups."""

from pyspark.sql import DataFrame, SparkSession

from tillwright.analytics import reports
from tillwright.functions.sql import exprs
from tillwright.jobs import intake
from tillwright.operators import corrections, nesting, snapshots
from tillwright.operators.summary import TILL_TOTALS
from tillwright.schemas import CASHIER
from tillwright.session import create_scratch_folder
from tillwright.sources.inputs import InputTables


def read_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Load the saved reports into a typed, nested table and quarantine malformed files."""
    return intake.load_archive(
        InputTables(spark, folder), create_scratch_folder(spark)
    ).read()


def parse_amounts(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every formatted amount in the saved reports into a number."""
    return snapshots.extract_saved_amounts(
        InputTables(spark, folder).read("saved_reports")
    )


def audit_saved_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Find figures in saved reports that are inconsistent with the other figures."""
    return reports.audit_saved_reports(InputTables(spark, folder).read("saved_reports"))


def merge_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Apply corrections to the saved reports and return the documents flattened to one row per leaf."""
    return corrections.flatten_documents(
        intake.apply_corrections(
            InputTables(spark, folder), create_scratch_folder(spark)
        ).read()
    )


def reprint_saved_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Render every readable saved report as a text receipt, with its correction applied."""
    return intake.reprint_saved_reports(
        InputTables(spark, folder), create_scratch_folder(spark)
    ).read()


def nest_by(spark: SparkSession, folder: str) -> DataFrame:
    """Nest each store's closing totals by date, then workstation."""
    sales_totals = InputTables(spark, folder).read("sales_totals")
    df = sales_totals.selectExpr(
        "store", "CAST(dt AS STRING) AS day", "ws", "seq", *TILL_TOTALS
    )
    return nesting.nest_by(
        df, group=["store"], keys=["day", "ws"], order=["seq"], name="totals"
    )


def nest_to_scalar(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cashier of the latest sale, nested by date, then workstation, for each store."""
    invoices = (
        InputTables(spark, folder)
        .read("invoices")
        .where("emp IS NOT NULL AND invoice_time IS NOT NULL")
    )
    # Hash-aggregate to each cashier's latest invoice time first, to avoid sorting all invoices.
    latest_per_cashier = invoices.groupBy(*CASHIER).agg(
        *exprs(invoice_time="max(invoice_time)")
    )
    df = latest_per_cashier.selectExpr(
        "store", "CAST(dt AS STRING) AS day", "ws", "emp", "invoice_time"
    )
    return nesting.nest_to_scalar(
        df,
        group=["store"],
        keys=["day", "ws", "emp"],
        order=["invoice_time"],
        name="last_cashier",
    )
