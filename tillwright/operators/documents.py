"""Build each drawer's complete report as a single nested row."""

from datetime import datetime

from pyspark.sql import DataFrame

from tillwright.functions.frames import join_lookup
from tillwright.functions.sql import exprs, literal, named_struct
from tillwright.operators import ledger
from tillwright.operators.actions import collect_operator_blocks
from tillwright.operators.conventions import (
    CURRENT_RULES,
    CURRENT_STYLE,
    CalculationRules,
    ReportStyle,
)
from tillwright.operators.headers import HEADER_FIELDS
from tillwright.operators.requests import with_business_date
from tillwright.operators.summary import build_summary_exprs
from tillwright.operators.tenders import collect_cashiers, build_sections_expr
from tillwright.schemas import CASHIER, DRAWER_KEY


def build_drawer_reports(
    entries: DataFrame,
    rules: CalculationRules = CURRENT_RULES,
    style: ReportStyle = CURRENT_STYLE,
) -> DataFrame:
    """Build each drawer's summary figures, ``payment`` sections and operator ``actions`` from a per-cashier ledger.

    Entries are aggregated first, so the collected arrays hold one element per cashier regardless of the row count.
    """
    cashier_totals = ledger.aggregate_entries(entries, CASHIER).repartition(*DRAWER_KEY)
    drawers = ledger.aggregate_entries(
        cashier_totals,
        cashiers=collect_cashiers(rules, style),
        actions=collect_operator_blocks(),
    )
    section_struct = named_struct(
        {name: f"section.{name}" for name in ("pos", "label", "lines", "total")}
    )
    payment = f"transform({build_sections_expr('cashiers', rules, style)}, section -> {section_struct})"
    return drawers.select(
        *DRAWER_KEY, *exprs(**build_summary_exprs(rules), payment=payment), "actions"
    )


def build_report_documents(
    reports: DataFrame, headers: DataFrame, requests: DataFrame, run_time: datetime
) -> DataFrame:
    """Add the store ``header``, ``print_by`` and ``print_at`` to the output of ``build_drawer_reports``."""
    enriched = join_lookup(
        attach_print_info(reports, requests, run_time), headers, ["store"], "left"
    )
    header = f"struct({', '.join(HEADER_FIELDS)}) AS header"
    summary_cols = reports.drop("payment", "actions").columns
    return enriched.selectExpr(
        *summary_cols, header, "payment", "actions", "print_by", "print_at"
    )


def attach_print_info(
    drawers: DataFrame, requests: DataFrame, run_time: datetime
) -> DataFrame:
    """Add ``request_id``, ``print_by`` and ``print_at`` from each drawer's latest request of any status or type.

    ``print_at`` defaults to ``run_time`` if the drawer has no requests or its latest request has no print time.
    """
    drawer_requests = with_business_date(requests).where(
        "store IS NOT NULL AND ws IS NOT NULL"
    )
    latest = drawer_requests.groupBy(*DRAWER_KEY).agg(
        *exprs(request="max(struct(submitted_at, request_id, print_by, print_at))")
    )
    return drawers.join(latest, list(DRAWER_KEY), "left").selectExpr(
        *drawers.columns,
        "request.request_id",
        "request.print_by",
        f"coalesce(request.print_at, {literal(run_time)}) AS print_at",
    )
