"""Data quality checks for missing reports, stale reports and inconsistent totals."""

from decimal import Decimal

from pyspark.sql import DataFrame

from tillwright.functions.frames import join_lookup, union_all
from tillwright.functions.money import cast_money, parse_money, total
from tillwright.functions.sql import exprs, is_in, named_struct
from tillwright.functions.variants import get_array, get_as_text, with_json_object
from tillwright.operators import ledger
from tillwright.operators.requests import OUTPUT_KIND, with_business_date
from tillwright.operators.selection import Scope, filter_drawer_rows
from tillwright.schemas import DRAWER_KEY, STORE_DAY_KEY
from tillwright.session import checkpointed
from tillwright.sources.inputs import Tills


def stale_reports(tills: Tills, requests: DataFrame) -> DataFrame:
    """Find drawers with till rows loaded after their last completed report, and the resulting change in totals.

    Stale drawers are identified by their latest load time, so only the rows of those few drawers are joined.
    """
    completed = _filter_valid_requests(requests).where(
        "status = 'completed' AND run_at IS NOT NULL"
    )
    latest_runs = completed.groupBy(*DRAWER_KEY).agg(*exprs(run_at="max(run_at)"))
    store_day_runs = latest_runs.where("ws IS NULL").selectExpr(
        *STORE_DAY_KEY, "run_at AS day_run"
    )
    till_rows = union_all(
        [
            tills.payments.selectExpr(
                *DRAWER_KEY,
                "loaded_at",
                "pay_amt",
                "IF(method = 'Cash', pay_amt, NULL) AS cash",
            ),
            tills.payouts.selectExpr(*DRAWER_KEY, "loaded_at", "-line_amt AS cash"),
            tills.invoices.select(*DRAWER_KEY, "loaded_at"),
            tills.action_log.select(*DRAWER_KEY, "loaded_at"),
        ]
    )
    latest_loads = (
        filter_drawer_rows(till_rows)
        .groupBy(*DRAWER_KEY)
        .agg(*exprs(latest="max(loaded_at)"))
    )
    joined = join_lookup(
        latest_loads.join(latest_runs, list(DRAWER_KEY), "left"),
        store_day_runs,
        STORE_DAY_KEY,
        "left",
    )
    report_times = joined.selectExpr(
        *DRAWER_KEY, "latest", "greatest(day_run, run_at) AS reported_at"
    )
    stale_drawers = checkpointed(
        report_times.where("latest > reported_at").drop("latest")
    )
    stale_drawer_rows = join_lookup(
        Scope(stale_drawers.select(*DRAWER_KEY)).narrow(till_rows),
        stale_drawers,
        DRAWER_KEY,
    )
    change_aggs = exprs(
        missed_rows="count(*)",
        last_loaded_at="max(loaded_at)",
        payment_change=total("pay_amt"),
        cash_change=total("cash"),
    )
    return (
        stale_drawer_rows.where("loaded_at > reported_at")
        .groupBy(*DRAWER_KEY, "reported_at")
        .agg(*change_aggs)
    )


def unreported_drawers(payments: DataFrame, requests: DataFrame) -> DataFrame:
    """Find drawers that have payments but no completed report request, and count their open requests."""
    status_aggs = exprs(
        done="count_if(status = 'completed')",
        open="count_if(status IN ('waiting', 'running'))",
    )
    request_counts = (
        _filter_valid_requests(requests).groupBy(*DRAWER_KEY).agg(*status_aggs)
    )
    store_day_counts = request_counts.where("ws IS NULL").selectExpr(
        *STORE_DAY_KEY, "done AS day_done", "open AS day_open"
    )
    drawers = (
        ledger.build_payment_entries(payments, DRAWER_KEY)
        .join(request_counts, list(DRAWER_KEY), "left")
        .where("coalesce(done, 0) = 0")
    )
    unreported = join_lookup(drawers, store_day_counts, STORE_DAY_KEY, "left").where(
        "coalesce(day_done, 0) = 0"
    )
    open_count = "coalesce(open, 0) + coalesce(day_open, 0)"
    return unreported.select(
        *DRAWER_KEY, *exprs(open_requests=open_count, total_payment="gross")
    )


def audit_saved_reports(
    saved_reports: DataFrame, tolerance: Decimal = Decimal("0.02")
) -> DataFrame:
    """Recompute each archived report's totals and return one row per mismatched ``rule`` and ``section``."""

    def get_amount(variant: str, key: str) -> str:
        return cast_money(parse_money(get_as_text(variant, key)))

    def sum_array(items: str, value: str, condition: str) -> str:
        merge_expr = cast_money(f"so_far + IF({condition}, {value}, 0)")
        return f"aggregate(coalesce({items}, array()), {cast_money('0')}, (so_far, item) -> {merge_expr})"

    is_net_tender = is_in(
        get_as_text("item", "Method"), ("Net Cash", "Net Debit", "Net Credit")
    )
    section = named_struct(
        pos="i + 1",
        is_summary=f"startswith({get_as_text('section', 'Emp')}, 'SUMMARY:') IS TRUE",
        total=get_amount("section", "Total"),
        lines=sum_array(
            get_array("section", "List"), get_amount("item", "PayAmt"), is_net_tender
        ),
    )
    retail, rounding, tax1, tax2 = (
        get_amount("report", key)
        for key in ("RetailSales", "Five_Cent_Round", "Tax1", "Tax2")
    )
    report_cols = exprs(
        net_sales=get_amount("report", "NetSales"),
        derived_sales=cast_money(f"{retail} + {rounding} - {tax1} - {tax2}"),
        sections=f"transform(coalesce({get_array('report', 'Payment')}, array()), (section, i) -> {section})",
    )
    reports = with_json_object(saved_reports, "body", "report").select(
        "file_name", *report_cols
    )
    reports = reports.select(
        "*",
        *exprs(
            cashiers_total=sum_array("sections", "item.total", "NOT item.is_summary")
        ),
    )

    sales_check = named_struct(
        rule="'net_sales'", section="0", stated="net_sales", expected="derived_sales"
    )
    section_check = named_struct(
        rule="'section_total'", section="s.pos", stated="s.total", expected="s.lines"
    )
    summary_check = named_struct(
        rule="'summary_total'",
        section="s.pos",
        stated="s.total",
        expected="cashiers_total",
    )
    checks = f"""
        concat(array({sales_check}),
               transform(sections, s -> {section_check}),
               transform(filter(sections, s -> s.is_summary), s -> {summary_check}))"""
    return reports.selectExpr("file_name", f"inline({checks})").where(
        f"abs(stated - expected) > {tolerance:f}"
    )


def _filter_valid_requests(requests: DataFrame) -> DataFrame:
    """Keep the requests that produce an output and add their business date."""
    return with_business_date(requests.where(f"{OUTPUT_KIND} IS NOT NULL"))
