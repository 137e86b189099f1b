"""Boundary-case tests for the audits and analytics, checked against hand-calculated results."""

from datetime import date, timedelta
from decimal import Decimal as D

import pytest

from tests.support import DAY, at, make_df, collect_sorted_tuples, write_tables
from tests.worked_drawer import request
from tillwright.analytics.invoices import invoice_tax_check
from tillwright.plans.catalog import PLANS

JANUARY = date(2024, 1, 1)
FEBRUARY = date(2024, 2, 1)


@pytest.fixture
def result(spark, tmp_path):
    def run_plan(name: str, columns: str = "", **tables: list[dict]) -> list[tuple]:
        return collect_sorted_tuples(
            PLANS[name](spark, write_tables(tmp_path, **tables)), *columns.split()
        )

    return run_plan


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def january(day: int) -> date:
    return date(2024, 1, day)


def test_till_totals_use_latest_reading_and_match_within_one_cent(result):
    payments = rows("ws pay_amt", ("1", "10"), ("2", "10"), ("3", "10"), ("4", "10"))
    readings = [
        (1, "1", "99"),
        (2, "1", "10.01"),
        (3, "2", "9.99"),
        (4, "3", "10.0101"),
        (5, "5", "1"),
    ]
    totals = rows("seq ws ext_total_sales", *readings)
    assert result(
        "reconcile_till_totals",
        "ws status total_diff",
        payments=payments,
        sales_totals=totals,
    ) == [
        ("1", "match", D("0.01")),
        ("2", "match", D("-0.01")),
        ("3", "differs", D("0.0101")),
        ("4", "no_totals", None),
        ("5", "no_rows", None),
    ]


def test_drawer_exceptions_reports_each_reason(result):
    last_valid_time = at(23, 59, 59) + timedelta(days=1)
    sales = [
        ("sound", "E1", last_valid_time),
        ("sound", None, last_valid_time),
        ("odd", "E1", at(9)),
        ("odd", "E2", at(9)),
    ]
    actual = result(
        "drawer_exceptions",
        "ws reason",
        payments=rows(
            "ws method pay_amt", ("sound", "Cash", "5"), ("quiet", "Debit", "5")
        ),
        payouts=rows("ws line_amt", ("sound", "5"), ("odd", "0.0001")),
        invoices=rows(
            "ws emp invoice_time",
            *sales,
            ("odd", "E1", last_valid_time + timedelta(seconds=1))
        ),
    )
    reasons = [
        "negative_cash",
        "no_payments",
        "payout_without_cash",
        "tied_opening",
        "wrong_clock",
    ]
    assert actual == [
        *(("odd", reason) for reason in reasons),
        ("quiet", "no_invoices"),
    ]


def test_row_loaded_exactly_at_report_time_is_not_counted_as_missed(result):
    late_time = at(22, micros=1)
    payment_rows = [
        ("1", "Cash", "100", at(22)),
        ("1", "Cash", "7", late_time),
        ("1", "Gift", "1", at(23)),
    ]
    actual = result(
        "stale_reports",
        payments=rows(
            "ws method pay_amt loaded_at", *payment_rows, ("2", "Cash", "5", at(21))
        ),
        payouts=rows("line_amt loaded_at", ("2", late_time)),
        report_requests=[
            request(1, status="completed", run_at=at(22)),
            request(2, status="completed", run_at=at(21), ws=None),
            request(3, status="running", run_at=at(23)),
        ],
    )
    assert actual == [("NORTH", DAY, "1", at(22), 3, at(23), 8, 5)]


def test_drawer_is_unreported_without_completed_request_of_valid_type(result):
    requests = [
        request(1, status="completed"),
        request(2, ws="2", status="completed", report_type="receipt"),
    ]
    requests += [
        request(3, ws=None),
        request(4, ws="2", status="running"),
        request(5, ws="2", status="cancelled"),
    ]
    payments = rows("ws pay_amt", ("1", "1"), ("2", "3"), ("2", "3"))
    assert result(
        "unreported_drawers", payments=payments, report_requests=requests
    ) == [("NORTH", DAY, "2", 2, 6)]


def test_finds_missing_days_between_store_first_day_and_chain_last_day(result):
    payments = rows(
        "store dt",
        ("A", january(1)),
        ("A", january(4)),
        ("A", january(5)),
        ("B", january(6)),
    )
    assert result("missing_store_days", payments=payments) == [
        ("A", january(2), january(3), 2, False),
        ("A", january(6), january(6), 1, True),
    ]


def test_p99_arrival_delay_excludes_one_late_row_in_a_hundred(result):
    cutoff = at(6) + timedelta(days=1)
    arrivals = [at(22)] * 98 + [cutoff - timedelta(microseconds=1), cutoff]
    assert result(
        "arrival_delays", payouts=[{"loaded_at": time} for time in arrivals]
    ) == [("payouts", "NORTH", 100, 1, 6, 7)]


def test_finds_invoice_number_gaps(result):
    invoices = [
        {"invoice_no": number} for number in (4094, 4095, 4095, 4096, 4098, 9000, None)
    ]
    invoices.append({"store": "SOUTH", "invoice_no": 4097})
    assert result("invoice_number_gaps", invoices=invoices) == [
        ("NORTH", 4097, 4097, 1),
        ("NORTH", 4099, 8999, 4901),
    ]


def test_shared_login_requires_same_minute_on_minute_precision_clocks(result):
    sales = [("1", "both", at(9, 5)), ("2", "both", at(9, 5, 59))]
    sales += [("1", "moved", at(9, 5, 59)), ("2", "moved", at(9, 6))]
    sales += [
        ("3", "hourly", at(10)),
        ("4", "hourly", at(10)),
        ("1", "hourly", at(10, 0, 30)),
    ]
    actual = result(
        "shared_logins",
        "emp minutes num_txn first_minute",
        invoices=rows("ws emp invoice_time", *sales),
    )
    assert actual == [("both", 1, 2, at(9, 5))]


def test_duplicates_match_on_all_columns_except_loaded_at(result):
    payments = rows(
        "ws pay_amt loaded_at",
        ("1", "4", at(1)),
        ("1", "4", at(2)),
        ("1", "4", at(2)),
        ("01", "4", at(1)),
    )
    actual = result(
        "repeated_row_impact", payments=payments + [{"ws": None}] * 2, payouts=[{}]
    )
    assert actual == [("payments", "NORTH", DAY, 6, 3, 8)]


def test_voucher_lines_must_sum_exactly_to_total(result):
    lines = [(1, "2", "5"), (1, "3", "5"), (2, "5.0001", "5"), (3, "1", None)]
    lines += [(4, "2", "4"), (4, "2", "3"), (None, "1", "9")]
    assert result(
        "payout_voucher_check", payouts=rows("payout_no line_amt pay_total", *lines)
    ) == [
        ("NORTH", 2, "sum_differs", 1, D("5.0001"), 5, D("0.0001")),
        ("NORTH", 3, "no_total", 1, 1, None, None),
        ("NORTH", 4, "totals_disagree", 2, 4, 4, 0),
    ]


def test_cash_rounding_is_limited_to_two_and_a_half_cents(result):
    valid_rows = [
        ("Cash", "1.025", "0.025"),
        ("Cash", "-1.02", "-0.02"),
        ("Cash", None, "0.5"),
    ]
    invalid_rows = [
        ("Cash", "1.03", "0.03"),
        ("Cash", "1.01", None),
        (None, "1", "0.01"),
    ]
    actual = result(
        "cash_rounding_audit",
        payments=rows("method pay_amt payment_discount", *valid_rows, *invalid_rows),
    )
    assert actual == [("NORTH", JANUARY, 5, D("-0.545"), 2, 1, D("0.04"))]


@pytest.mark.parametrize(
    ("full_drawers", "slope", "is_short"), [(4, 24, False), (5, 25, True)]
)
def test_drawer_is_short_only_when_shortfall_exceeds_twice_rmse(
    result, full_drawers, slope, is_short
):
    # With four drawers of 30, the empty drawer's shortfall is 24 and the RMSE is exactly 12.
    payments = [
        {"ws": str(ws), "method": "Cash", "pay_amt": "30"}
        for ws in range(1, full_drawers + 1)
    ]
    invoices = [{"ws": str(ws)} for ws in range(full_drawers + 1)]
    actual = result(
        "expected_cash_model",
        "cash_amount expected_cash is_short",
        payments=payments,
        invoices=invoices,
    )
    assert actual == [(0, slope, is_short)] + [(30, slope, False)] * full_drawers


def test_rollups_average_over_transactions_not_drawers(result):
    payments = rows("store dt pay_amt", ("A", DAY, "10"), ("B", FEBRUARY, "0.02"))
    invoices = rows("store dt", *[("A", DAY)] * 4)
    assert result(
        "sales_rollup",
        "level store period drawers avg_txn_amt",
        payments=payments,
        invoices=invoices,
    ) == [
        ("chain_all", None, None, 2, D("2.51")),
        ("chain_day", None, DAY, 1, D("2.50")),
        ("chain_day", None, FEBRUARY, 1, None),
        ("chain_month", None, JANUARY, 1, D("2.50")),
        ("chain_month", None, FEBRUARY, 1, None),
        ("store_all", "A", None, 1, D("2.50")),
        ("store_all", "B", None, 1, None),
        ("store_day", "A", DAY, 1, D("2.50")),
        ("store_day", "B", FEBRUARY, 1, None),
        ("store_month", "A", JANUARY, 1, D("2.50")),
        ("store_month", "B", FEBRUARY, 1, None),
    ]


def test_trend_windows_use_calendar_days_and_ties_share_a_rank(result):
    sales = [("A", january(25), "1"), ("A", january(26), "2")]
    sales += [("A", FEBRUARY, "4"), ("B", FEBRUARY, "4"), ("C", FEBRUARY, "3")]
    assert result("sales_trend", payments=rows("store dt pay_amt", *sales)) == [
        ("A", january(25), 1, 1, 1, None, 1),
        ("A", january(26), 2, 3, 3, None, 1),
        ("A", FEBRUARY, 4, 4, 6, 1, 1),
        ("B", FEBRUARY, 4, 4, 4, None, 1),
        ("C", FEBRUARY, 3, 3, 3, None, 3),
    ]


def test_tax_is_attributed_to_latest_store_province(result):
    provinces = [(1, "A", "QC"), (2, "A", " ON "), (3, "B", "ON"), (4, "C", " ")]
    store_params = [
        row | {"field_id": "COMP_PROV"}
        for row in rows("seq store field_value", *provinces)
    ]
    invoices = rows(
        "store tax1 tax2",
        ("A", "5", None),
        ("A", "-2", "1"),
        ("B", "1", "-3"),
        ("C", "7", "0"),
    )
    assert result("tax_by_province", invoices=invoices, store_params=store_params) == [
        (None, JANUARY, 1, 1, 7, 0, 0, 0, 7),
        ("ON", JANUARY, 2, 3, 6, -2, 1, -3, 2),
    ]


def test_tender_mix_groups_by_weeks_starting_on_monday(result):
    payment_rows = [
        ("A", january(1), "Cash", "3"),
        ("A", january(7), "cash", "1"),
        ("B", DAY, "Cash", "4"),
    ]
    assert result(
        "tender_mix",
        payments=rows(
            "store dt method pay_amt", *payment_rows, ("A", january(8), "Debit", None)
        ),
    ) == [
        ("A", january(1), "Cash", 1, 3, 0.75, 0.875),
        ("A", january(1), "Other", 1, 1, 0.25, 0.125),
        ("A", january(8), "Debit", 1, 0, None, None),
        ("B", january(1), "Cash", 1, 4, 1.0, 0.875),
    ]


def test_deposit_is_due_at_exactly_the_cash_limit(result):
    payment_rows = [
        (january(1), "Cash", "999.9999"),
        (january(9), "Cash", "0.0001"),
        (january(11), "Debit", "5000"),
    ]
    payments = rows("dt method pay_amt", *payment_rows)
    payouts = rows("dt line_amt", (january(10), "3"))
    assert result(
        "bank_deposit_schedule",
        "dt opening deposit closing",
        payments=payments,
        payouts=payouts,
    ) == [
        (january(1), 0, 0, D("999.9999")),
        (january(9), D("999.9999"), 1000, 0),
        (january(10), 0, 0, -3),
        (january(11), -3, 0, -3),
    ]


def test_cash_balance_carries_forward_over_multiple_years(result):
    days = [JANUARY + timedelta(n) for n in range(1025)]
    payments = rows("dt method pay_amt", *((day, "Cash", "20") for day in days))
    expected = [
        (day, n % 50 * 20, 1000 if n % 50 == 49 else 0) for n, day in enumerate(days)
    ]
    assert (
        sorted(result("bank_deposit_schedule", "dt opening deposit", payments=payments))
        == expected
    )


def test_cashiers_are_ranked_by_reversals_per_sale(result):
    actions = [
        ("A", "2", "-4"),
        ("A", "3", "1"),
        ("B", "2", None),
        ("C", "1", "9"),
        ("D", "3", "2"),
    ]
    actual = result(
        "cashier_scorecard",
        "emp drawers reversal_amount reversal_rate store_rank",
        invoices=rows("emp ws", ("A", "1"), ("A", "2"), ("B", "1"), ("C", "1")),
        action_log=rows("emp action_code affected_amt", *actions),
    )
    assert actual == [
        ("A", 2, 5, 1.0, 1),
        ("B", 1, 0, 1.0, 1),
        ("C", 1, 0, 0.0, 3),
        ("D", 1, 2, None, None),
    ]


def test_high_delete_rate_across_tills_is_attributed_to_cashier(result):
    # The base rate is 1, so each cashier has 2 expected deletes; A has 4 and B has none.
    invoices = rows("ws emp", ("1", "A"), ("2", "A"), ("1", "B"), ("2", "B"))
    deletes = rows("ws emp action_code", ("1", "A", "1"), ("2", "A", "1")) * 2
    actual = result(
        "cashier_or_till_effects",
        "emp cashier_factor till_factor",
        invoices=invoices,
        action_log=deletes,
    )
    assert (
        actual
        == [pytest.approx(("A", 5 / 3, 1))] * 2 + [pytest.approx(("B", 1 / 3, 1))] * 2
    )


def test_queue_backlog_hourly_buckets_are_end_exclusive(result):
    queue = [
        request(1, submitted_at=at(9, micros=1), status="completed", run_at=at(10)),
        request(2, submitted_at=at(9, 59, 59), run_at=at(12)),
        request(3, submitted_at=at(10), status="running", run_at=at(10)),
        request(4, submitted_at=at(10), status="running", run_at=at(9)),
    ]
    assert result("queue_backlog", report_requests=queue) == [
        (at(9), 2, 0, 2, None),
        (at(10), 1, 2, 1, 3599),
    ]


def test_step_duration_ends_at_next_valid_log_line(result):
    lines = [
        "merge for 1 at 2024-01-04 10:00:00 +0000",
        "merge for 2 at 2024-01-04 11:00:07 +0100",
        "stray at 2024-02-30 10:00:08 +0000",
        "finished at 2024-01-04 10:00:09 -0000",
    ]
    actual = result(
        "request_step_timings", report_requests=[request(1, run_log="\r\n".join(lines))]
    )
    assert actual == [("Receipt", "merge", 2, 9, 2, 7)]


def test_implied_taxed_sales_may_exceed_pre_tax_amount_by_fifteen_cents(result):
    taxes = [
        (1, "13", "5"),
        (2, "13", "5"),
        (3, "-13", None),
        (4, "0", "0"),
        (5, "0", "1"),
    ]
    invoices = rows("invoice_no tax1 tax2", *taxes)
    invoices.append({"invoice_no": 4, "tax1": "99", "loaded_at": at(23)})
    payment_rows = [
        (1, "200"),
        (1, "17.85"),
        (2, "217.8499"),
        (3, "-150"),
        (4, "80"),
        (9, "1"),
    ]
    columns = "invoice_no payment_rows pre_tax taxed_sales"
    actual = result(
        "invoice_tax_check",
        columns,
        invoices=invoices,
        payments=rows("invoice_no pay_amt", *payment_rows),
    )
    assert actual == [(2, 1, D("199.8499"), 200), (5, 0, -1, 20)]


def test_taxed_sales_with_custom_rates_round_half_away_from_zero(spark):
    taxes = [(1, "0.0001", "0.0004"), (2, "-0.0001", "-0.0007")]
    invoices = make_df(spark, "invoices", rows("invoice_no tax1 tax2", *taxes))
    actual = invoice_tax_check(
        invoices, make_df(spark, "payments", []), D("0.03"), D("0.06"), allowance=D(0)
    )
    assert collect_sorted_tuples(actual, "invoice_no", "taxed_sales") == [
        (1, D("0.01")),
        (2, D("-0.02")),
    ]
