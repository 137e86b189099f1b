from decimal import Decimal

import pytest

from tests.support import (
    assert_same_rows,
    at,
    make_df,
    collect_dicts,
    tills,
    collect_sorted_tuples,
)
from tests.worked_drawer import TILL_ROWS
from tillwright.functions.money import average_money
from tillwright.operators import ledger, staging, summary
from tillwright.operators.conventions import (
    EARLIEST_RULES,
    TILL_MATCHED_RULES,
    CalculationRules,
)
from tillwright.operators.selection import select_drawers
from tillwright.sources.inputs import InputTables

EXPECTED_AMOUNTS = {
    "num_txn": "4",
    "retail_sales": "1759.75",
    "coupon": "10",
    "five_cent_round": "-0.03",
    "tax1": "130",
    "tax2": "7.50",
    "net_sales": "1622.22",
    "avg_txn_amt": "439.94",
    "cash_amount": "1254.50",
    "debit_amount": "200",
    "credit_amount": "300.25",
    "charge_amount": "0",
    "total_payment": "1769.75",
    "payout": "-50",
    "cash_in_drawer": "1204.50",
    "total_in_drawer": "1704.75",
    "delete_count": "2",
    "delete_amount": "7.50",
    "refund_count": "1",
    "refund_amount": "-12",
    "void_count": "0",
    "void_amount": "0",
    "discount_count": "1",
    "discount_amount": "1.25",
}


@pytest.mark.parametrize(
    ("rules", "differences"),
    [
        (CalculationRules(), {}),
        (
            TILL_MATCHED_RULES,
            {"total_payment": "1754.75", "payout": "50", "refund_amount": "12"},
        ),
        (
            CalculationRules(coupons_are_sales=True),
            {
                "retail_sales": "1769.75",
                "net_sales": "1632.22",
                "avg_txn_amt": "442.44",
            },
        ),
        (
            CalculationRules(rounding_as_recorded=True),
            {"five_cent_round": "0.03", "net_sales": "1622.28"},
        ),
        (
            CalculationRules(payouts_by_voucher=True),
            {
                "payout": "-100",
                "cash_in_drawer": "1154.50",
                "total_in_drawer": "1654.75",
            },
        ),
    ],
)
def test_drawer_summary_matches_worked_example(spark, rules, differences):
    (drawer,) = collect_dicts(summary.drawer_summary(tills(spark, **TILL_ROWS), rules))
    expected = {
        column: Decimal(amount)
        for column, amount in (EXPECTED_AMOUNTS | differences).items()
    }
    assert {column: drawer[column] for column in expected} == expected
    assert (drawer["first_emp"], drawer["start_time"]) == ("E2", "08:05:09")


def test_drawer_with_only_actions_has_zero_sales_and_null_average(spark):
    result = summary.drawer_summary(tills(spark, action_log=[{"action_code": "7"}]))
    assert collect_sorted_tuples(
        result, "net_sales", "num_txn", "avg_txn_amt", "start_time"
    ) == [(0, 0, None, None)]


def test_first_cashier_keeps_ties_and_selects_min_non_null_employee(spark):
    ties = [{"emp": emp, "invoice_time": at(8)} for emp in ("9", "10", "10", None)]
    invoices = make_df(
        spark,
        "invoices",
        [*ties, {"emp": "0", "invoice_time": at(8, micros=1)}, {"emp": "1"}],
    )
    staged = staging.first_cashier(invoices.repartition(3))
    assert collect_sorted_tuples(staged, "emp", "tied_invoices", "chosen") == [
        (None, 1, False),
        ("10", 2, True),
        ("9", 1, False),
    ]
    assert collect_sorted_tuples(
        staging.first_cashier(invoices, keep_ties=False), "emp"
    ) == [("10",)]


@pytest.mark.parametrize("rules", [CalculationRules(), EARLIEST_RULES])
def test_staging_tables_give_the_same_summary_as_till_rows(spark, awkward_chain, rules):
    inputs = InputTables(spark, awkward_chain)
    staged_ledger = ledger.build_staged_ledger(
        staging.build_staging_tables(inputs.tills(), inputs.read("store_params"))
    )
    assert_same_rows(
        collect_dicts(summary.summarize(staged_ledger, rules)),
        collect_dicts(summary.drawer_summary(inputs.tills(), rules)),
    )


@pytest.mark.parametrize(
    ("amount", "count", "expected"),
    [
        ("0.01", 2, "0.01"),
        ("-0.01", 2, "-0.01"),
        ("0.0099", 2, "0.00"),
        ("4999999999.9999", 10**12, "0.00"),
    ],
)
def test_average_money_rounds_half_away_from_zero_without_double_rounding(
    spark, amount, count, expected
):
    result = spark.range(1).selectExpr(
        average_money(f"CAST({amount} AS DECIMAL(29,4))", f"{count}L")
    )
    assert result.first()[0] == Decimal(expected)


@pytest.mark.parametrize(
    "day", ["2024-02-30", "2024-1-4", "2024-01/04", "04/01/2024", "today", ""]
)
def test_select_drawers_rejects_invalid_dates(spark, day):
    with pytest.raises(ValueError):
        select_drawers(make_df(spark, "payments", []), day=day)
