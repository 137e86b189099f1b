from xml.etree import ElementTree

import pytest
from tests.support import make_df, collect_sorted_tuples
from tillwright.operators import tenders
from tillwright.operators.conventions import ReportStyle

EXPECTED_RECEIPT_START = """\
<center><b>Fruit & "Veg"
<center>1 Main St
<center>Town, ON,\x20
<center>(555)555-0100 HST#000
<center>**************************************
Keep your receipt
<center>**************************************
<normal>WS# 1                 E2
-----Daily Cash Drawer Summary-------
--------of Date: 2024/01/04--------

Printed on 2024/01/05   at 06:00:00
PRINTED BY:\x20
========== PAYMENT SUMMARY ========

 CASHIER:   E1
Net Cash              1,234.50

Net Debit               200.00

-----------------------------------
Total                 1,434.50


 CASHIER:   E2
Sales Cash               20.00

Pay Out                 -50.00

                --------------

Net Cash                -30.00

Net Credit              300.25

-----------------------------------
Total                   270.25


 SUMMARY:      ALL
Sales Cash            1,254.50
"""
EXPECTED_RECEIPT_END = """\
  Disc Txns                    1
  Disc Amt                  1.25\n\n\n
<center>THANK YOU FOR SHOPPING AT
<center>******** Fruit & "Veg" ********
<cut>
"""


def parse_receipt_lines(receipt_xml: str) -> list[str]:
    return [
        element.get("t") for element in ElementTree.fromstring(receipt_xml).iter("l")
    ]


def test_zero_net_cash_is_hidden_by_default_but_zero_debit_is_shown(spark):
    amounts = [("Cash", "50"), ("Debit", "5"), ("Debit", "-5")]
    payments = make_df(
        spark,
        "payments",
        [{"method": method, "pay_amt": amount} for method, amount in amounts],
    )
    payouts = make_df(spark, "payouts", [{"line_amt": "50"}])

    def collect_labels(style):
        lines = tenders.build_payment_lines(payments, payouts, style=style).where(
            "NOT is_all"
        )
        return [label for _, label in collect_sorted_tuples(lines, "pos", "label")]

    assert collect_labels(ReportStyle()) == ["Sales Cash", "Pay Out", "", "Net Debit"]
    assert collect_labels(ReportStyle(show_zero_net_cash=True)) == [
        "Sales Cash",
        "Pay Out",
        "",
        "Net Cash",
        "Net Debit",
    ]


def test_single_cashier_gets_summary_section_only_when_enabled(spark):
    payments = make_df(
        spark, "payments", [{"emp": "ALL", "method": "Coupon", "pay_amt": "3"}]
    )

    def collect_sections(style):
        return collect_sorted_tuples(
            tenders.build_payment_sections(
                payments, make_df(spark, "payouts", []), style=style
            ),
            "label",
            "total",
        )

    assert collect_sections(ReportStyle()) == [("CASHIER:   ALL", 0)]
    legacy_style = ReportStyle(
        cashier_prefix="It's ${spark.master} ", always_summary=True
    )
    assert collect_sections(legacy_style) == [
        ("It's ${spark.master} ALL", 0),
        ("SUMMARY:      ALL", 0),
    ]
