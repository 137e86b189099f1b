"""Synthetic test data for a single drawer whose expected results were calculated by hand."""

from datetime import datetime

from tests.support import at

RUN_TIME = datetime(2024, 1, 5, 6)


def _rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row)) for row in values]


TILL_ROWS = {
    "payments": _rows(
        "emp method pay_amt payment_discount",
        ("E1", "Cash", "1000.00", "0.02"),
        ("E1", "Cash", "234.50", "-0.01"),
        ("E1", "Debit", "200.00", "0"),
        ("E1", "Coupon", "10.00", "0"),
        ("E2", "Cash", "20.00", "0.02"),
        ("E2", "Credit", "300.25", "0"),
        ("E2", "Gift", "5.00", "0"),
    ),
    "payouts": _rows(
        "emp line_amt pay_total", ("E2", "30.00", "50.00"), ("E2", "20.00", "50.00")
    ),
    "invoices": _rows(
        "emp invoice_time tax1 tax2",
        ("E2", at(8, 5, 9), "80.00", "5.00"),
        ("E1", at(9), "40.00", "2.50"),
        ("E1", at(10, 30), "10.00", None),
        ("E1", at(11), "0", "0"),
    ),
    "action_log": _rows(
        "emp action_code affected_amt",
        ("E1", "1", "3.00"),
        ("E1", "1", "4.50"),
        ("E2", "2", "-12.00"),
        ("E2", "9", "1.25"),
    ),
}

TABLES = {
    **TILL_ROWS,
    "store_params": _rows(
        "seq field_id field_value",
        (1, "COMP_TITLE", 'Fruit & "Veg"'),
        (2, "COMP_STREET", "1 Main St"),
        (3, "COMP_CITY", "Town"),
        (4, "COMP_PROV", "ON"),
        (5, "COMP_PHONE_AREA", "555"),
        (6, "COMP_PHONE_NUM", "555-0100"),
        (7, "GST NUMBER", "000"),
        (8, "GST_NUMBER", "111"),
        (9, "COMP_HOMEPAGE", "example.com"),
        (10, "STANDARD_TC1", "Keep your receipt"),
    ),
    "layouts": [{"store": "north", "layout": "xml"}],
}


def request(request_id: int, **overrides) -> dict:
    """Build a report request row, defaulting to a waiting request for the test drawer's receipt."""
    defaults = {
        "dt_text": "2024-01-04",
        "report_type": "Receipt",
        "status": "waiting",
        "run_log": "",
    }
    return {"request_id": request_id, **defaults, **overrides}
