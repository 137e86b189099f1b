"""Synthetic edge-case test data for a small retail chain: nulls, ties, duplicates and boundary values."""

import json
import random
from datetime import date, datetime, timedelta

STORE_CODES = ["HUB", "HUB", "HUB", "hub", "A_1", "Ünï/=%", ""]
DAYS = [
    date(2024, 1, 15),
    date(2024, 2, 10),
    date(2024, 2, 22),
    date(2024, 2, 25),
    date(2024, 2, 29),
    date(2024, 3, 1),
]
WORKSTATIONS = ["1", "1", "1", "01", "1 ", "", "a&<b>", None]
EMPLOYEE_IDS = [
    "10",
    "9",
    "ALL",
    "",
    "e1",
    "É",
    "Ａ",
    "\U0001f96c",
    'O"Neil & <co>',
    None,
]
PAYMENT_METHODS = [
    "Cash",
    "Cash",
    "Cash",
    "Debit",
    "Credit",
    "Coupon",
    "Gift",
    "cash",
    "Cash ",
    "",
    None,
]
AMOUNTS = [
    "0",
    "5",
    "-5",
    "50",
    "50",
    "0.125",
    "-0.125",
    "-0.001",
    "0.005",
    "19.97",
    "-1234.5",
    "999.995",
    None,
]
HUGE_AMOUNTS = ["1234567.891", "12345678901234.5678", "-99999999999999.9999"]
ROUNDING_AMOUNTS = ["0", "0", "0.02", "-0.01", "0.025", "-0.0251", None]
ACTION_CODE_VALUES = ["1", "2", "2", "3", "3", "9", "09", "1 ", "7", "", None]
SETTING_KEYS = [
    "COMP_TITLE",
    "COMP_STREET",
    "COMP_CITY",
    "COMP_PROV",
    "COMP_POS",
    "COMP_PHONE_AREA",
    "COMP_PHONE_NUM",
    "GST NUMBER",
    "GST_NUMBER",
    "COMP_HOMEPAGE",
    "STANDARD_TC1",
    "comp_title",
    None,
]
MARKUP = "Fruit & \"Veg\" <'1'> &amp;"
SEVERAL_LINES = "a\tb\r\n Net Sales 9\n"
EDGE_CASE_TEXTS = [
    "",
    " ",
    " ON ",
    "ON",
    "null",
    "007",
    MARKUP,
    SEVERAL_LINES,
    "市場 🥬 ${x}\\",
    None,
]
INVOICE_NUMBERS = [None, -1, 0, 1, 3, 4095, 4096, 4098, 2**40]
ONE_MICROSECOND = timedelta(microseconds=1)
SALE_TIME_OFFSETS = [
    timedelta(hours=hours) for hours in (8, 8, 8.5, 9, 9.25, 12, 23.75, 24.25, 48, -1)
]
ARRIVAL_OFFSETS = [
    timedelta(hours=hours) for hours in (7, 8, 10, 11, 12, 13.5, 30, 56, 200)
]

# Synthetic report bodies that are deliberately malformed or unusual.
EDGE_CASE_BODIES = [
    "",
    "null",
    "[{}]",
    '"text"',
    "disk full",
    '{"Store":"cut',
    '{"Store":"A"} trailing',
    '{"Store":"A"}{"Store":"B"}',
    '{"Store":"A"},{"Store":"B"}',
    '{"Store":"A"}]',
    "{'Store':'A'}",
    '{"Store":NaN}',
    '{"Store":"A",}',
    "{}",
    ' \n{"Store": "first", "Store": "last", "store": "other case", "Tenders": {"E1": {"Cash": "1"}, "E1": {}}}\r\n',
    '{"Store":null,"Date":"2024/02/30","Num_Of_Txn":"4.5","NetSales":null,"Payment":"none","Actions":{"Emp":"E1"}}',
    '{"Date":"2024-01/02","Num_Of_Txn":"x","Payment":[],"Actions":[],"NetSales":"1e-999999","Tax1":"1e99999999999"}',
    '{"Tax1":"1e99","Tax2":".5e1x","Coupon":" \\t+1,2.00005","Payout":"-.00004","NetSales":"$8.00"}',
    '{"Payment":[null,3,{"Emp":"SUMMARY: x","List":{"a":1},"Total":"7"},{"List":[null,{"PayAmt":"5."}]}]}',
    '{"COMP_TITLE":"\\ud83e\\udd6c \\"\\u00e9\\"\\n","a.b":{"":{"c":{"d":[1,[2]],"e":1.10,"f":true}}}}',
]


def generate_edge_case_tables(seed: int = 7) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_amount() -> str | None:
        return choice(HUGE_AMOUNTS if rng.random() < 0.02 else AMOUNTS)

    def make_till_row(**values) -> dict:
        day = choice(DAYS)
        loaded_at = (
            _midnight(day)
            + choice(ARRIVAL_OFFSETS)
            + choice([0, 0, 0, 1, -1]) * ONE_MICROSECOND
        )
        key_fields = {
            "store": choice(STORE_CODES),
            "dt": day,
            "ws": choice(WORKSTATIONS),
            "emp": choice(EMPLOYEE_IDS),
        }
        return {**key_fields, "loaded_at": loaded_at, **values}

    def make_invoice() -> dict:
        row = make_till_row(
            invoice_no=choice(INVOICE_NUMBERS),
            tax1=random_amount(),
            tax2=random_amount(),
        )
        invoice_time = (
            _midnight(row["dt"])
            + choice(SALE_TIME_OFFSETS)
            + choice([0, 0, 0, 1]) * ONE_MICROSECOND
        )
        return row | {
            "invoice_time": choice([invoice_time] * 12 + [None, datetime(2000, 1, 1)])
        }

    def with_duplicates(rows: list[dict]) -> list[dict]:
        redelivered_rows = [
            row | {"loaded_at": row["loaded_at"] + timedelta(hours=2)}
            for row in rows[::17]
        ]
        return rows + rows[::11] + redelivered_rows

    def make_request(request_id: int) -> dict:
        day = choice(DAYS)
        timestamps = [
            None,
            *(_midnight(day) + offset for offset in ARRIVAL_OFFSETS),
            _midnight(day) + timedelta(hours=8) + ONE_MICROSECOND,
        ]
        valid_dates = [f"{day:%Y-%m-%d}", f"{day:%Y/%m/%d}"] * 8
        malformed_dates = [f"{day:%Y-%m/%d}", f"{day} ", f"{day}\n"]
        return {
            "request_id": request_id,
            "store": choice([*STORE_CODES, "NOWHERE", None]),
            "dt_text": choice(
                [*valid_dates, *malformed_dates, "2024-2-10", "2024-02-30", "", None]
            ),
            "ws": choice([*WORKSTATIONS, "77"]),
            "report_type": choice(
                ["Receipt", "Receipt", "Report", "Report", "receipt", None]
            ),
            "status": choice(
                ["waiting"] * 4 + ["running", "completed", "completed", "Waiting", None]
            ),
            **{
                name: choice(timestamps)
                for name in ("submitted_at", "run_at", "completed_at", "print_at")
            },
            "print_by": choice(EDGE_CASE_TEXTS),
            "run_log": choice(
                [
                    None,
                    "",
                    *[
                        "".join(
                            f"\r\n{_random_log_line(rng)}"
                            for _ in range(rng.randrange(6))
                        )
                    ]
                    * 4,
                ]
            ),
        }

    def make_sales_totals_row(seq: int) -> dict:
        counter_columns = ("ext_net_sales", "ext_tax1", "ext_tax2", "ext_total_sales")
        return make_till_row(
            seq=seq,
            ws=choice([*WORKSTATIONS, "77"]),
            **{name: random_amount() for name in counter_columns},
        )

    payments = [
        make_till_row(
            invoice_no=choice(INVOICE_NUMBERS),
            method=choice(PAYMENT_METHODS),
            pay_amt=random_amount(),
            payment_discount=choice(ROUNDING_AMOUNTS),
        )
        for _ in range(600)
    ]
    payouts = [
        make_till_row(
            payout_no=choice([None, *range(30)]),
            line_amt=random_amount(),
            pay_total=random_amount(),
        )
        for _ in range(120)
    ]
    report_bodies = [
        *EDGE_CASE_BODIES,
        *(
            json.dumps(_random_saved_report(rng), indent=choice([None, 1]))
            for _ in range(20)
        ),
    ]
    patch_bodies = [
        choice([*EDGE_CASE_BODIES, *[json.dumps(_random_json_object(rng, 4))] * 30])
        for _ in report_bodies
    ]
    return {
        "payments": with_duplicates(payments),
        "payouts": with_duplicates(payouts),
        "invoices": with_duplicates([make_invoice() for _ in range(500)]),
        "action_log": with_duplicates(
            [
                make_till_row(
                    action_code=choice(ACTION_CODE_VALUES), affected_amt=random_amount()
                )
                for _ in range(500)
            ]
        ),
        "sales_totals": [
            make_sales_totals_row(seq) for seq in rng.sample(range(-50, 500), 150)
        ],
        "report_requests": [
            make_request(request_id) for request_id in rng.sample(range(-50, 5000), 400)
        ],
        "store_params": [
            {
                "seq": seq,
                "store": choice([*STORE_CODES[:-1], "IDLE"]),
                "field_id": choice(SETTING_KEYS),
                "field_value": choice(EDGE_CASE_TEXTS),
            }
            for seq in rng.sample(range(-50, 500), 150)
        ],
        "overrides": [
            {"store": "HUB", "title1": " ★Market★", "title2": None},
            {"store": "ONLY", "title2": "市場"},
        ],
        "layouts": [
            {"store": "hub", "layout": "xml_spaced"},
            {"store": "ünï/=%", "layout": "xml"},
            {"store": "", "layout": "xml"},
        ],
        "saved_reports": [
            {"file_name": f"{number}.json", "body": body}
            for number, body in enumerate(report_bodies)
        ],
        "report_patches": [
            {"file_name": f"{number}.json", "body": body}
            for number, body in enumerate(patch_bodies, 4)
        ],
    }


def _midnight(day: date) -> datetime:
    return datetime(day.year, day.month, day.day)


def _random_log_line(rng: random.Random) -> str:
    step = rng.choice(
        [
            "start",
            "reading start",
            "merge report for 1 for 2",
            "look at it",
            " for 3",
            "two\nlines",
            "",
        ]
    )
    day = rng.choice(["2024-02-29"] * 8 + ["2024-02-30"])
    utc_offset = rng.choice(
        [" +0000", " +0000", " -0000", " -0330", " +0100", "", " +0000 "]
    )
    return (
        f"{step} at {day} 10:{rng.randrange(3):02}:{rng.randrange(60):02}{utc_offset}"
    )


def _random_saved_report(rng: random.Random) -> dict:
    def random_amount() -> str | None:
        return rng.choice(
            [
                "0.00",
                "0.01",
                "0.02",
                "-0.03",
                "1,234.50",
                "2e2",
                "n/a",
                "12abc",
                "--------------",
                None,
            ]
        )

    def make_payment_section() -> dict:
        labels = rng.sample(
            ["Net Cash", "Net Debit", "Net Credit", "Pay Out", ""], rng.randrange(4)
        )
        lines = [{"Method": label, "PayAmt": random_amount()} for label in labels]
        label = rng.choice(
            ["CASHIER:   E1", "CASHIER:   ALL", "SUMMARY:      ALL", None]
        )
        return {"Emp": label, "List": lines, "Total": random_amount()}

    report = {
        "Store": rng.choice(STORE_CODES),
        "Date": rng.choice(["2023/12/04", "2023-12-05"]),
        "ws": rng.choice(WORKSTATIONS),
        "COMP_TITLE": rng.choice(EDGE_CASE_TEXTS),
        "First_Emp": rng.choice(EMPLOYEE_IDS),
        "Num_Of_Txn": rng.choice(["47", "0", 12]),
        **{
            key: random_amount()
            for key in (
                "Payout",
                "RetailSales",
                "Five_Cent_Round",
                "Coupon",
                "Tax1",
                "Tax2",
                "NetSales",
            )
        },
        "Payment": [make_payment_section() for _ in range(rng.randrange(4))],
        "Actions": [
            {
                "Emp": "E1",
                "ActionList": [
                    {"Name": "Void Items", "Value": 3},
                    {"Name": "Void Amt", "Value": random_amount()},
                ],
            }
        ],
        "Tenders": _random_json_object(rng, 3),
    }
    return {key: value for key, value in report.items() if rng.random() < 0.9}


def _random_json_object(rng: random.Random, depth: int) -> dict:
    leaves = ["text", "", 1.5, 7, False, None, [], [1, {"a": 2}]]
    keys = rng.sample(["Tenders", "Payment", "E1", "e1"], rng.randrange(4))
    return {
        key: (
            _random_json_object(rng, depth - 1)
            if depth and rng.random() < 0.6
            else rng.choice(leaves)
        )
        for key in keys
    }
