"""Input table schemas, and the keys and codes shared across the package."""

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STORE_DAY_KEY = ("store", "dt")
DRAWER_KEY = (*STORE_DAY_KEY, "ws")
CASHIER = (*DRAWER_KEY, "emp")

# Operator actions shown on reports, mapped to the codes that the tills log.
ACTION_CODES = {"delete": "1", "refund": "2", "void": "3", "discount": "9"}

# The amount column used for each table's control totals.
AMOUNT_COLUMNS = {
    "payments": "pay_amt",
    "payouts": "line_amt",
    "invoices": "tax1",
    "action_log": "affected_amt",
}

TEXT = StringType()
NUMBER = LongType()
DATE = DateType()
TIME = TimestampNTZType()
MONEY = DecimalType(19, 4)


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_CASHIER_FIELDS = {"store": TEXT, "dt": DATE, "ws": TEXT, "emp": TEXT}

SCHEMAS = {
    "payments": _build_schema(
        invoice_no=NUMBER,
        **_CASHIER_FIELDS,
        method=TEXT,
        pay_amt=MONEY,
        payment_discount=MONEY,
        loaded_at=TIME,
    ),
    "payouts": _build_schema(
        payout_no=NUMBER,
        **_CASHIER_FIELDS,
        line_amt=MONEY,
        pay_total=MONEY,
        loaded_at=TIME,
    ),
    "invoices": _build_schema(
        invoice_no=NUMBER,
        **_CASHIER_FIELDS,
        invoice_time=TIME,
        tax1=MONEY,
        tax2=MONEY,
        loaded_at=TIME,
    ),
    "action_log": _build_schema(
        **_CASHIER_FIELDS, action_code=TEXT, affected_amt=MONEY, loaded_at=TIME
    ),
    "sales_totals": _build_schema(
        seq=NUMBER,
        store=TEXT,
        dt=DATE,
        ws=TEXT,
        ext_net_sales=MONEY,
        ext_tax1=MONEY,
        ext_tax2=MONEY,
        ext_total_sales=MONEY,
    ),
    "report_requests": _build_schema(
        request_id=NUMBER,
        store=TEXT,
        dt_text=TEXT,
        ws=TEXT,
        report_type=TEXT,
        status=TEXT,
        submitted_at=TIME,
        run_at=TIME,
        completed_at=TIME,
        print_by=TEXT,
        print_at=TIME,
        run_log=TEXT,
    ),
    "store_params": _build_schema(
        seq=NUMBER, store=TEXT, field_id=TEXT, field_value=TEXT
    ),
    "overrides": _build_schema(store=TEXT, title1=TEXT, title2=TEXT),
    "layouts": _build_schema(store=TEXT, layout=TEXT),
    "saved_reports": _build_schema(file_name=TEXT, body=TEXT),
    "report_patches": _build_schema(file_name=TEXT, body=TEXT),
}


class SchemaError(ValueError):
    """Raised when a declared column is missing from a source or load, or has the wrong type."""


def require_columns(actual: StructType, expected: StructType, source: str) -> None:
    """Raise a ``SchemaError`` listing any expected columns that are missing from ``actual`` or have the wrong type."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    mismatches = [
        f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
        for field in expected
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if mismatches:
        raise SchemaError(f"{source}: {'; '.join(mismatches)}")
