"""Serialize formatted reports to the archive's JSON format, parse archived reports and extract their amounts."""

from pyspark.sql import DataFrame

from tillwright.functions.dates import parse_business_date
from tillwright.functions.money import parse_money
from tillwright.functions.sql import array, exprs, literal, named_struct
from tillwright.functions.text import file_name
from tillwright.functions.variants import (
    transform_array_field,
    get_array,
    get_string,
    get_as_text,
    with_json_object,
)
from tillwright.operators.conventions import PRINTED_SETTINGS
from tillwright.operators.summary import TILL_TOTALS, build_summary_exprs
from tillwright.schemas import DRAWER_KEY

SNAPSHOT_FILE = file_name("json")
REPORT_FILE = file_name("json", prefix="summary_")

# Map summary columns to the archive's JSON keys. Unmapped columns use their own name as the key.
AMOUNT_KEYS = {
    "payout": "Payout",
    "retail_sales": "RetailSales",
    "five_cent_round": "Five_Cent_Round",
    "coupon": "Coupon",
    "tax1": "Tax1",
    "tax2": "Tax2",
    "net_sales": "NetSales",
}
FIGURE_KEYS = {
    "first_emp": "First_Emp",
    "start_time": "Start_Time",
    "num_txn": "Num_Of_Txn",
    **AMOUNT_KEYS,
}

_OUTLINE_SCHEMA = """
    Store STRING, Date STRING, ws STRING, COMP_TITLE STRING, First_Emp STRING, Num_Of_Txn STRING, Payout STRING,
    NetSales STRING, Payment ARRAY<STRUCT<Emp: STRING>>, Actions ARRAY<STRUCT<Emp: STRING>>"""


def build_snapshot_files(documents: DataFrame) -> DataFrame:
    """Serialize each formatted document to one JSON object, with its archive ``file_name``."""
    body = build_json_body(documents, as_archived=True)
    return documents.select(
        *DRAWER_KEY, *exprs(layout="'json'", file_name=SNAPSHOT_FILE, body=body)
    )


def report_files(documents: DataFrame) -> DataFrame:
    """Serialize each formatted document to JSON, with the ``file_name`` that the office's PDF generator expects."""
    return documents.select(
        *DRAWER_KEY,
        *exprs(layout="'json'", file_name=REPORT_FILE, body=build_json_body(documents)),
    )


def build_json_body(documents: DataFrame, as_archived: bool = False) -> str:
    """Build SQL that serializes a formatted document to JSON, including null fields.

    Each operator action line has a count and an amount, one of which is null. With ``as_archived``, only the
    non-null one is written, as ``Value``.
    """
    payment_line = named_struct(
        pos="line.pos", Method="line.label", PayAmt="line.amount"
    )
    section = named_struct(
        pos="section.pos",
        Emp="section.label",
        List=f"transform(section.lines, line -> {payment_line})",
        Total="section.total",
    )
    count_or_amount = (
        "coalesce(CAST(line.count AS VARIANT), CAST(line.amount AS VARIANT))"
    )
    value_fields = (
        {"Value": count_or_amount}
        if as_archived
        else {"Count": "line.count", "Amount": "line.amount"}
    )
    action_line = named_struct(pos="line.pos", Name="line.label", **value_fields)
    operator = named_struct(
        Emp="operator.emp",
        ActionList=f"transform(operator.lines, line -> {action_line})",
    )
    fields = {
        "Store": "store",
        "Date": "date_text",
        **{name: name for name in ("dt", "ws", "print_at", "print_by")},
        **{
            key: f"header.{field}"
            for key, field in PRINTED_SETTINGS.items()
            if key != "STANDARD_TC1"
        },
        "COMP_TITLE1": "header.title1",
        "COMP_TITLE2": "header.title2",
        **{FIGURE_KEYS.get(name, name): name for name in build_summary_exprs()},
        **{name: name for name in TILL_TOTALS if name in documents.columns},
        "Num_Of_Txn": "CAST(num_txn AS STRING)",
        "Payment": f"transform(payment, section -> {section})",
        "Actions": f"transform(actions, operator -> {operator})",
    }
    return f"to_json({named_struct(fields)}, map('ignoreNullFields', 'false'))"


def parse_outline(body_col: str) -> str:
    """Build SQL that parses ``build_json_body`` output into a struct of identifying fields and array sizes."""
    parsed = (
        f"from_json({body_col}, {literal(_OUTLINE_SCHEMA)}, map('mode', 'FAILFAST'))"
    )
    fields = named_struct(
        store="saved.Store",
        date_text="saved.Date",
        ws="saved.ws",
        title="saved.COMP_TITLE",
        **{
            name: f"saved.{FIGURE_KEYS[name]}"
            for name in ("first_emp", "num_txn", "payout", "net_sales")
        },
        sections="array_size(saved.Payment)",
        operators="array_size(saved.Actions)",
    )
    return f"transform(array({parsed}), saved -> {fields})[0]"


def read_snapshots(saved_reports: DataFrame) -> DataFrame:
    """Parse archived reports into typed, nested columns. Files that are not ``readable`` retain only their name."""
    payment_line = named_struct(
        label=get_as_text("line", "Method"), amount=get_as_text("line", "PayAmt")
    )
    section = named_struct(
        label=get_as_text("section", "Emp"),
        lines=f"transform({get_array('section', 'List')}, line -> {payment_line})",
        total=get_as_text("section", "Total"),
    )
    action_line = named_struct(
        label=get_as_text("line", "Name"), value=get_as_text("line", "Value")
    )
    operator = named_struct(
        emp=get_as_text("operator", "Emp"),
        lines=f"transform({get_array('operator', 'ActionList')}, line -> {action_line})",
    )
    columns = exprs(
        readable="report IS NOT NULL",
        store=get_as_text("report", "Store"),
        dt=parse_business_date(get_as_text("report", "Date")),
        ws=get_as_text("report", "ws"),
        title=get_as_text("report", "COMP_TITLE"),
        first_emp=get_as_text("report", "First_Emp"),
        num_txn=f"try_cast({get_as_text('report', 'Num_Of_Txn')} AS BIGINT)",
        net_sales=get_as_text("report", "NetSales"),
        payment=f"transform({get_array('report', 'Payment')}, section -> {section})",
        actions=f"transform({get_array('report', 'Actions')}, operator -> {operator})",
    )
    return with_json_object(saved_reports, "body", "report").select(
        "file_name", *columns
    )


def find_unreadable_files(files: DataFrame) -> DataFrame:
    """Return the name and content of every file whose ``body`` is not a single valid JSON object."""
    return (
        with_json_object(files, "body", "report").where("report IS NULL").drop("report")
    )


def extract_saved_amounts(saved_reports: DataFrame) -> DataFrame:
    """Return one row per archived amount, with its JSON ``path``, display text (``shown``) and parsed ``amount``."""

    def build_entry(parent: str, key: str, path_prefix: str = "''") -> str:
        return named_struct(
            path=f"concat({path_prefix}, '{key}')", shown=get_string(parent, key)
        )

    payment_entry = build_entry(
        "line", "PayAmt", "'Payment/', i + 1, '/List/', j + 1, '/'"
    )
    total_entry = build_entry("section", "Total", "'Payment/', i + 1, '/'")
    section_entries = f"concat(array({total_entry}), {transform_array_field('section', 'List', '(line, j)', payment_entry)})"
    action_entry = build_entry(
        "line", "Value", "'Actions/', i + 1, '/ActionList/', j + 1, '/'"
    )
    operator_entries = transform_array_field(
        "operator", "ActionList", "(line, j)", action_entry
    )
    entries = [
        array(build_entry("report", key) for key in AMOUNT_KEYS.values()),
        f"flatten({transform_array_field('report', 'Payment', '(section, i)', section_entries)})",
        f"flatten({transform_array_field('report', 'Actions', '(operator, i)', operator_entries)})",
    ]
    parsed_df = with_json_object(saved_reports, "body", "report")
    raw_amounts_df = parsed_df.selectExpr(
        "file_name", f"inline(concat({', '.join(entries)}))"
    ).where("shown IS NOT NULL")
    return raw_amounts_df.select("*", *exprs(amount=parse_money("shown")))
