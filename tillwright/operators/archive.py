"""Parse figures and reprint receipts from saved reports, without the original till rows."""

from pyspark.sql import DataFrame

from tillwright.functions.dates import parse_business_date
from tillwright.functions.money import cast_money, parse_money
from tillwright.functions.sql import exprs, case_when_label, literal, named_struct
from tillwright.functions.variants import (
    transform_array_field,
    quote_json_integers,
    get_string,
    get_as_text,
    with_json_object,
)
from tillwright.operators.conventions import PRINTED_SETTINGS
from tillwright.operators.receipts import text_body
from tillwright.operators.snapshots import AMOUNT_KEYS, FIGURE_KEYS
from tillwright.schemas import DRAWER_KEY

# Maximum JSON nesting depth shown on a receipt: report > section list > section > line list > line.
PRINTED_LEVELS = 5

_FILE_NAME_PATTERN = r"(?s)\A([^_]*)_([0-9]{4}_[0-9]{2}_[0-9]{2})_(.*)\.json\z"
_AMOUNT_COLUMNS = (
    "retail_sales",
    "coupon",
    "five_cent_round",
    "tax1",
    "tax2",
    "net_sales",
    "payout",
)
# Each of these columns sums the payment line with the given label across a report's cashiers.
_LINE_LABELS_BY_COLUMN = {
    "cash_in_drawer": "Net Cash",
    "debit_amount": "Net Debit",
    "credit_amount": "Net Credit",
}


def with_drawer_from_file_name(files: DataFrame) -> DataFrame:
    """Add the drawer key parsed from ``file_name``. All three columns are null for an invalid report file name."""
    store, day, ws = (
        f"regexp_extract(file_name, {literal(_FILE_NAME_PATTERN)}, {group})"
        for group in (1, 2, 3)
    )
    with_date = files.select(
        "*", *exprs(dt=parse_business_date(f"replace({day}, '_', '-')"))
    )
    return with_date.select(
        "*",
        *exprs(
            store=f"IF(dt IS NULL, NULL, {store})", ws=f"IF(dt IS NULL, NULL, {ws})"
        ),
    )


def parse_saved_reports(files: DataFrame) -> DataFrame:
    """Return each file's ``status``, with its drawer key and figures if ``loaded`` or its raw ``body`` otherwise.

    ``files`` must contain the file text and the drawer key parsed from the file name. Payment line totals exclude
    the all-cashier summary section.
    """
    line = named_struct(
        label=get_string("line", "Method"),
        amount=parse_money(get_string("line", "PayAmt")),
    )
    is_summary = f"startswith({get_string('section', 'Emp')}, 'SUMMARY:')"
    section = f"IF({is_summary}, array(), {transform_array_field('section', 'List', 'line', line)})"
    raw_fields = exprs(
        status=case_when_label(
            {"bad_name": "dt IS NULL", "unreadable": "report IS NULL"},
            otherwise="loaded",
        ),
        num_txn=get_as_text("report", FIGURE_KEYS["num_txn"]),
        **{name: get_string("report", AMOUNT_KEYS[name]) for name in _AMOUNT_COLUMNS},
        lines=f"flatten({transform_array_field('report', 'Payment', 'section', section)})",
    )
    reports = with_json_object(files, "body", "report").select(
        "file_name", "body", *DRAWER_KEY, *raw_fields
    )

    def sum_lines(label: str) -> str:
        merge_expr = cast_money(
            f"so_far + IF(line.label = {literal(label)}, line.amount, 0)"
        )
        return f"aggregate(lines, {cast_money('0')}, (so_far, line) -> {merge_expr})"

    figures = {
        **{name: name for name in DRAWER_KEY},
        "num_txn": "try_cast(num_txn AS BIGINT)",
        **{
            name: cast_money(f"IF({name} IS NULL, NULL, {parse_money(name)})")
            for name in _AMOUNT_COLUMNS
        },
        **{name: sum_lines(label) for name, label in _LINE_LABELS_BY_COLUMN.items()},
    }
    loaded_figures = {
        name: f"IF(status = 'loaded', {figure}, NULL)"
        for name, figure in figures.items()
    }
    return reports.select(
        "file_name",
        "status",
        *exprs(**loaded_figures, body="IF(status = 'loaded', NULL, body)"),
    )


def with_reprint(documents: DataFrame) -> DataFrame:
    """Replace ``body``, a JSON object in the archive format, with a rendered text ``receipt``.

    Strings are decoded and integers are printed verbatim. Missing values and all other types are left blank.
    """
    payment_line = named_struct(
        label=get_string("line", "Method"), amount=get_string("line", "PayAmt")
    )
    section = named_struct(
        label=get_string("section", "Emp"),
        lines=transform_array_field("section", "List", "line", payment_line),
        total=get_string("section", "Total"),
    )
    action_line = named_struct(
        label=get_string("line", "Name"),
        count="bigint(NULL)",
        amount=get_string("line", "Value"),
    )
    operator = named_struct(
        emp=get_string("operator", "Emp"),
        lines=transform_array_field("operator", "ActionList", "line", action_line),
    )
    header = {
        field: get_string("report", key)
        for key, field in PRINTED_SETTINGS.items()
        if key != "STANDARD_TC1"
    }
    json_keys = {
        "date_text": "Date",
        **{name: name for name in ("ws", "print_at", "print_by")},
        **FIGURE_KEYS,
    }
    fields = exprs(
        header=named_struct(header),
        **{name: get_string("report", key) for name, key in json_keys.items()},
        payment=transform_array_field("report", "Payment", "section", section),
        actions=transform_array_field("report", "Actions", "operator", operator),
    )
    passthrough_cols = documents.drop("body").columns
    reports = with_json_object(
        documents.select(*passthrough_cols, *exprs(body=quote_json_integers("body"))),
        "body",
        "report",
    )
    return reports.select(*passthrough_cols, *fields).select(
        *passthrough_cols, *exprs(receipt=text_body())
    )
