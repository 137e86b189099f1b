"""Test the JSON jobs against pure-Python reference implementations that process one file at a time."""

import json
import re
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tests.support import (
    assert_same_rows,
    make_df,
    collect_dicts,
    query_duckdb,
    collect_sorted_tuples,
)
from tillwright.analytics.reports import audit_saved_reports
from tillwright.jobs import intake
from tillwright.operators import corrections, snapshots
from tillwright.plans.catalog import PLANS
from tillwright.session import ALLOW_DUPLICATE_KEYS_CONF, settings
from tillwright.sources.inputs import InputTables
from tillwright.sources.table import Table


@pytest.fixture(params=["medium_chain", "awkward_chain"])
def folder(request):
    return request.getfixturevalue(request.param)


def read_parsed_files(
    folder: str, table: str = "saved_reports"
) -> dict[str, dict | None]:
    def parse(body):
        try:
            value = json.loads(body, parse_constant=int)
        except ValueError:
            return None
        return value if isinstance(value, dict) else None

    return {
        row["file_name"]: parse(row["body"])
        for row in query_duckdb(folder, f"FROM {table}")
    }


def get_field(obj, key):
    return obj.get(key) if isinstance(obj, dict) else None


def enumerate_list_field(obj, key):
    value = get_field(obj, key)
    return list(enumerate(value, start=1)) if isinstance(value, list) else []


def parse_amount(text) -> Decimal:
    match = re.match(
        r"[+-]?(\d+(\.\d+)?|\.\d+)([eE][+-]?\d+)?",
        (text or "").replace(",", "").lstrip(),
    )
    if not match or abs(float(match[0])) >= 1e15:
        return Decimal(0)
    return Decimal(match[0]).quantize(Decimal("0.0001"), ROUND_HALF_UP)


def test_loads_archive_and_quarantines_malformed_files(spark, folder, output):
    def get_str(obj, key):
        return None if get_field(obj, key) is None else str(obj[key])

    def map_list(obj, key, convert):
        return (
            list(map(convert, obj[key]))
            if isinstance(get_field(obj, key), list)
            else None
        )

    def parse_date(date_str):
        try:
            return datetime.strptime(
                date_str, "%Y/%m/%d" if "/" in date_str else "%Y-%m-%d"
            ).date()
        except (TypeError, ValueError):
            return None

    def parse_section(obj):
        lines = map_list(
            obj,
            "List",
            lambda line: {
                "label": get_str(line, "Method"),
                "amount": get_str(line, "PayAmt"),
            },
        )
        return {
            "label": get_str(obj, "Emp"),
            "lines": lines,
            "total": get_str(obj, "Total"),
        }

    def parse_operator(obj):
        lines = map_list(
            obj,
            "ActionList",
            lambda line: {
                "label": get_str(line, "Name"),
                "value": get_str(line, "Value"),
            },
        )
        return {"emp": get_str(obj, "Emp"), "lines": lines}

    json_keys = {
        "store": "Store",
        "ws": "ws",
        "title": "COMP_TITLE",
        "first_emp": "First_Emp",
        "net_sales": "NetSales",
    }
    files = read_parsed_files(folder)
    expected = [
        {
            "file_name": name,
            "readable": report is not None,
            **{column: get_str(report, key) for column, key in json_keys.items()},
            "dt": parse_date(get_str(report, "Date")),
            "num_txn": (
                int(report["Num_Of_Txn"])
                if (get_str(report, "Num_Of_Txn") or "").isdigit()
                else None
            ),
            "payment": map_list(report, "Payment", parse_section),
            "actions": map_list(report, "Actions", parse_operator),
        }
        for name, report in files.items()
    ]
    assert_same_rows(
        collect_dicts(intake.load_archive(InputTables(spark, folder), output).read()),
        expected,
    )
    malformed = [
        row
        for row in query_duckdb(folder, "FROM saved_reports")
        if files[row["file_name"]] is None
    ]
    assert malformed
    assert_same_rows(
        collect_dicts(Table(spark, f"{output}/quarantine/saved_reports").read()),
        malformed,
    )


def test_parses_all_saved_amounts(spark, folder):
    def iter_amount_fields(report):
        for key in (
            "Payout",
            "RetailSales",
            "Five_Cent_Round",
            "Coupon",
            "Tax1",
            "Tax2",
            "NetSales",
        ):
            yield key, get_field(report, key)
        for i, section in enumerate_list_field(report, "Payment"):
            yield f"Payment/{i}/Total", get_field(section, "Total")
            for j, line in enumerate_list_field(section, "List"):
                yield f"Payment/{i}/List/{j}/PayAmt", get_field(line, "PayAmt")
        for i, operator in enumerate_list_field(report, "Actions"):
            for j, line in enumerate_list_field(operator, "ActionList"):
                yield f"Actions/{i}/ActionList/{j}/Value", get_field(line, "Value")

    expected = [
        {
            "file_name": name,
            "path": path,
            "shown": raw_value,
            "amount": parse_amount(raw_value),
        }
        for name, report in read_parsed_files(folder).items()
        for path, raw_value in iter_amount_fields(report)
        if isinstance(raw_value, str)
    ]
    assert_same_rows(collect_dicts(PLANS["parse_amounts"](spark, folder)), expected)


def test_audit_flags_mismatched_totals(spark, folder):
    def get_amount(obj, key):
        return parse_amount(get_field(obj, key))

    def iter_checks(report):
        taxes = get_amount(report, "Tax1") + get_amount(report, "Tax2")
        sales = get_amount(report, "RetailSales") + get_amount(
            report, "Five_Cent_Round"
        )
        yield "net_sales", 0, get_amount(report, "NetSales"), sales - taxes
        sections = enumerate_list_field(report, "Payment")
        summary_indices = {
            i
            for i, section in sections
            if (get_field(section, "Emp") or "").startswith("SUMMARY:")
        }
        cashier_total = sum(
            get_amount(section, "Total")
            for i, section in sections
            if i not in summary_indices
        )
        for i, section in sections:
            lines = [line for _, line in enumerate_list_field(section, "List")]
            net_lines = [
                line
                for line in lines
                if get_field(line, "Method") in ("Net Cash", "Net Debit", "Net Credit")
            ]
            yield "section_total", i, get_amount(section, "Total"), sum(
                get_amount(line, "PayAmt") for line in net_lines
            )
            if i in summary_indices:
                yield "summary_total", i, get_amount(section, "Total"), cashier_total

    findings = [
        {
            "file_name": name,
            "rule": rule,
            "section": section,
            "stated": stated,
            "expected": expected,
        }
        for name, report in read_parsed_files(folder).items()
        for rule, section, stated, expected in iter_checks(report)
        if abs(stated - expected) > Decimal("0.02")
    ]
    assert findings
    assert_same_rows(
        collect_dicts(PLANS["audit_saved_reports"](spark, folder)), findings
    )


def apply_patch(document: dict, patch: dict) -> dict:
    for key, value in patch.items():
        both_objects = isinstance(value, dict) and isinstance(document.get(key), dict)
        document[key] = apply_patch(document[key], value) if both_objects else value
    return document


def leaves(document: dict) -> list[dict]:
    json_types = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "list",
        dict: "object",
    }
    leaf_rows = []
    stack = [([key], value) for key, value in document.items()]
    while stack:
        path, value = stack.pop()
        kind = json_types.get(type(value), "null")
        if kind == "object" and value:
            stack += [([*path, key], child) for key, child in value.items()]
        else:
            size = len(value) if kind == "list" else None
            leaf_rows.append(
                {
                    "path": path,
                    "kind": kind,
                    "value": value if kind == "string" else None,
                    "size": size,
                }
            )
    return leaf_rows


def test_corrections_are_merged_persisted_and_idempotent(spark, folder, output):
    sources = {
        table: read_parsed_files(folder, table)
        for table in ("saved_reports", "report_patches")
    }
    readable = {
        name
        for files in sources.values()
        for name, document in files.items()
        if document is not None
    }
    expected = {
        name: apply_patch(*(files.get(name) or {} for files in sources.values()))
        for name in readable
    }

    def collect_documents(df):
        return {
            name: json.loads(body)
            for name, body in collect_sorted_tuples(
                df.where("body IS NOT NULL"), "file_name", "body"
            )
        }

    inputs = InputTables(spark, folder)
    corrected_df = intake.apply_corrections(inputs, output).read()
    assert collect_documents(corrected_df) == expected
    assert (
        collect_documents(
            corrections.merge_documents(corrected_df, inputs.read("report_patches"))
        )
        == expected
    )
    assert_same_rows(
        collect_dicts(corrections.flatten_documents(corrected_df)),
        [
            {"file_name": name, **leaf}
            for name, document in expected.items()
            for leaf in leaves(document)
        ],
    )
    malformed = sorted(
        (table, name)
        for table, files in sources.items()
        for name in files
        if files[name] is None
    )
    assert (
        collect_sorted_tuples(
            Table(spark, f"{output}/quarantine/corrections").read(),
            "source",
            "file_name",
        )
        == malformed
    )


def test_merge_preserves_explicit_nulls_and_numeric_precision(spark):
    saved_df = make_df(
        spark,
        "saved_reports",
        [{"file_name": "f", "body": '{"a":0.10000000000000000001,"b":2}'}],
    )
    patches_df = make_df(
        spark, "report_patches", [{"file_name": "f", "body": '{"b":null,"c":1e999}'}]
    )
    assert (
        corrections.merge_documents(saved_df, patches_df).first().body
        == '{"a":0.10000000000000000001,"b":null,"c":1e999}'
    )


@pytest.mark.parametrize("depth", [400, 1200, 100_000])
def test_merges_deeply_nested_documents(spark, depth):
    def make_nested_df(table, **innermost):
        bodies = {
            name: '{"k":' * depth + value + "}" * depth
            for name, value in innermost.items()
        }
        return make_df(
            spark,
            table,
            [{"file_name": name, "body": body} for name, body in bodies.items()],
        )

    saved_df = make_nested_df(
        "saved_reports",
        f='{"a":[1.0,"}",{}]}',
        alone="null",
        torn="[1,]",
        glued="1 2",
        unclosed="[",
    )
    merged_df = corrections.merge_documents(
        saved_df, make_nested_df("report_patches", f='{"b":true}')
    )
    actual = [
        (name, path[depth:], kind)
        for name, path, kind, *_ in corrections.flatten_documents(merged_df).collect()
    ]
    assert sorted(actual) == [
        ("alone", [], "null"),
        ("f", ["a"], "list"),
        ("f", ["b"], "boolean"),
    ]
    assert (
        merged_df.where("has_patch").first().body
        == '{"k":' * depth + '{"a":[1.0,"}",{}],"b":true}' + "}" * depth
    )


def test_reads_duplicate_json_keys_without_changing_session_config(spark):
    files_df = make_df(
        spark, "saved_reports", [{"file_name": "f", "body": '{"ws":"1","ws":"2"}'}]
    )
    with settings(spark, {ALLOW_DUPLICATE_KEYS_CONF: "false"}):
        assert (
            snapshots.read_snapshots(files_df).first().ws == "2"
            and spark.conf.get(ALLOW_DUPLICATE_KEYS_CONF) == "false"
        )


def test_imports_report_folder_and_quarantines_invalid_files(spark, tmp_path, output):
    def make_section(label, *amounts):
        return {
            "Emp": label,
            "List": [{"Method": "Net Cash", "PayAmt": amount} for amount in amounts],
        }

    sections = [
        make_section("CASHIER:   E1", "1,000.50", "2e1", 7),
        make_section(None, "1"),
        make_section("SUMMARY:      ALL", "99"),
    ]
    report = json.dumps(
        {
            "Num_Of_Txn": "4",
            "NetSales": "1,622.22",
            "Tax1": "n/a",
            "Tax2": 5,
            "Payment": sections,
        }
    )
    (folder := tmp_path / "reports").mkdir()
    # The empty file and the invalid date are synthetic test cases.
    for name, text in {
        "_2023_12_01_a_b .json": report,
        "N_2023_12_02_.json": "",
        "N_2023_02_30_1.json": "{}",
    }.items():
        (folder / name).write_text(text)

    assert collect_sorted_tuples(
        intake.import_report_folder(spark, str(folder), output)
    ) == [
        ("N_2023_02_30_1.json", "bad_name", *[None] * 14),
        ("N_2023_12_02_.json", "unreadable", *[None] * 14),
        ("_2023_12_01_a_b .json", "loaded", "", date(2023, 12, 1), "a_b ", 4)
        + (
            None,
            None,
            None,
            0,
            None,
            Decimal("1622.22"),
            None,
            Decimal("1021.50"),
            0,
            0,
        ),
    ]
    (folder / "N_2023_12_02_.json").write_text("{}")
    assert (
        intake.import_report_folder(
            spark, str(folder), output, "N", "2023/12/02"
        ).count()
        == 1
    )
    intake.import_report_folder(spark, str(folder), output)
    assert collect_sorted_tuples(
        Table(spark, f"{output}/imported_drawers").read(), "store", "num_txn"
    ) == [("", 4), ("N", None)]
    quarantined_df = Table(spark, f"{output}/quarantine/report_files").read()
    assert collect_sorted_tuples(quarantined_df) == [
        ("N_2023_02_30_1.json", "bad_name", "{}")
    ]


def test_reprints_all_readable_reports(spark, folder):
    patches = read_parsed_files(folder, "report_patches")
    readable = [
        name for name, report in read_parsed_files(folder).items() if report is not None
    ]
    reprints_df = PLANS["reprint_saved_reports"](spark, folder).where(
        "endswith(receipt, '<cut>\\n')"
    )
    expected = sorted((name, patches.get(name) is not None) for name in readable)
    assert collect_sorted_tuples(reprints_df, "file_name", "corrected") == expected
