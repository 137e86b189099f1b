from decimal import Decimal
from pathlib import Path

import pytest

from tests.support import collect_sorted_tuples, write_tables
from tests.worked_drawer import TABLES, request
from tillwright.cli import COMMANDS, main
from tillwright.plans.catalog import PLANS
from tillwright.sources.table import Table


@pytest.fixture
def run(spark, tmp_path, output):
    input_dir = write_tables(
        tmp_path,
        **TABLES,
        report_requests=[request(1)],
        sales_totals=[{"seq": 1, "ext_tax1": "9"}],
    )
    return lambda command: main(
        [*command.split(), "--input", input_dir, "--output", output]
    )


def test_summary_applies_cli_options(spark, run, output):
    run(
        "summary --conventions till-matched --till-totals --coupons-are-sales --store NORTH --day 2024/01/04 --ws 1"
    )
    summary_df = Table(spark, f"{output}/drawer_summary").read()
    assert collect_sorted_tuples(summary_df, "payout", "retail_sales", "ext_tax1") == [
        (50, Decimal("1769.75"), 9)
    ]


def test_serve_receipts_uses_run_time_option(run, output, capsys):
    run("serve-receipts --text-layout --run-time 2024-02-03T04:05:06")
    main(["fetch", "--output", output, "--file-name", "NORTH_2024_01_04_1.txt"])
    assert "Printed on 2024/02/03   at 04:05:06" in capsys.readouterr().out


@pytest.mark.parametrize(
    ("conventions", "label"),
    [
        ("current", "CASHIER:   E1"),
        ("plain", "CASHER:   E1"),
        ("store-day", "CASHER:      E1"),
    ],
)
def test_exported_receipt_labels_follow_selected_conventions(
    run, output, conventions, label
):
    run(f"export-receipts --conventions {conventions}")
    assert f'"{label}"' in (Path(output) / "NORTH_2024_01_04_1.txt").read_text()


def test_query_tsv_export_can_be_rerun(run, output):
    for _ in range(2):
        run("query --name coupon_totals --tsv")
    tsv = "".join(
        part.read_text() for part in Path(output).glob("coupon_totals/000002/part-*")
    )
    assert tsv == "store\tdt\tws\tcoupon\nNORTH\t2024-01-04\t1\t10.0000\n"


def test_invalid_date_or_missing_input_exits_without_traceback(run, output, capsys):
    with pytest.raises(SystemExit, match="2"):
        run("extract --day 2024-02-30")
    with pytest.raises(SystemExit, match="1"):
        main(["extract", "--input", output, "--output", output])
    assert "payments.parquet does not exist" in capsys.readouterr().err


@pytest.mark.parametrize("command", COMMANDS)
def test_every_command_prints_help(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        main([command, "--help"])
    assert f"usage: tillwright {command}" in capsys.readouterr().out


def test_lists_all_queries_with_descriptions(capsys):
    main(["queries"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == PLANS.keys() and all(
        desc.endswith(".") for desc in descriptions.values()
    )
