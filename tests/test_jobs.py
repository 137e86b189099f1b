"""Test the batch jobs, including reruns and recovery from interrupted runs."""

from datetime import datetime

import pytest

from tests.support import (
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    append_input_file,
    files_written,
    collect_dicts,
    query_duckdb,
    stopped_before_writing,
    collect_sorted_tuples,
    read_column_values,
    write_tables,
)
from tests.worked_drawer import RUN_TIME
from tillwright.jobs import intake, summaries
from tillwright.operators.summary import build_summary_exprs
from tillwright.schemas import DRAWER_KEY
from tillwright.sources.inputs import InputTables, Tills
from tillwright.sources.table import Table


def test_incremental_refresh_matches_full_summary_after_reruns_and_failure(
    spark, awkward_chain, output
):
    inputs = InputTables(spark, awkward_chain)
    for until in (
        datetime(2024, 2, 10, 10),
        datetime(2024, 2, 23, 6),
        datetime(2024, 2, 23, 6),
        datetime(2024, 1, 1),
    ):
        summaries.refresh_drawer_summary(inputs, output, until)
    with stopped_before_writing("current_summary"):
        summaries.refresh_drawer_summary(inputs, output)
    summaries.refresh_drawer_summary(inputs, output)
    current_summary = summaries.refresh_drawer_summary(inputs, output).read()
    assert_matches_reference_sql(
        current_summary.select(*DRAWER_KEY, *build_summary_exprs()),
        awkward_chain,
        "drawer_summary",
    )


def test_refresh_writes_only_affected_drawers(spark, tmp_path, output):
    inputs = InputTables(
        spark,
        write_tables(tmp_path, payments=[{"ws": ws, "pay_amt": "1"} for ws in "12"]),
    )
    summaries.refresh_drawer_summary(inputs, output)
    append_input_file(
        tmp_path,
        "payments",
        [{"ws": ws, "pay_amt": "5", "loaded_at": RUN_TIME} for ws in "23"],
    )
    with files_written(f"{output}/current_summary") as new_files:
        changes = summaries.latest_changes(
            summaries.refresh_drawer_summary(inputs, output)
        )
    assert collect_sorted_tuples(changes, "change", "net_sales") == [
        ("inserted", 5),
        ("kept", 1),
        ("updated", 6),
    ]
    assert read_column_values(new_files, "ws") == ["2", "3"]


@pytest.mark.parametrize("until", [None, at(23)])
def test_refresh_includes_late_arriving_data(spark, tmp_path, output, until):
    inputs = InputTables(
        spark,
        write_tables(
            tmp_path / "a b%20", payments=[{"pay_amt": "12"}], invoices=[{"tax1": "1"}]
        ),
    )
    summaries.refresh_drawer_summary(inputs, output, until)
    append_input_file(
        inputs.folder, "payments", [{"pay_amt": "90", "loaded_at": at(21)}]
    )
    assert collect_sorted_tuples(
        summaries.refresh_drawer_summary(inputs, output, until).read(), "net_sales"
    ) == [(101,)]


def test_refresh_does_not_double_count_after_input_compaction(spark, tmp_path, output):
    for dir_name, amounts in (("sent", "12"), ("compacted", "124")):
        inputs = InputTables(
            spark,
            write_tables(
                tmp_path / dir_name,
                payments=[{"pay_amt": amount} for amount in amounts],
            ),
        )
        current_summary = summaries.refresh_drawer_summary(inputs, output).read()
    assert collect_sorted_tuples(
        current_summary, "net_sales", "previous_net_sales"
    ) == [(7, 3)]


def test_validation_preserves_all_rows_across_clean_and_quarantine(
    spark, awkward_chain, output
):
    intake.validate_till_rows(InputTables(spark, awkward_chain), output)
    for table_name in Tills._fields:
        clean, quarantined = (
            Table(spark, f"{output}/{subdir}/{table_name}").read()
            for subdir in ("clean", "quarantine")
        )
        assert clean.where("ws IS NULL OR emp IS NULL").isEmpty()
        assert_same_rows(
            collect_dicts(clean.union(quarantined.drop("verdict"))),
            query_duckdb(awkward_chain, f"FROM {table_name}"),
        )
