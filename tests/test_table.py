from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException

from tests.support import files_written, explain_plan, collect_sorted_tuples
from tillwright.schemas import SchemaError
from tillwright.sources import table as table_module
from tillwright.sources.table import Table


@pytest.fixture
def table(spark, output):
    return Table(spark, output, ["ws"])


@pytest.fixture
def rows(spark):
    def build_df(*pairs, day="2024-01-04"):
        values_sql = ", ".join(
            f"('{ws}', DATE '{day}', {amount})" for ws, amount in pairs
        )
        return spark.sql(f"VALUES {values_sql} AS rows(ws, dt, amount)")

    return build_df


def content(table):
    return collect_sorted_tuples(table.read(), "ws", "amount")


def test_merge_replaces_all_rows_for_matching_keys_only(table, rows):
    table.merge(rows(("01", 1), ("01", 2), ("1", 3)))
    table.merge(rows(("01", 4), ("2", 5)))
    table.append(rows(("01", 6)))
    assert content(table) == [("01", 4), ("01", 6), ("1", 3), ("2", 5)]
    assert tuple(table.read().where("ws = '2'").first()) == ("2", date(2024, 1, 4), 5)


def test_merge_key_is_optional_on_read_but_must_match_on_write(
    spark, table, rows, output
):
    table.merge(rows(("1", 1)))
    table.merge(rows(("1", 2)))
    assert content(Table(spark, output)) == [("1", 2)]
    with pytest.raises(ValueError, match="always the same"):
        Table(spark, output, ["dt"]).merge(rows(("1", 3)))


def test_merge_deletes_covered_keys_missing_from_source(table, rows):
    table.replace(rows(("1", 1), ("2", 2)))
    table.merge(rows(("1", 0)).limit(0), covering=rows(("1", 0)))
    assert content(table) == [("2", 2)]


def test_empty_table_preserves_columns(table, rows):
    table.replace(rows(("1", 1)).limit(0))
    assert (table.read().columns, table.read().count()) == (["ws", "dt", "amount"], 0)


def test_failed_write_leaves_rows_and_bookmark_unchanged(table, rows):
    table.replace(rows(("1", 1)), bookmark=1)
    with pytest.raises(SparkRuntimeException):
        table.merge(
            rows(("1", 2)).repartition(2).where("assert_true(amount < rand()) IS NULL"),
            bookmark=2,
        )
    assert (content(table), table.bookmark()) == ([("1", 1)], 1)


def test_load_without_commit_marker_is_ignored(table, rows, monkeypatch):
    table.replace(rows(("1", 1)))
    with monkeypatch.context() as patch:
        patch.setattr(table_module.Folder, "write_note", lambda *_: None)
        table.append(rows(("2", 2)))
    assert content(table) == [("1", 1)]
    table.append(rows(("2", 2)))
    assert content(table) == [("1", 1), ("2", 2)]


def test_replace_retains_files_and_keeps_earlier_snapshot_readable(table, rows, output):
    table.replace(rows(("1", 1)))
    snapshot = table.read()
    original_files = set(Path(output).rglob("*"))
    table.replace(rows(("2", 2)))
    assert original_files < set(Path(output).rglob("*"))
    assert (collect_sorted_tuples(snapshot, "ws"), content(table)) == (
        [("1",)],
        [("2", 2)],
    )
    assert table.superseded() == [f"{output}/_load=1/dt=2024-01-04"]


def test_merges_are_compacted_when_max_loads_is_exceeded(table, rows, monkeypatch):
    monkeypatch.setattr(table_module, "MAX_LOADS", 2)
    table.merge(rows(("1", 1), ("2", 1), ("3", 1), ("4", 1)))
    table.merge(rows(("2", 2)))
    table.merge(rows(("3", 3)), covering=rows(("3", 0), ("4", 0)))
    assert (content(table), len(table.superseded())) == (
        [("1", 1), ("2", 2), ("3", 3)],
        4,
    )


def test_repeated_merges_into_one_partition_do_not_affect_others(table, rows, output):
    table.merge(rows(("1", 0), ("2", 0)).union(rows(("1", -1), day="2024-01-05")))
    with files_written(output) as new_files:
        for amount in range(1, 41):
            table.merge(rows(("1", amount)))
    assert {file.parent.name for file in new_files} == {"dt=2024-01-04"}
    assert content(table) == [("1", -1), ("1", 40), ("2", 0)]
    assert len(table.read().inputFiles()) <= table_module.MAX_LOADS + 1


def test_single_load_partitions_are_read_without_a_join(table, rows):
    for day in ("2024-01-04", "2024-01-05"):
        table.merge(rows(("1", 1), day=day))
    assert "Join" not in explain_plan(table.read()) and content(table) == [
        ("1", 1),
        ("1", 1),
    ]


@pytest.mark.parametrize("day", ["dt", "try_cast(ws AS DATE)"])
def test_table_without_business_date_uses_derived_or_null_partition(
    spark, rows, output, day
):
    table = Table(spark, output, ["ws"], day)
    table.merge(rows(("2024-02-01", 1), ("no date", 2), ("2024-02-02", 3)).drop("dt"))
    table.merge(rows(("2024-02-01", 4), ("no date", 5)).drop("dt"))
    assert collect_sorted_tuples(Table(spark, output).read()) == [
        ("2024-02-01", 4),
        ("2024-02-02", 3),
        ("no date", 5),
    ]


@pytest.mark.parametrize(
    "columns",
    [("ws", "dt"), ("*", "1 AS more"), ("ws", "dt", "string(amount) AS amount")],
)
def test_append_rejects_schema_mismatch(table, rows, columns):
    table.append(rows(("1", 1)))
    with pytest.raises(SchemaError):
        table.append(rows(("2", 2)).selectExpr(*columns))
    assert content(table) == [("1", 1)]
