"""Helpers for building small test inputs and comparing results."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager, redirect_stdout
from datetime import date, datetime
from decimal import Decimal
from io import StringIO
from itertools import count
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from tillwright.plans.statements import get_statement
from tillwright.schemas import MONEY, SCHEMAS
from tillwright.sources.files import Folder
from tillwright.sources.inputs import Tills

DAY = date(2024, 1, 4)
_DEFAULTS = {
    "store": "NORTH",
    "dt": DAY,
    "ws": "1",
    "emp": "E1",
    "loaded_at": datetime(2024, 1, 4, 22),
}
_FILE_MTIMES = count(1_700_000_000)


def at(hour: int, minute: int = 0, second: int = 0, micros: int = 0) -> datetime:
    return datetime(DAY.year, DAY.month, DAY.day, hour, minute, second, micros)


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    """Build the named input as an Arrow table. Amounts may be strings; omitted columns use ``_DEFAULTS`` or null."""
    money_cols = {field.name for field in SCHEMAS[name] if field.dataType == MONEY}
    records = [
        _DEFAULTS
        | row
        | {c: Decimal(row[c]) for c in money_cols if row.get(c) is not None}
        for row in rows
    ]
    return pa.Table.from_pylist(records, to_arrow_schema(SCHEMAS[name]))


def make_df(spark, name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(name, rows), SCHEMAS[name])


def tills(spark, **tables: list[dict]) -> Tills:
    return Tills(
        *(make_df(spark, name, tables.get(name, [])) for name in Tills._fields)
    )


def append_input_file(folder, name: str, rows: list[dict]) -> None:
    """Append a Parquet file to an input table, with a later modification time than all previous files."""
    table_dir = Path(folder) / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    mtime = next(_FILE_MTIMES)
    pq.write_table(make_arrow_table(name, rows), table_dir / f"{mtime}.parquet")
    os.utime(table_dir / f"{mtime}.parquet", (mtime, mtime))


def write_tables(folder, files: int = 1, **tables: list[dict]) -> str:
    """Write every input table (empty by default) as ``files`` consecutive part files and return the folder path."""
    for name in SCHEMAS:
        for chunk in split_rows(tables.get(name, []), files):
            append_input_file(folder, name, chunk)
    return str(folder)


def split_rows(rows: list, num_chunks: int) -> list[list]:
    return [
        rows[len(rows) * i // num_chunks : len(rows) * (i + 1) // num_chunks]
        for i in range(num_chunks)
    ]


@contextmanager
def stopped_before_writing(table: str) -> Iterator[None]:
    """Simulate a job failure after the table's data files are written but before the load is committed."""
    original_write_note = Folder.write_note

    def failing_write_note(folder: Folder, name: str, text: str) -> None:
        if Path(folder.path).parent.name == table:
            raise InterruptedError(table)
        original_write_note(folder, name, text)

    with mock.patch.object(Folder, "write_note", failing_write_note), pytest.raises(
        InterruptedError
    ):
        yield


def explain_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


@contextmanager
def files_written(folder: str) -> Iterator[list[Path]]:
    """Yield a list that is populated on exit with the Parquet files the block created under ``folder``."""
    existing_files = set(Path(folder).rglob("*.parquet"))
    new_files = []
    yield new_files
    new_files += set(Path(folder).rglob("*.parquet")) - existing_files


def read_column_values(files: list[Path], column: str) -> list:
    return sorted(
        value
        for file in files
        for value in pq.ParquetFile(file).read()[column].to_pylist()
    )


def collect_dicts(df: DataFrame) -> list[dict]:
    return [row.asDict(recursive=True) for row in df.collect()]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    rows = (tuple(row) for row in (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def query_duckdb(folder: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the input tables in ``folder`` and return the rows as dicts."""
    with duckdb.connect() as conn:
        for name in SCHEMAS:
            path = Path(folder) / f"{name}.parquet"
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(name)
        result = conn.execute(sql)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def assert_matches_reference_sql(df: DataFrame, folder: str, query_name: str) -> None:
    expected = query_duckdb(folder, get_statement(query_name))
    if expected:
        assert df.columns == list(expected[0])
    assert_same_rows(collect_dicts(df), expected)


def assert_same_rows(actual: list[dict], expected: list[dict]) -> None:
    """Assert that rows match in any order, including duplicates. Only floats are compared with a tolerance."""
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        within_tolerance = {
            key: expected_row[key]
            for key, value in actual_row.items()
            if isinstance(value, float)
            and expected_row[key] is not None
            and math.isclose(value, expected_row[key], abs_tol=1e-12)
        }
        assert actual_row | within_tolerance == expected_row


def _sort_key(value) -> str:
    if isinstance(value, dict):
        return repr([(key, _sort_key(value[key])) for key in sorted(value)])
    if isinstance(value, list):
        return repr([_sort_key(item) for item in value])
    if isinstance(value, Decimal | int):
        return f"{Decimal(value) + 0:.4f}"
    return "" if isinstance(value, float) else repr(value)
