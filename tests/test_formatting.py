from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from tests.support import collect_dicts
from tillwright import session
from tillwright.functions.dates import trunc_hour, to_utc_instant, format_time_of_day
from tillwright.operators.formatting import format_amounts, format_dates, parse_amounts
from tillwright.operators.nesting import nest_by, nest_to_scalar


@settings(max_examples=10, deadline=None, database=None)
@given(st.lists(st.decimals(-(10**14), 10**14, places=4), min_size=1, max_size=50))
@example(
    [
        Decimal(text)
        for text in ("1234567.891", "-1234.5", "0.125", "-0.125", "-0.001", "999.995")
    ]
)
def test_formatted_amounts_round_trip_to_nearest_cent(spark, amounts):
    amounts_sql = ", ".join(
        f"CAST('{amount:f}' AS DECIMAL(19,4))" for amount in amounts
    )
    formatted = format_amounts(
        spark.range(1).selectExpr(f"array({amounts_sql}) AS amounts")
    )
    rounded_amounts = [
        amount.quantize(Decimal("0.01"), ROUND_HALF_UP) + 0 for amount in amounts
    ]
    assert formatted.first().amounts == [f"{amount:,}" for amount in rounded_amounts]
    assert parse_amounts(formatted, ["amounts"]).first().amounts == rounded_amounts


def test_format_amounts_formats_nested_decimals_and_preserves_other_values(spark):
    struct_sql = "named_struct('odd `name`.', 1234.5, 'count', 3, 'none', CAST(NULL AS DECIMAL(9,2)))"
    df = spark.range(1).selectExpr(
        f"map('a', array(array({struct_sql}, NULL), NULL)) AS tree", "'1234.5' AS text"
    )
    expected = {"odd `name`.": "1,234.50", "count": 3, "none": None}
    assert collect_dicts(format_amounts(df)) == [
        {"tree": {"a": [[expected, None], None]}, "text": "1234.5"}
    ]


def test_parse_amounts_reads_numeric_prefix_and_returns_zero_for_invalid_input(spark):
    df = spark.range(1).selectExpr(
        "array('1,234.50', '12abc', '1e3', 'abc', '$5', '', '1e15', NULL) AS shown"
    )
    assert parse_amounts(df, ["shown"]).first().shown == [
        Decimal("1234.5"),
        12,
        1000,
        0,
        0,
        0,
        0,
        None,
    ]
    with pytest.raises(ValueError, match="No text at misspelt"):
        parse_amounts(df, ["misspelt"])


def test_timestamp_in_session_timezone_dst_gap_is_preserved(spark):
    with session.settings(spark, {"spark.sql.session.timeZone": "America/Toronto"}):
        df = spark.sql(
            "SELECT DATE '2024-03-09' AS dt, TIMESTAMP_NTZ '2024-03-10 02:30:15.5' AS print_at"
        )
        assert format_dates(df).first()[2:] == (
            "2024/03/09",
            "2024/03/10   at 02:30:15",
        )
        derived = df.selectExpr(
            trunc_hour("print_at"),
            f"unix_millis({to_utc_instant('print_at')})",
            format_time_of_day("print_at"),
        )
        assert derived.first()[:] == (
            datetime(2024, 3, 10, 2),
            1_710_037_815_500,
            "02:30:15",
        )


@pytest.fixture
def keyed_rows(spark):
    return spark.sql("""
        VALUES ('g', 'a', 'x', 1, 2), ('g', 'a', 'x', 5, 1), ('g', 'a', 'y', 2, 3), ('g', NULL, 'z', 3, 4)
        AS rows(grp, k1, k2, k3, seq)""")


def test_nest_by_uses_last_key_as_leaf_without_value_columns(keyed_rows):
    nested = nest_by(keyed_rows, ["grp"], ["k1", "k2", "k3"], ["seq"])
    assert collect_dicts(nested) == [
        {"grp": "g", "tree": {"a": {"x": {1: 1, 5: 5}, "y": {2: 2}}}, "leaves": 3}
    ]


def test_nest_to_scalar_uses_last_key_of_latest_row_as_value(keyed_rows):
    nested = nest_to_scalar(keyed_rows, ["grp"], ["k1", "k2", "k3"], ["seq"])
    assert collect_dicts(nested) == [
        {"grp": "g", "tree": {"a": {"x": 1, "y": 2}}, "leaves": 2}
    ]


@pytest.mark.parametrize("nest", [nest_by, nest_to_scalar])
def test_nesting_builds_leaf_from_remaining_columns(keyed_rows, nest):
    assert collect_dicts(nest(keyed_rows, ["grp"], ["k1"], ["seq"]))[0]["tree"] == {
        "a": {"k2": "y", "k3": 2}
    }
