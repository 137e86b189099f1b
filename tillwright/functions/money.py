"""SQL expressions for monetary amounts, which stay exact decimals until formatted for output."""

from tillwright.functions.sql import literal, sum_where

# Matches a leading number: optional sign, digits with an optional fraction or a fraction alone, optional exponent.
_LEADING_NUMBER_PATTERN = r"^\s*([+-]?(?:\d+(?:\.\d+)?|\.\d+)(?:[eE][+-]?\d+)?)"


def cast_money(amount: str) -> str:
    """Cast an amount to the decimal type used for all monetary totals."""
    return f"CAST({amount} AS DECIMAL(29,4))"


def total(amount: str, where: str | None = None) -> str:
    """Sum an amount over a group, optionally filtered by ``where``. Return 0 if there are no non-null values."""
    return cast_money(f"coalesce({sum_where(amount, where)}, 0)")


def average_money(amount: str, count: str) -> str:
    """Return ``amount / count`` rounded to the cent, half away from zero, or null if the count is 0.

    The quotient is first truncated to a tenth of a cent to avoid double rounding.
    """
    truncated_amount = f"(({amount}) - ({amount}) % ({count} * 0.001))"
    return f"IF({count} > 0, CAST({truncated_amount} / {count} AS DECIMAL(29,2)), NULL)"


def safe_divide(numerator: str, denominator: str) -> str:
    """Return ``numerator / denominator`` as a double, or null if the denominator is 0."""
    return f"try_divide(CAST({numerator} AS DOUBLE), CAST({denominator} AS DOUBLE))"


def format_money(amount: str) -> str:
    """Format an amount like ``-1,234.50``. Calling ``round`` first rounds half away from zero and avoids ``-0.00``."""
    return f"format_number(round({amount}, 2), 2)"


def parse_money(text: str) -> str:
    """Parse the leading amount in a string, ignoring commas. Return 0 if it is missing or overflows."""
    number = f"regexp_extract(replace({text}, ',', ''), {literal(_LEADING_NUMBER_PATTERN)}, 1)"
    # Skip the decimal cast for near-zero values, since rounding a value like 1e-99999999 would take minutes.
    amount = f"IF(abs(try_cast({number} AS DOUBLE)) > 1e-5, try_cast({number} AS DECIMAL(19,4)), NULL)"
    return f"coalesce({amount}, 0)"
