"""Invoice-level checks: gaps in invoice numbers, taxes inconsistent with payments, and shared logins."""

import math
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import DataFrame

from tillwright.functions.dates import trunc_hour, trunc_minute
from tillwright.functions.money import average_money, cast_money, total
from tillwright.functions.sql import exprs
from tillwright.operators.ordering import with_position
from tillwright.schemas import CASHIER

INVOICE_VALUE_COLUMNS = ("dt", "ws", "emp", "invoice_time", "tax1", "tax2")
# Deduplicate invoices by keeping the earliest loaded record, breaking ties on the value columns.
EARLIEST_RECORD = f"min(struct(loaded_at, {', '.join(INVOICE_VALUE_COLUMNS)}))"

_BLOCK_BITS = 12


def invoice_number_gaps(invoices: DataFrame) -> DataFrame:
    """Find the ranges of missing invoice numbers per store, which indicate lost or deleted sales.

    Numbers are collapsed into contiguous ranges within blocks of 4,096, so only the ranges need a store-wide sort.
    """
    blocks = (
        invoices.where("invoice_no IS NOT NULL")
        .groupBy("store", *exprs(block=f"shiftright(invoice_no, {_BLOCK_BITS})"))
        .agg(*exprs(numbers="sort_array(collect_set(invoice_no))"))
    )
    range_bounds = exprs(
        first_no="filter(numbers, (number, i) -> (number - get(numbers, i - 1)) IS DISTINCT FROM 1)",
        last_no="filter(numbers, (number, i) -> (get(numbers, i + 1) - number) IS DISTINCT FROM 1)",
    )
    ranges = blocks.select("store", *range_bounds).selectExpr(
        "store", "inline(arrays_zip(first_no, last_no))"
    )
    ordered_ranges = with_position(ranges, ["first_no"], within=["store"])
    previous_ranges = ordered_ranges.selectExpr(
        "store", "position + 1 AS position", "last_no AS last_before"
    )
    gaps = ordered_ranges.join(previous_ranges, ["store", "position"]).where(
        "last_before + 1 < first_no"
    )
    return gaps.select(
        "store",
        *exprs(
            first_missing="last_before + 1",
            last_missing="first_no - 1",
            missing="first_no - last_before - 1",
        ),
    )


def invoice_tax_check(
    invoices: DataFrame,
    payments: DataFrame,
    tax1_rate: Decimal = Decimal("0.13"),
    tax2_rate: Decimal = Decimal("0.05"),
    allowance: Decimal = Decimal("0.15"),
) -> DataFrame:
    """Find invoices whose taxes imply a sales amount that is inconsistent with their payments.

    Goods may be tax-exempt and refunds are negative, so ``taxed_sales`` is valid anywhere between 0 and the pre-tax
    amount paid, with ``allowance`` as a rounding tolerance. Both sides have one row per invoice before the join.
    """
    join_keys = ["store", "invoice_no"]
    deduplicated = (
        invoices.dropna(subset=join_keys)
        .groupBy(*join_keys)
        .agg(*exprs(first=EARLIEST_RECORD))
        .select(*join_keys, "first.*")
    )
    payment_totals = payments.groupBy(*join_keys).agg(
        *exprs(payment_rows="count(*)", paid=total("pay_amt"))
    )

    # Use a common denominator so the sum needs only one division, which can be rounded exactly.
    factors = {
        tax: 1 / Fraction(str(rate))
        for tax, rate in (("tax1", tax1_rate), ("tax2", tax2_rate))
    }
    denominator = math.lcm(*(factor.denominator for factor in factors.values()))
    numerator = " + ".join(
        f"coalesce({tax}, 0) * {factor * denominator}"
        for tax, factor in factors.items()
    )
    metric_cols = exprs(
        payment_rows="coalesce(payment_rows, 0)",
        paid="coalesce(paid, 0)",
        pre_tax=cast_money("coalesce(paid, 0) - coalesce(tax1, 0) - coalesce(tax2, 0)"),
        taxed_sales=average_money(numerator, str(denominator)),
    )
    joined = deduplicated.join(payment_totals, join_keys, "left").select(
        *join_keys, "dt", "ws", "emp", "tax1", "tax2", *metric_cols
    )
    tolerance = f"{Decimal(str(allowance)):f}"
    return joined.where(
        f"taxed_sales NOT BETWEEN least(pre_tax, 0) - {tolerance} AND greatest(pre_tax, 0) + {tolerance}"
    )


def shared_logins(invoices: DataFrame) -> DataFrame:
    """Find cashiers with sales on multiple tills in the same minute, and count the overlaps per business day.

    Drawers whose timestamps all fall exactly on the hour are excluded, because their clocks do not record minutes.
    """
    sales = invoices.select(*CASHIER, "invoice_time").dropna()
    till_minutes = sales.groupBy(
        *CASHIER, *exprs(minute=trunc_minute("invoice_time"))
    ).agg(
        *exprs(
            num_txn="count(*)",
            past_the_hour=f"max(invoice_time) > {trunc_hour('max(invoice_time)')}",
        )
    )
    flagged = till_minutes.selectExpr(
        "*", "bool_or(past_the_hour) OVER (PARTITION BY store, dt, ws) AS tells_minutes"
    )
    by_minute = flagged.where("tells_minutes").groupBy("store", "dt", "emp", "minute")
    overlaps = by_minute.agg(*exprs(tills="count(*)", num_txn="sum(num_txn)")).where(
        "tills > 1"
    )
    aggs = exprs(
        minutes="count(*)",
        num_txn="sum(num_txn)",
        first_minute="min(minute)",
        last_minute="max(minute)",
    )
    return overlaps.groupBy("store", "dt", "emp").agg(*aggs)
