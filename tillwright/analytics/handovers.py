"""Cashier turns and handovers at each drawer."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwright.functions.sql import exprs
from tillwright.operators.ordering import with_range_bucket
from tillwright.operators.selection import Scope
from tillwright.schemas import CASHIER, DRAWER_KEY
from tillwright.session import checkpointed


def cashier_handovers(
    invoices: DataFrame, invoices_per_task: int = 50_000
) -> DataFrame:
    """Sessionize each drawer's invoices into turns (consecutive invoices by one cashier), with the previous cashier.

    A typical drawer is sorted in a single task. To handle skew, drawers with more than ``invoices_per_task``
    invoices are split into time slices, which are sessionized independently and then merged.
    """
    sales = (
        invoices.select(*CASHIER, "invoice_time")
        .dropna()
        .selectExpr("*", "1L AS num_txn")
    )
    skewed_drawers = Scope(
        sales.groupBy(*DRAWER_KEY)
        .count()
        .where(f"count > {invoices_per_task}")
        .drop("count")
    )
    if skewed_drawers.is_empty:
        return _sessionize_turns(sales, DRAWER_KEY)

    sales_by_time = (
        skewed_drawers.keep(sales)
        .groupBy(*CASHIER, "invoice_time")
        .agg(*exprs(num_txn="count(*)"))
    )
    partial_turns = _sessionize_turns(
        with_range_bucket(sales_by_time, [*DRAWER_KEY, "invoice_time", "emp"]),
        (*DRAWER_KEY, "slice"),
    )
    return _sessionize_turns(skewed_drawers.leave_out(sales), DRAWER_KEY).unionByName(
        _merge_turns_across_slices(checkpointed(partial_turns))
    )


def _sessionize_turns(sales: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)} ORDER BY invoice_time, emp"
    numbered = sales.selectExpr(
        "*", f"lag(emp) OVER ({window}) AS previous_emp"
    ).select(
        "*",
        *exprs(
            turn_no=f"int(count_if(emp IS DISTINCT FROM previous_emp) OVER ({window}))",
            first_time="invoice_time",
            last_time="invoice_time",
        ),
    )
    return _aggregate_turns(numbered, keys)


def _merge_turns_across_slices(partial_turns: DataFrame) -> DataFrame:
    """Renumber per-slice turns across each drawer and merge those that span a slice boundary."""
    window = "PARTITION BY store, dt, ws ORDER BY slice"
    slice_offsets = (
        partial_turns.groupBy(*DRAWER_KEY, "slice")
        .agg(
            *exprs(
                turns="max(turn_no)",
                opener="min_by(emp, turn_no)",
                closer="max_by(emp, turn_no)",
            )
        )
        .selectExpr("*", f"lag(closer) OVER ({window}) AS holder")
        .selectExpr(
            "*", f"sum(turns - int(opener <=> holder)) OVER ({window}) - turns AS shift"
        )
    )
    renumbered = partial_turns.join(slice_offsets, [*DRAWER_KEY, "slice"]).withColumns(
        {
            "turn_no": expr("int(turn_no + shift)"),
            "previous_emp": expr("coalesce(previous_emp, holder)"),
        }
    )
    return _aggregate_turns(renumbered, DRAWER_KEY)


def _aggregate_turns(partial_turns: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    turn_aggs = exprs(
        previous_emp="max(nullif(previous_emp, emp))",
        first_time="min(first_time)",
        last_time="max(last_time)",
        num_txn="sum(num_txn)",
    )
    return partial_turns.groupBy(*keys, "turn_no", "emp").agg(*turn_aggs)
