"""Approximate aggregations using mergeable sketches, built per task to avoid shuffling payment rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwright.functions.dates import trunc_month, trunc_week
from tillwright.functions.sql import array, exprs, named_struct

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# The sketch stores longs. Scaled by 10,000, the full range of positive amounts only fits if offset by its midpoint.
_AMOUNT_MIDPOINT = 5 * 10**14


def approx_payment_quantiles(payments: DataFrame, sketch_size: int = 8192) -> DataFrame:
    """Estimate the p50, p90 and p99 of cash and card payments, per store and chain-wide (null store).

    KLL sketches are built per store and merged for the chain. Each quantile is an observed payment amount. Results
    are exact for up to ``sketch_size`` payments. Above that they are nondeterministic, with a rank error within
    0.04% of the group size at 99% confidence by default.
    """
    sales = payments.where("method IN ('Cash', 'Debit', 'Credit') AND pay_amt > 0")
    sketch_agg = f"kll_sketch_agg_bigint(bigint((pay_amt - {_AMOUNT_MIDPOINT}) * 10000), {sketch_size})"
    store_sketches = sales.groupBy("store", "method").agg(*exprs(sketch=sketch_agg))
    exploded = store_sketches.selectExpr(
        "explode(array(store, NULL)) AS store", "method", "sketch"
    )
    merged = exploded.groupBy("store", "method").agg(
        *exprs(sketch=f"kll_merge_agg_bigint(sketch, {sketch_size})")
    )
    quantiles = {
        name: f"CAST(kll_sketch_get_quantile_bigint(sketch, {rank}D) * 0.0001 + {_AMOUNT_MIDPOINT} AS DECIMAL(19,4))"
        for name, rank in _QUANTILES.items()
    }
    return merged.select(
        "store",
        "method",
        *exprs(payment_rows="kll_sketch_get_n_bigint(sketch)", **quantiles),
    )


def approx_active_cashiers(payments: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Estimate chain-wide distinct counts of cashiers, tills and paid invoices per day, week, month and overall.

    Theta sketches are built per day and merged for longer periods. A sketch keeps the ``2 ** lg_nom_entries``
    smallest hashes: it is exact up to that many values, has a default standard error of 0.8% above that, and is
    unaffected by row order or duplicates.
    """
    distinct_cols = {"cashiers": "emp", "tills": "ws", "paid_invoices": "invoice_no"}
    sketch_aggs = {
        name: f"theta_sketch_agg(IF({column} IS NOT NULL, xxhash64(store, {column}), NULL), {lg_nom_entries})"
        for name, column in distinct_cols.items()
    }
    daily_sketches = payments.groupBy("dt").agg(
        *exprs(payment_rows="count(*)", **sketch_aggs)
    )
    period_starts = {
        "day": "dt",
        "week": trunc_week("dt"),
        "month": trunc_month("dt"),
        "all": "CAST(NULL AS DATE)",
    }
    periods = array(
        named_struct(level=f"'{level}'", period=start)
        for level, start in period_starts.items()
    )
    estimates = {
        name: f"theta_sketch_estimate(theta_union_agg({name}, {lg_nom_entries}))"
        for name in distinct_cols
    }
    return (
        daily_sketches.selectExpr("*", f"inline({periods})")
        .groupBy("level", "period")
        .agg(*exprs(payment_rows="sum(payment_rows)", **estimates))
    )
