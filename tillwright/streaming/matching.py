"""Detect invoices without a payment and payments without an invoice.

Joining the two streams directly would be many-to-many, pairing every duplicate of an invoice with every payment for
it. Instead, rows are assigned to time buckets as wide as the match tolerance and aggregated to the first and last
arrival times per invoice number and bucket. Rows are joined to this aggregate only for buckets missing the other side.
"""

from datetime import timedelta

from pyspark.sql import DataFrame

from tillwright.functions.dates import to_interval, time_bucket
from tillwright.functions.frames import broadcast_if_small, join_lookup, union_all
from tillwright.functions.money import total
from tillwright.functions.sql import exprs, is_in
from tillwright.operators.selection import filter_drawer_rows
from tillwright.schemas import CASHIER, DRAWER_KEY
from tillwright.session import checkpointed
from tillwright.sources.inputs import InputTables
from tillwright.sources.table import Table
from tillwright.streaming.runner import ChangeSet, IncrementalMergeStream, run_streams

_JOIN_SIDES = ("invoices", "payments")
_TIME_BUCKET_KEY = ("store", "invoice_no", "slot")
_COLUMNS = ("source", "invoice_no", *CASHIER, "loaded_at", "pay_amt")
# Rows with the same values in these columns always have the same match result.
_MATCH_RESULT_KEY = ["source", "store", "invoice_no", "loaded_at"]


def stream_unmatched_rows(
    inputs: InputTables, output: str, within: timedelta = timedelta(hours=2)
) -> Table:
    """Update ``unmatched_rows`` with invoices and payments that have no match in the load time tolerance ``within``.

    A row is deleted if its match is delivered in a later batch, however late. Each batch considers only rows whose
    load dates overlap its match windows, and writes only its own unmatched rows and deletes for those it resolves.
    """
    events_df = union_all(
        inputs.stream(side).selectExpr("*", f"'{side}' AS source")
        for side in _JOIN_SIDES
    )

    def build_changes(batch_df: DataFrame) -> ChangeSet:
        date_range_expr = f"sequence(date(loaded_at - {to_interval(within)}), date(loaded_at + {to_interval(within)}))"
        days = [
            day
            for (day,) in batch_df.selectExpr(f"explode({date_range_expr})")
            .distinct()
            .collect()
        ]
        date_filter = is_in("loaded_on", days) if days else "false"
        buckets_df = _find_one_sided_buckets(stream.landed().where(date_filter), within)
        unmatched_df = _find_unmatched_rows(batch_df, buckets_df, within).union(
            batch_df.where("invoice_no IS NULL").select(*_COLUMNS)
        )
        if not stream.table.exists():
            return ChangeSet(unmatched_df)
        existing_df = stream.table.read().selectExpr(
            "*", "date(loaded_at) AS loaded_on"
        )
        recheck_df = existing_df.where(f"invoice_no IS NOT NULL AND {date_filter}")
        return ChangeSet(
            unmatched_df,
            recheck_df.join(
                _find_unmatched_rows(recheck_df, buckets_df, within),
                _MATCH_RESULT_KEY,
                "left_anti",
            ),
        )

    source_df = filter_drawer_rows(events_df).selectExpr(
        *_COLUMNS, "date(loaded_at) AS loaded_on"
    )
    stream = IncrementalMergeStream(
        source_df,
        output,
        "unmatched_rows",
        _MATCH_RESULT_KEY,
        build_changes,
        land_by=["loaded_on"],
    )
    run_streams(stream)
    return stream.table


def summarize_unmatched_by_drawer(unmatched_df: DataFrame) -> DataFrame:
    """Return the unpaid invoice count and the count and amount of unmatched payments for each drawer."""
    summary_aggs = exprs(
        unpaid_invoices="count_if(source = 'invoices')",
        stray_payments="count_if(source = 'payments')",
        stray_amount=total("pay_amt"),
    )
    return unmatched_df.groupBy(*DRAWER_KEY).agg(*summary_aggs)


def _assign_time_buckets(df: DataFrame, within: timedelta) -> DataFrame:
    return df.where("invoice_no IS NOT NULL").select(
        *_COLUMNS, *exprs(slot=time_bucket("loaded_at", within))
    )


def _find_one_sided_buckets(df: DataFrame, within: timedelta) -> DataFrame:
    """Return the time buckets that contain only invoices or only payments.

    For each side, include the last arrival up to the bucket's end and the first arrival from its start.
    """
    arrival_aggs = {}
    nearest_exprs = {}
    window_spec = "PARTITION BY store, invoice_no ORDER BY slot"
    for side in _JOIN_SIDES:
        arrival_aggs[f"first_{side}"] = (
            f"min(loaded_at) FILTER (WHERE source = '{side}')"
        )
        arrival_aggs[f"last_{side}"] = (
            f"max(loaded_at) FILTER (WHERE source = '{side}')"
        )
        nearest_exprs[f"{side}_until"] = (
            f"coalesce(last_{side}, lag(last_{side}) OVER ({window_spec}))"
        )
        nearest_exprs[f"{side}_from"] = (
            f"coalesce(first_{side}, lead(first_{side}) OVER ({window_spec}))"
        )
    buckets_df = (
        _assign_time_buckets(df, within)
        .groupBy(*_TIME_BUCKET_KEY)
        .agg(*exprs(**arrival_aggs))
        .select("*", *exprs(**nearest_exprs))
    )
    is_one_sided = " OR ".join(f"first_{side} IS NULL" for side in _JOIN_SIDES)
    one_sided_df = checkpointed(
        buckets_df.where(is_one_sided).select(*_TIME_BUCKET_KEY, *nearest_exprs)
    )
    return broadcast_if_small(one_sided_df, one_sided_df.count())


def _find_unmatched_rows(
    df: DataFrame, one_sided_buckets_df: DataFrame, within: timedelta
) -> DataFrame:
    tolerance = to_interval(within)
    in_range = {
        side: f"{side}_until >= loaded_at - {tolerance} OR {side}_from <= loaded_at + {tolerance}"
        for side in _JOIN_SIDES
    }
    has_match = (
        f"IF(source = 'invoices', {in_range['payments']}, {in_range['invoices']})"
    )
    candidates_df = join_lookup(
        _assign_time_buckets(df, within), one_sided_buckets_df, _TIME_BUCKET_KEY
    )
    return candidates_df.where(f"{has_match} IS NOT TRUE").select(*_COLUMNS)
