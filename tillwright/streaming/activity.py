"""Event-time sales metrics. Rows with excessive till clock skew are excluded; all other late data is accepted."""

from datetime import timedelta

from pyspark.sql import DataFrame

from tillwright.functions.dates import trunc_hour, to_interval, time_bucket
from tillwright.functions.frames import join_lookup
from tillwright.functions.money import cast_money
from tillwright.functions.sql import exprs, literal
from tillwright.session import checkpointed
from tillwright.sources.inputs import InputTables
from tillwright.sources.table import Table
from tillwright.streaming.runner import (
    AppendStream,
    ChangeSet,
    IncrementalMergeStream,
    UpsertStream,
    run_streams,
)

# A sale is valid if it was ingested at most CLOCK_AHEAD before, or LONGEST_DELAY after, its till timestamp.
CLOCK_AHEAD = timedelta(hours=1)
LONGEST_DELAY = timedelta(hours=48)

_VALID_EVENT_TIME = f"loaded_at BETWEEN invoice_time - {to_interval(CLOCK_AHEAD)} AND invoice_time + {to_interval(LONGEST_DELAY)}"
_SESSION_KEY = ("store", "ws", "emp")


def stream_hourly_traffic(inputs: InputTables, output: str) -> Table:
    """Update ``hourly_traffic`` with transaction counts and tax per store and sale hour, including partial hours."""
    invoices_df = inputs.stream("invoices")
    key = ["store", "hour_start"]
    hourly_df = (
        invoices_df.where(_VALID_EVENT_TIME)
        .groupBy("store", *exprs(hour_start=trunc_hour("invoice_time")))
        .agg(
            *exprs(num_txn="count(*)", tax="sum(coalesce(tax1, 0) + coalesce(tax2, 0))")
        )
    )

    def build_changes(updated_df: DataFrame) -> ChangeSet:
        return ChangeSet(
            updated_df.select(*key, "num_txn", *exprs(tax=cast_money("tax")))
        )

    stream = UpsertStream(
        hourly_df, output, "hourly_traffic", key, build_changes, day="date(hour_start)"
    )
    quarantine_stream = AppendStream(
        invoices_df.where(f"({_VALID_EVENT_TIME}) IS NOT TRUE"),
        output,
        "quarantine/mistimed_invoices",
    )
    run_streams(stream, quarantine_stream, input_bytes=inputs.size("invoices"))
    return stream.table


def stream_cashier_sessions(
    inputs: InputTables, output: str, pause: timedelta = timedelta(minutes=30)
) -> Table:
    """Update ``cashier_sessions`` by sessionizing sales per cashier and till, with a maximum gap of ``pause``.

    New sales are pre-aggregated into one partial session per cashier, till and time bucket of length ``pause``, then
    merged with adjacent existing sessions. A busy till therefore contributes one row per bucket, and a late-arriving
    sale can merge two sessions.
    """
    sales_df = inputs.stream("invoices").where(
        f"ws IS NOT NULL AND emp IS NOT NULL AND {_VALID_EVENT_TIME}"
    )

    def build_changes(batch_df: DataFrame) -> ChangeSet:
        session_aggs = exprs(
            first_time="min(invoice_time)",
            last_time="max(invoice_time)",
            num_txn="count(*)",
        )
        partial_sessions_df = (
            batch_df.groupBy(
                *_SESSION_KEY, *exprs(slot=time_bucket("invoice_time", pause))
            )
            .agg(*session_aggs)
            .drop("slot")
        )
        if not stream.table.exists():
            return ChangeSet(_merge_sessions(partial_sessions_df, pause))

        partial_sessions_df = checkpointed(partial_sessions_df)
        bounds = exprs(
            since=f"min(first_time) - {to_interval(pause)}",
            until=f"max(last_time) + {to_interval(pause)}",
        )
        recent_df = stream.table.read(with_day=True).where(
            f"dt >= {literal(partial_sessions_df.agg(*bounds).first().since.date())}"
        )
        adjacent_df = join_lookup(
            recent_df,
            partial_sessions_df.groupBy(*_SESSION_KEY).agg(*bounds),
            _SESSION_KEY,
        )
        adjacent_df = checkpointed(
            adjacent_df.where("last_time >= since AND first_time <= until").select(
                *partial_sessions_df.columns
            )
        )
        return ChangeSet(
            _merge_sessions(partial_sessions_df.union(adjacent_df), pause),
            covering=adjacent_df,
        )

    key = [*_SESSION_KEY, "first_time"]
    source_df = sales_df.select(*_SESSION_KEY, "invoice_time")
    stream = IncrementalMergeStream(
        source_df, output, "cashier_sessions", key, build_changes, day="date(last_time)"
    )
    run_streams(stream)
    return stream.table


def _merge_sessions(sessions_df: DataFrame, pause: timedelta) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(_SESSION_KEY)} ORDER BY first_time"
    previous_end = f"max(last_time) OVER ({window_spec} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    flagged_df = sessions_df.selectExpr(
        "*", f"first_time > {previous_end} + {to_interval(pause)} AS after_pause"
    )
    numbered_df = flagged_df.selectExpr(
        "*", f"count_if(after_pause) OVER ({window_spec}) AS session"
    )
    session_aggs = exprs(
        first_time="min(first_time)", last_time="max(last_time)", num_txn="sum(num_txn)"
    )
    return (
        numbered_df.groupBy(*_SESSION_KEY, "session").agg(*session_aggs).drop("session")
    )
