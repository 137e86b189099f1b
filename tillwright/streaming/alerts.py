"""Alerts on operators whose refunds and voids in a business day reach a limit."""

from decimal import Decimal

from pyspark.sql import DataFrame

from tillwright.functions.money import total
from tillwright.functions.sql import exprs
from tillwright.operators.actions import IS_REVERSAL
from tillwright.operators.ordering import with_running_total
from tillwright.operators.selection import Scope
from tillwright.sources.inputs import InputTables
from tillwright.sources.table import Table
from tillwright.streaming.runner import ChangeSet, IncrementalMergeStream, run_streams

_OPERATOR_DAY_KEY = ("store", "dt", "emp")


def stream_reversal_alerts(
    inputs: InputTables, output: str, limit: Decimal = Decimal(100)
) -> Table:
    """Upsert one row into ``reversal_alerts`` per operator and business day whose reversals reach ``limit``.

    Reversals loaded after the alert timestamp do not affect it. A late-arriving reversal loaded at or before that
    timestamp updates the existing alert. Only the operator-days in the current batch are recomputed.
    """
    if limit <= 0:
        raise ValueError("The limit must be positive")
    reversals_df = inputs.stream("action_log").where(
        f"{IS_REVERSAL} AND emp IS NOT NULL"
    )

    def build_changes(batch_df: DataFrame) -> ChangeSet:
        history_df = (
            Scope(batch_df.select(*_OPERATOR_DAY_KEY)).keep(stream.landed())
            if stream.table.exists()
            else batch_df
        )
        return ChangeSet(reversal_alerts(history_df, limit))

    source_df = reversals_df.select(*_OPERATOR_DAY_KEY, "loaded_at", "affected_amt")
    stream = IncrementalMergeStream(
        source_df,
        output,
        "reversal_alerts",
        _OPERATOR_DAY_KEY,
        build_changes,
        land_by=["dt"],
    )
    run_streams(stream)
    return stream.table


def reversal_alerts(reversals_df: DataFrame, limit: Decimal) -> DataFrame:
    """Return the time each operator-day reaches ``limit``, with the reversal count and amount up to that time.

    ``limit`` must be positive. Rows are aggregated per timestamp and the running total is computed over range
    partitions, so a skewed operator key is spread across tasks.
    """
    timestamp_aggs = exprs(reversals="count(*)", amount=total("abs(affected_amt)"))
    totals_df = reversals_df.groupBy(*_OPERATOR_DAY_KEY, "loaded_at").agg(
        *timestamp_aggs
    )
    cumulative_df = with_running_total(
        totals_df, "amount", ["loaded_at"], _OPERATOR_DAY_KEY
    )
    threshold = f"{Decimal(limit):f}"
    alert_aggs = exprs(
        alerted_at="max(loaded_at)",
        reversals="sum(reversals)",
        reversal_amount=total("amount"),
    )
    return (
        cumulative_df.where(
            f"grand_total >= {threshold} AND running_total - amount < {threshold}"
        )
        .groupBy(*_OPERATOR_DAY_KEY)
        .agg(*alert_aggs)
    )
