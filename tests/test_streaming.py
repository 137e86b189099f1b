"""Test streaming queries across micro-batches and restarts, comparing final results with reference SQL."""

from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pytest
from tests.support import (
    DAY,
    assert_matches_reference_sql,
    assert_same_rows,
    at,
    append_input_file,
    collect_dicts,
    query_duckdb,
    stopped_before_writing,
    collect_sorted_tuples,
    write_tables,
)
from tillwright.sources.inputs import InputTables
from tillwright.streaming import activity, alerts, current, matching


def delete_last_commit(output_dir: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash between writing a batch and committing it."""
    for commits_dir in Path(output_dir).glob("checkpoints/**/commits"):
        last_batch_id = max(
            int(commit_file.name) for commit_file in commits_dir.glob("[0-9]*")
        )
        for commit_file in (
            commits_dir / str(last_batch_id),
            commits_dir / f".{last_batch_id}.crc",
        ):
            commit_file.unlink(missing_ok=True)


def test_stream_recovers_from_failure_before_merging_batches(
    spark, awkward_chain, output
):
    inputs = InputTables(spark, awkward_chain, files_per_batch=1)
    with stopped_before_writing("first_invoices"):
        current.stream_first_invoices(inputs, output)
    first_invoices = current.stream_first_invoices(inputs, output).read()
    assert_matches_reference_sql(first_invoices, awkward_chain, "stream_first_invoices")
    quarantined = spark.read.parquet(f"{output}/quarantine/unnumbered_invoices")
    assert_same_rows(
        collect_dicts(quarantined),
        query_duckdb(awkward_chain, "FROM invoices WHERE invoice_no IS NULL"),
    )


def test_deduplication_keeps_earliest_invoice_without_streaming_state(
    spark, tmp_path, output
):
    next_week = DAY + timedelta(days=7)
    inputs = InputTables(
        spark,
        write_tables(
            tmp_path, invoices=[{"invoice_no": invoice_no} for invoice_no in (1, 2, 3)]
        ),
    )
    current.stream_first_invoices(inputs, output)
    earlier = {"invoice_no": 1, "ws": None, "loaded_at": at(21)}
    later = {"invoice_no": 2, "loaded_at": at(23)}
    append_input_file(
        tmp_path,
        "invoices",
        [
            invoice | {"dt": next_week}
            for invoice in (earlier, earlier, later, {"invoice_no": 4})
        ],
    )
    stored_invoices = collect_sorted_tuples(
        current.stream_first_invoices(inputs, output).read(), "invoice_no", "dt", "ws"
    )
    assert stored_invoices == [
        (1, next_week, None),
        (2, DAY, "1"),
        (3, DAY, "1"),
        (4, next_week, "1"),
    ]
    assert not list(Path(output).glob("checkpoints/**/state"))


def test_late_invoice_merges_two_sessions(spark, tmp_path, output):
    inputs = InputTables(
        spark,
        write_tables(
            tmp_path, invoices=[{"invoice_time": at(9)}, {"invoice_time": at(10)}]
        ),
    )
    assert activity.stream_cashier_sessions(inputs, output).read().count() == 2
    append_input_file(
        tmp_path,
        "invoices",
        [{"invoice_time": at(9, 30), "loaded_at": at(9, 30) + timedelta(hours=48)}],
    )
    sessions = activity.stream_cashier_sessions(inputs, output).read()
    assert collect_sorted_tuples(sessions, "first_time", "last_time", "num_txn") == [
        (at(9), at(10), 3)
    ]


def test_hourly_traffic_quarantines_invalid_event_times_and_counts_late_data(
    spark, tmp_path, output
):
    next_week = at(9) + timedelta(days=7)
    invoices = [
        {"invoice_time": next_week, "loaded_at": next_week},
        {"invoice_no": 1, "invoice_time": next_week},
    ]
    inputs = InputTables(
        spark, write_tables(tmp_path, invoices=[*invoices, {"invoice_no": 2}])
    )
    activity.stream_hourly_traffic(inputs, output)
    assert collect_sorted_tuples(
        spark.read.parquet(f"{output}/quarantine/mistimed_invoices"), "invoice_no"
    ) == [(1,), (2,)]
    append_input_file(tmp_path, "invoices", [{"invoice_time": at(9)}])
    assert collect_sorted_tuples(
        activity.stream_hourly_traffic(inputs, output).read(), "hour_start"
    ) == [(at(9),), (next_week,)]


def test_late_payments_resolve_unmatched_invoices(spark, tmp_path, output):
    paid = {"invoice_no": 1}
    unpaid = {"invoice_no": 2}
    next_week = {"invoice_no": 3, "loaded_at": at(9) + timedelta(7)}
    inputs = InputTables(
        spark, write_tables(tmp_path, invoices=[paid, unpaid, next_week])
    )
    assert matching.stream_unmatched_rows(inputs, output).read().count() == 3
    append_input_file(
        tmp_path,
        "payments",
        [paid | {"loaded_at": at(22) + timedelta(hours=2)}, next_week],
    )
    assert collect_sorted_tuples(
        matching.stream_unmatched_rows(inputs, output).read(), "invoice_no"
    ) == [(2,)]


def test_alert_is_not_duplicated_when_same_timestamp_spans_batches(
    spark, tmp_path, output
):
    def make_refund(hour):
        return {"action_code": "2", "affected_amt": "-4", "loaded_at": at(hour)}

    inputs = InputTables(
        spark, write_tables(tmp_path, action_log=[make_refund(9), make_refund(10)])
    )
    alerts.stream_reversal_alerts(inputs, output, limit=Decimal(8))
    append_input_file(tmp_path, "action_log", [make_refund(10), make_refund(11)])
    stored_alerts = alerts.stream_reversal_alerts(
        inputs, output, limit=Decimal(8)
    ).read()
    assert collect_sorted_tuples(
        stored_alerts, "alerted_at", "reversals", "reversal_amount"
    ) == [(at(10), 3, 12)]
