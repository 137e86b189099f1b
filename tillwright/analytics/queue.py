"""Backlog and latency metrics for the report request queue."""

from pyspark.sql import DataFrame

from tillwright.functions.dates import trunc_hour, to_utc_instant
from tillwright.functions.sql import exprs, named_struct
from tillwright.operators.ordering import with_running_total
from tillwright.operators.requests import parse_logged_steps


def queue_backlog(requests: DataFrame) -> DataFrame:
    """Return hourly counts of submitted and started requests, the closing backlog and the longest wait in seconds."""
    has_started = "status IN ('running', 'completed') AND run_at >= submitted_at"
    valid_requests = requests.where(
        f"submitted_at IS NOT NULL AND (status = 'waiting' OR {has_started})"
    )
    wait_seconds = f"(unix_micros({to_utc_instant('run_at')}) - unix_micros({to_utc_instant('submitted_at')})) div 1000000"
    start_time = f"IF({has_started}, run_at, NULL)"
    events = valid_requests.selectExpr(
        f"stack(2, submitted_at, NULL, {start_time}, {wait_seconds}) AS (time, wait)"
    )
    hourly_stats = (
        events.where("time IS NOT NULL")
        .groupBy(*exprs(hour_start=trunc_hour("time")))
        .agg(
            *exprs(
                submitted="count_if(wait IS NULL)",
                started="count(wait)",
                longest_wait="max(wait)",
            )
        )
    )
    return with_running_total(
        hourly_stats, "submitted - started", ["hour_start"]
    ).selectExpr(
        "hour_start", "submitted", "started", "running_total AS backlog", "longest_wait"
    )


def request_step_timings(requests: DataFrame) -> DataFrame:
    """Summarize the seconds from each logged step to the next, per report type and step, using the lower median."""
    log_entry = named_struct(
        step="substring_index(line.step, ' for ', 1)",
        at="unix_seconds(try_to_timestamp(line.stamp, 'yyyy-MM-dd HH:mm:ss xx'))",
    )
    valid_lines = f"filter(transform({parse_logged_steps('run_log')}, line -> {log_entry}), line -> line.at IS NOT NULL)"
    duration = named_struct(step="line.step", seconds="get(lines, i + 1).at - line.at")
    durations = requests.selectExpr(
        "report_type", f"{valid_lines} AS lines"
    ).selectExpr("report_type", f"inline(transform(lines, (line, i) -> {duration}))")

    # Compute the exact median from a histogram of whole seconds, which stays small regardless of request volume.
    step_window = "PARTITION BY report_type, step"
    histogram = (
        durations.where("seconds IS NOT NULL")
        .groupBy("report_type", "step", "seconds")
        .agg(*exprs(times="count(*)"))
        .selectExpr(
            "*",
            f"2 * sum(times) OVER ({step_window} ORDER BY seconds) >= sum(times) OVER ({step_window}) AS upper_half",
        )
    )
    timing_aggs = exprs(
        timed="sum(times)",
        total_seconds="sum(seconds * times)",
        median_seconds="min(IF(upper_half, seconds, NULL))",
        max_seconds="max(seconds)",
    )
    return histogram.groupBy("report_type", "step").agg(*timing_aggs)
