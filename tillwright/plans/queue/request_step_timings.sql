-- uses: log_lines
WITH timed_lines AS (
    SELECT *, epoch(try_strptime(stamp, '%Y-%m-%d %H:%M:%S %z'))::BIGINT AS second FROM log_lines
), durations AS (
    SELECT report_type, split_part(step, ' for ', 1) AS step,
           lead(second) OVER (PARTITION BY request_id ORDER BY line_no) - second AS seconds
    FROM timed_lines
    WHERE second IS NOT NULL
)
SELECT report_type, step, count(*) AS timed, sum(seconds)::BIGINT AS total_seconds,
       list(seconds ORDER BY seconds)[(count(*) + 1) // 2] AS median_seconds, max(seconds) AS max_seconds
FROM durations
WHERE seconds IS NOT NULL
GROUP BY ALL
