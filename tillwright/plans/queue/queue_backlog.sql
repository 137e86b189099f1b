WITH started AS (
    SELECT * FROM report_requests WHERE status IN ('running', 'completed') AND run_at >= submitted_at
), moves AS (
    SELECT run_at AS time, -1 AS step, (epoch_us(run_at) - epoch_us(submitted_at)) // 1000000 AS waited FROM started
    UNION ALL SELECT submitted_at, 1, NULL FROM started
    UNION ALL SELECT submitted_at, 1, NULL FROM report_requests WHERE status = 'waiting' AND submitted_at IS NOT NULL
)
SELECT date_trunc('hour', time) AS hour_start,
       count(*) FILTER (step = 1) AS submitted, count(*) FILTER (step = -1) AS started,
       sum(sum(step)) OVER (ORDER BY hour_start)::BIGINT AS backlog, max(waited) AS longest_wait
FROM moves
GROUP BY hour_start
