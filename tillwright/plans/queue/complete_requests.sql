SELECT request_id, row_number() OVER (ORDER BY submitted_at NULLS FIRST, request_id) AS position,
       'completed' AS status,
       TIMESTAMP '2024-03-11 06:00:00' AS run_at, TIMESTAMP '2024-03-11 06:00:00' AS completed_at,
       run_log || replace(E'\r\nstart at T\r\nreading start at T\r\nfinished at T', 'T', '2024-03-11 06:00:00 +0000')
           AS run_log
FROM report_requests
WHERE status = 'waiting'
UNION ALL
SELECT request_id, NULL, status, run_at, completed_at, run_log
FROM report_requests
WHERE status IS DISTINCT FROM 'waiting'
