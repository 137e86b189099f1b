-- uses: covering_requests, till_rows
WITH reported AS (
    SELECT store, dt, ws, max(run_at) AS reported_at FROM covering_requests WHERE status = 'completed' GROUP BY ALL
)
SELECT store, dt, ws, reported_at, count(*) AS missed_rows, max(loaded_at) AS last_loaded_at,
       coalesce(sum(pay_amt), 0) AS payment_change,
       coalesce(sum(pay_amt) FILTER (method = 'Cash'), 0) - coalesce(sum(line_amt), 0) AS cash_change
FROM till_rows JOIN reported USING (store, dt, ws)
WHERE loaded_at > reported_at
GROUP BY ALL
