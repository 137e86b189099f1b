-- uses: till_rows, drawer_summary
WITH seen AS (
    SELECT store, dt, ws, count(*) AS rows_seen, max(loaded_at) AS last_loaded_at
    FROM till_rows
    WHERE source IN ('payments', 'payouts')
    GROUP BY ALL
)
SELECT seen.*, cash_amount, debit_amount, credit_amount, payout, cash_in_drawer, total_in_drawer
FROM seen JOIN drawer_summary USING (store, dt, ws)
