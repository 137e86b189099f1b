-- uses: payments_by_method, dated_requests
WITH asked AS (
    SELECT store, dt FROM dated_requests WHERE status = 'waiting'
), on_time AS (
    SELECT store, dt, ws, emp, method, sum(pay_amt) AS pay_amt
    FROM payments
    WHERE ws IS NOT NULL AND loaded_at < (dt + 1) + TIME '06:00:00'
    GROUP BY ALL
)
SELECT unnest(['partition', 'table']) AS scope, * FROM payments_by_method SEMI JOIN asked USING (store, dt)
UNION ALL
SELECT 'partition', * FROM on_time ANTI JOIN asked USING (store, dt)
