-- uses: well_timed_invoices
WITH sales AS (
    SELECT *, invoice_time > lag(invoice_time) OVER (PARTITION BY store, ws, emp ORDER BY invoice_time)
                             + INTERVAL 30 MINUTE AS after_pause
    FROM well_timed_invoices
    WHERE ws IS NOT NULL AND emp IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (after_pause) OVER (PARTITION BY store, ws, emp ORDER BY invoice_time) AS pauses
    FROM sales
)
SELECT store, ws, emp, min(invoice_time) AS first_time, max(invoice_time) AS last_time, count(*) AS num_txn
FROM numbered
GROUP BY store, ws, emp, pauses
