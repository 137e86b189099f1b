WITH timed AS (
    SELECT * FROM invoices
    WHERE ws IS NOT NULL AND emp IS NOT NULL AND invoice_time IS NOT NULL
    QUALIFY bool_or(invoice_time <> date_trunc('hour', invoice_time)) OVER (PARTITION BY store, dt, ws)
), minutes AS (
    SELECT store, dt, emp, date_trunc('minute', invoice_time) AS minute, count(*) AS num_txn
    FROM timed
    GROUP BY ALL
    HAVING count(DISTINCT ws) > 1
)
SELECT store, dt, emp, count(*) AS minutes, sum(num_txn)::BIGINT AS num_txn,
       min(minute) AS first_minute, max(minute) AS last_minute
FROM minutes
GROUP BY ALL
