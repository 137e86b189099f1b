WITH placed AS (
    SELECT *, dense_rank() OVER (PARTITION BY store, dt, ws ORDER BY invoice_time, emp)
              - dense_rank() OVER (PARTITION BY store, dt, ws, emp ORDER BY invoice_time) AS others_before
    FROM invoices
    WHERE ws IS NOT NULL AND emp IS NOT NULL AND invoice_time IS NOT NULL
), turns AS (
    SELECT store, dt, ws, emp, min(invoice_time) AS first_time, max(invoice_time) AS last_time, count(*) AS num_txn
    FROM placed
    GROUP BY store, dt, ws, emp, others_before
)
SELECT store, dt, ws, row_number() OVER in_order::INT AS turn_no, emp, lag(emp) OVER in_order AS previous_emp,
       first_time, last_time, num_txn
FROM turns
WINDOW in_order AS (PARTITION BY store, dt, ws ORDER BY first_time, emp)
