WITH openings AS (
    SELECT store, dt, ws, min(invoice_time) AS invoice_time FROM invoices GROUP BY ALL
)
SELECT store, dt, ws, emp, invoice_time AS first_time, count(*) AS tied_invoices,
       row_number() OVER (PARTITION BY store, dt, ws ORDER BY emp NULLS LAST) = 1 AS chosen
FROM invoices JOIN openings USING (store, dt, ws, invoice_time)
GROUP BY store, dt, ws, emp, invoice_time
