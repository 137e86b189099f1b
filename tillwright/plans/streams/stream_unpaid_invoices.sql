-- uses: till_rows
WITH watched AS (
    SELECT * FROM till_rows WHERE source IN ('invoices', 'payments') AND ws IS NOT NULL
)
SELECT store, dt, ws, count(*) FILTER (source = 'invoices') AS unpaid_invoices,
       count(*) FILTER (source = 'payments') AS stray_payments, coalesce(sum(pay_amt), 0) AS stray_amount
FROM watched AS one
WHERE NOT EXISTS (
    SELECT 1 FROM watched AS other
    WHERE other.store = one.store AND other.invoice_no = one.invoice_no AND other.source <> one.source
      AND other.loaded_at BETWEEN one.loaded_at - INTERVAL 2 HOUR AND one.loaded_at + INTERVAL 2 HOUR
)
GROUP BY ALL
