SELECT store, invoice_no + 1 AS first_missing,
       lead(invoice_no) OVER (PARTITION BY store ORDER BY invoice_no) - 1 AS last_missing,
       last_missing - invoice_no AS missing
FROM invoices
WHERE invoice_no IS NOT NULL
QUALIFY missing > 0
