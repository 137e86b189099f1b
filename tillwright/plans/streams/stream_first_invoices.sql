SELECT store, invoice_no, dt, ws, emp, invoice_time, tax1, tax2, loaded_at
FROM invoices
WHERE invoice_no IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store, invoice_no
    ORDER BY loaded_at, dt, ws NULLS FIRST, emp NULLS FIRST, invoice_time NULLS FIRST,
             tax1 NULLS FIRST, tax2 NULLS FIRST
) = 1
