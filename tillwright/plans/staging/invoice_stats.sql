SELECT store, dt, ws, count(*) AS num_txn, strftime(min(invoice_time), '%H:%M:%S') AS start_time,
       sum(tax1) AS tax1, sum(tax2) AS tax2
FROM invoices
WHERE ws IS NOT NULL
GROUP BY ALL
