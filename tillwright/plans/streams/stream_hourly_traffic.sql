-- uses: well_timed_invoices
SELECT store, date_trunc('hour', invoice_time) AS hour_start, count(*) AS num_txn,
       coalesce(sum(tax1), 0) + coalesce(sum(tax2), 0) AS tax
FROM well_timed_invoices
GROUP BY ALL
