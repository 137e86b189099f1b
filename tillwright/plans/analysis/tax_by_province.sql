-- uses: store_header
SELECT nullif(trim(store_header.prov, ' '), '') AS prov, date_trunc('month', dt)::DATE AS month,
       count(DISTINCT store) AS stores, count(*) AS num_txn,
       sum(greatest(tax1, 0)) AS tax1_collected, sum(least(tax1, 0)) AS tax1_refunded,
       sum(greatest(tax2, 0)) AS tax2_collected, sum(least(tax2, 0)) AS tax2_refunded,
       coalesce(sum(tax1), 0) + coalesce(sum(tax2), 0) AS tax_due
FROM invoices LEFT JOIN store_header USING (store)
WHERE ws IS NOT NULL
GROUP BY 1, 2
