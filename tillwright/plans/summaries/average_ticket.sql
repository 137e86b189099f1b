-- uses: drawer_summary, list_drawers
SELECT store, dt, ws, retail_sales, num_txn, avg_txn_amt
FROM drawer_summary JOIN list_drawers USING (store, dt, ws)
WHERE payment_rows + invoice_rows > 0
