-- uses: drawer_summary, list_drawers
SELECT store, dt, ws, retail_sales, five_cent_round, tax1, tax2, net_sales
FROM drawer_summary JOIN list_drawers USING (store, dt, ws)
WHERE payment_rows + invoice_rows > 0
