-- uses: drawer_summary, list_drawers
SELECT store, dt, ws, coupon, retail_sales
FROM drawer_summary JOIN list_drawers USING (store, dt, ws)
WHERE payment_rows > 0
