-- uses: drawer_summary, list_drawers
SELECT store, dt, ws, five_cent_round
FROM drawer_summary JOIN list_drawers USING (store, dt, ws)
WHERE payment_rows > 0
