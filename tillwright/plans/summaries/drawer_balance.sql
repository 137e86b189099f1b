-- uses: drawer_summary, list_drawers
SELECT store, dt, ws, payout, cash_in_drawer, total_in_drawer
FROM drawer_summary JOIN list_drawers USING (store, dt, ws)
WHERE payment_rows + payout_rows > 0
