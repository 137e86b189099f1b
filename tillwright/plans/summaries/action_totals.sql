-- uses: drawer_summary, list_drawers
SELECT store, dt, ws, delete_count, delete_amount, refund_count, refund_amount,
       void_count, void_amount, discount_count, discount_amount
FROM drawer_summary JOIN list_drawers USING (store, dt, ws)
WHERE action_rows > 0
