-- uses: drawer_summary, list_drawers
SELECT store, dt, ws, cash_amount, debit_amount, credit_amount, charge_amount, total_payment
FROM drawer_summary JOIN list_drawers USING (store, dt, ws)
WHERE payment_rows > 0
