-- uses: list_drawers, drawer_summary, first_cashier
SELECT store, dt, ws, 'no_payments' AS reason FROM list_drawers WHERE payment_rows = 0
UNION
SELECT store, dt, ws, 'no_invoices' FROM list_drawers WHERE invoice_rows = 0
UNION
SELECT store, dt, ws, 'negative_cash' FROM drawer_summary WHERE cash_in_drawer < 0
UNION
SELECT store, dt, ws, 'payout_without_cash'
FROM (SELECT store, dt, ws, emp FROM payouts EXCEPT SELECT store, dt, ws, emp FROM payments WHERE method = 'Cash')
WHERE ws IS NOT NULL
UNION
SELECT store, dt, ws, 'tied_opening' FROM first_cashier GROUP BY ALL HAVING count(emp) > 1
UNION
SELECT store, dt, ws, 'wrong_clock' FROM invoices WHERE ws IS NOT NULL AND invoice_time::DATE NOT IN (dt, dt + 1)
