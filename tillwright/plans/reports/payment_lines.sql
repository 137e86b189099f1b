-- uses: cashier_balance
WITH lines AS (
    SELECT *, 1 AS place, 'Sales Cash' AS label, sales_cash AS amount FROM cashier_balance WHERE payout IS NOT NULL
    UNION ALL SELECT *, 2, 'Pay Out', payout FROM cashier_balance WHERE payout IS NOT NULL
    UNION ALL SELECT *, 3, '', NULL FROM cashier_balance WHERE payout IS NOT NULL
    UNION ALL SELECT *, 4, 'Net Cash', net_cash FROM cashier_balance WHERE net_cash <> 0
    UNION ALL SELECT *, 5, 'Net Debit', debit FROM cashier_balance WHERE debit IS NOT NULL
    UNION ALL SELECT *, 6, 'Net Credit', credit FROM cashier_balance WHERE credit IS NOT NULL
)
SELECT store, dt, ws, is_all, emp,
       row_number() OVER (PARTITION BY store, dt, ws, is_all, emp ORDER BY place)::INT AS pos, label, amount
FROM lines
