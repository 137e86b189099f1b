SELECT selection, store, dt, ws, emp, method, pay_amt
FROM (
    SELECT 'drawer' AS selection, * FROM payments WHERE store = 'HUB' AND dt = DATE '2024-02-10' AND ws = '1'
    UNION ALL SELECT 'store_day', * FROM payments WHERE store = 'HUB' AND dt = DATE '2024-02-29'
    UNION ALL SELECT 'day', * FROM payments WHERE dt = DATE '2024-01-15'
    UNION ALL SELECT 'till', * FROM payments WHERE store = 'HUB' AND ws = '1'
)
