SELECT store, dt, ws, false AS is_all, emp, method, coalesce(sum(pay_amt), 0) AS amount
FROM payments WHERE ws IS NOT NULL GROUP BY ALL
UNION ALL
SELECT store, dt, ws, true, NULL, method, coalesce(sum(pay_amt), 0)
FROM payments WHERE ws IS NOT NULL GROUP BY ALL
