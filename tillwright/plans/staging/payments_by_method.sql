SELECT store, dt, ws, emp, method, sum(pay_amt) AS pay_amt
FROM payments
WHERE ws IS NOT NULL
GROUP BY ALL
