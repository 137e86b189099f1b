SELECT store, dt, ws, emp, sum(line_amt) AS line_amt, sum(pay_total) AS pay_total
FROM payouts
WHERE ws IS NOT NULL
GROUP BY ALL
