SELECT store, dt, ws, sum(pay_amt) AS gross, sum(payment_discount) AS payment_discount
FROM payments
WHERE ws IS NOT NULL
GROUP BY ALL
