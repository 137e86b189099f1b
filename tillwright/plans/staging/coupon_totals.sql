SELECT store, dt, ws, sum(pay_amt) AS coupon
FROM payments
WHERE ws IS NOT NULL AND method = 'Coupon'
GROUP BY ALL
