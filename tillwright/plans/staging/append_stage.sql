SELECT if(loaded_at < (dt + 1) + TIME '06:00:00', 1, 2) AS load_no, store, dt, ws, emp, sum(line_amt) AS line_amt
FROM payouts
WHERE ws IS NOT NULL
GROUP BY ALL
