SELECT store, dt, ws, false AS is_all, emp, coalesce(-sum(line_amt), 0) AS payout
FROM payouts WHERE ws IS NOT NULL GROUP BY ALL
UNION ALL
SELECT store, dt, ws, true, NULL, coalesce(-sum(line_amt), 0)
FROM payouts WHERE ws IS NOT NULL GROUP BY ALL
