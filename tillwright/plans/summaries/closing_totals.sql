-- The last counters that each drawer's till sent.
SELECT * EXCLUDE (seq)
FROM sales_totals
WHERE ws IS NOT NULL
QUALIFY seq = max(seq) OVER (PARTITION BY store, dt, ws)
