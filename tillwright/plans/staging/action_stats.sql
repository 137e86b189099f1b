-- uses: decode_actions
SELECT store, dt, ws, emp, action_code, action, count(*) AS affected_items, sum(affected_amt) AS affected_amt
FROM decode_actions
WHERE ws IS NOT NULL
GROUP BY ALL
