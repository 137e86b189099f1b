SELECT store, dt, ws, emp,
       count(*) FILTER (action_code = '1') AS delete_count,
       coalesce(sum(affected_amt) FILTER (action_code = '1'), 0) AS delete_amount,
       count(*) FILTER (action_code = '2') AS refund_count,
       coalesce(sum(affected_amt) FILTER (action_code = '2'), 0) AS refund_amount,
       count(*) FILTER (action_code = '3') AS void_count,
       coalesce(sum(affected_amt) FILTER (action_code = '3'), 0) AS void_amount,
       count(*) FILTER (action_code = '9') AS discount_count,
       coalesce(sum(affected_amt) FILTER (action_code = '9'), 0) AS discount_amount
FROM action_log
WHERE ws IS NOT NULL
GROUP BY ALL
