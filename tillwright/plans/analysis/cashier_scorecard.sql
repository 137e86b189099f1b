-- uses: till_rows
WITH months AS (
    SELECT store, date_trunc('month', dt)::DATE AS month, emp, count(DISTINCT (dt, ws)) AS drawers,
           count(*) FILTER (source = 'invoices') AS num_txn,
           coalesce(sum(pay_amt), 0) AS total_payment, coalesce(-sum(line_amt), 0) AS payout,
           count(*) FILTER (action_code IN ('2', '3')) AS reversals,
           coalesce(sum(abs(affected_amt)) FILTER (action_code IN ('2', '3')), 0) AS reversal_amount,
           reversals / nullif(num_txn, 0) AS reversal_rate
    FROM till_rows
    WHERE ws IS NOT NULL AND emp IS NOT NULL
    GROUP BY 1, 2, 3
)
SELECT *,
       if(num_txn > 0, rank() OVER (PARTITION BY store, month ORDER BY reversal_rate DESC NULLS LAST)::INT, NULL)
           AS store_rank
FROM months
