-- uses: tender_rollup, payout_rollup
WITH amounts AS (
    SELECT store, dt, ws, is_all, emp, coalesce(sum(amount) FILTER (method = 'Cash'), 0) AS cash, sum(payout) AS payout,
           sum(amount) FILTER (method = 'Debit') AS debit, sum(amount) FILTER (method = 'Credit') AS credit
    FROM (SELECT * FROM tender_rollup UNION ALL BY NAME SELECT * FROM payout_rollup)
    GROUP BY ALL
)
SELECT store, dt, ws, is_all, emp, if(payout IS NULL, NULL, cash) AS sales_cash, payout,
       cash + coalesce(payout, 0) AS net_cash, debit, credit,
       net_cash + coalesce(debit, 0) + coalesce(credit, 0) AS total
FROM amounts
