-- uses: till_rows, drawer_summary
WITH runs AS (
    SELECT store, dt, ws,
           CASE WHEN bool_and(early) THEN 'kept' WHEN bool_or(early) THEN 'updated' ELSE 'inserted' END AS change,
           sum(coalesce(if(method = 'Coupon', 0, pay_amt), 0) - coalesce(payment_discount, 0)
               - coalesce(tax1, 0) - coalesce(tax2, 0)) FILTER (early) AS previous_net_sales
    FROM (SELECT *, loaded_at < TIMESTAMP '2024-02-26 06:00:00' AS early FROM till_rows)
    GROUP BY ALL
)
SELECT store, dt, ws, change, num_txn, net_sales, total_in_drawer, previous_net_sales
FROM drawer_summary JOIN runs USING (store, dt, ws)
