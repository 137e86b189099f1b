-- uses: drawer_summary
WITH placed AS (
    SELECT unnest(['store_day', 'store_month', 'store_all', 'chain_day', 'chain_month', 'chain_all']) AS level, *
    FROM drawer_summary
), sums AS (
    SELECT level, if(level LIKE 'store%', store, NULL) AS store,
           CASE WHEN level LIKE '%day' THEN dt
                WHEN level LIKE '%month' THEN date_trunc('month', dt)::DATE END AS period,
           count(*) AS drawers, sum(num_txn)::BIGINT AS num_txn, sum(retail_sales) AS retail_sales,
           sum(net_sales) AS net_sales, sum(payout) AS payout, sum(total_in_drawer) AS total_in_drawer
    FROM placed
    GROUP BY 1, 2, 3
)
SELECT *,
       (sign(retail_sales) * (((abs(retail_sales) * 10000)::HUGEINT + 50 * num_txn) // nullif(100 * num_txn, 0))
       )::DECIMAL(29, 0) * 0.01 AS avg_txn_amt
FROM sums
