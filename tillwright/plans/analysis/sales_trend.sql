-- uses: drawer_summary
WITH days AS (
    SELECT store, dt, sum(net_sales) AS net_sales,
           rank() OVER (PARTITION BY dt ORDER BY sum(net_sales) DESC)::INT AS chain_rank
    FROM drawer_summary
    GROUP BY store, dt
)
SELECT today.store, today.dt, today.net_sales,
       sum(past.net_sales) FILTER (past.dt >= date_trunc('month', today.dt)) AS month_to_date,
       sum(past.net_sales) FILTER (past.dt > today.dt - 7) AS last_7_days,
       sum(past.net_sales) FILTER (past.dt = today.dt - 7) AS week_ago,
       today.chain_rank
FROM days AS today JOIN days AS past ON past.store = today.store AND past.dt <= today.dt
GROUP BY ALL
