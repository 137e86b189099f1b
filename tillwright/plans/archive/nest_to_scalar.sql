WITH last_sales AS (
    SELECT store, dt, ws, emp
    FROM invoices
    WHERE ws IS NOT NULL AND emp IS NOT NULL AND invoice_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY store, dt, ws ORDER BY invoice_time DESC, emp DESC) = 1
), days AS (
    SELECT store, dt::VARCHAR AS day, count(*) AS leaves, map_from_entries(list((ws, emp))) AS tills
    FROM last_sales
    GROUP BY ALL
)
SELECT store, map_from_entries(list((day, tills))) AS last_cashier, sum(leaves)::BIGINT AS leaves
FROM days
GROUP BY ALL
