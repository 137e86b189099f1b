-- uses: closing_totals
WITH days AS (
    SELECT store, dt::VARCHAR AS day, count(*) AS leaves,
           map_from_entries(list((ws, struct_pack(ext_net_sales, ext_tax1, ext_tax2, ext_total_sales)))) AS tills
    FROM closing_totals
    GROUP BY ALL
)
SELECT store, map_from_entries(list((day, tills))) AS totals, sum(leaves)::BIGINT AS leaves
FROM days
GROUP BY ALL
