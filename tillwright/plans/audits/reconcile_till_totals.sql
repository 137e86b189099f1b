-- uses: gross_sales, invoice_stats, closing_totals
WITH derived AS (
    SELECT * FROM gross_sales FULL JOIN invoice_stats USING (store, dt, ws)
), compared AS (
    SELECT store, dt, ws,
           coalesce(ext_total_sales, 0) - coalesce(gross, 0) AS total_diff,
           coalesce(ext_tax1, 0) - coalesce(tax1, 0) AS tax1_diff,
           coalesce(ext_tax2, 0) - coalesce(tax2, 0) AS tax2_diff
    FROM derived JOIN closing_totals USING (store, dt, ws)
)
SELECT store, dt, ws,
       if(greatest(abs(total_diff), abs(tax1_diff), abs(tax2_diff)) <= 0.01, 'match', 'differs') AS status,
       total_diff, tax1_diff, tax2_diff
FROM compared
UNION ALL BY NAME
SELECT store, dt, ws, 'no_totals' AS status FROM derived ANTI JOIN closing_totals USING (store, dt, ws)
UNION ALL BY NAME
SELECT store, dt, ws, 'no_rows' AS status FROM closing_totals ANTI JOIN derived USING (store, dt, ws)
