-- uses: text_receipts, till_rows
WITH runs AS (
    SELECT store, dt, ws, if(max(loaded_at) < (dt + 1) + TIME '06:00:00', 1, 2) AS run_no
    FROM till_rows
    GROUP BY store, dt, ws
)
SELECT store, dt, ws, store || strftime(dt, '_%Y_%m_%d_') || ws || '.txt' AS file_name, run_no, body
FROM text_receipts JOIN runs USING (store, dt, ws)
