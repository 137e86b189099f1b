-- uses: dated_requests, format_amounts, justify_lines
WITH receipts AS (
    SELECT d.store, dt, ws, layout, d.store || strftime(dt, '_%Y_%m_%d_') || ws || '.txt' AS file_name,
           coalesce(header.title, '') AS title, line_34 AS net_sales_line
    FROM format_amounts AS d
    JOIN justify_lines USING (store, dt, ws)
    JOIN layouts ON layouts.store = lower(d.store)
    WHERE pos = 7
)
SELECT request_id,
       CASE WHEN store IS NULL OR dt IS NULL THEN 'bad_request'
            WHEN num_txn IS NULL THEN 'no_data'
            WHEN layout IS NULL THEN 'no_layout'
            ELSE 'written' END AS outcome,
       layout, file_name, title, net_sales_line
FROM dated_requests
LEFT JOIN format_amounts USING (store, dt, ws)
LEFT JOIN receipts USING (store, dt, ws)
WHERE status = 'waiting' AND report_type = 'Receipt' AND ws IS NOT NULL
