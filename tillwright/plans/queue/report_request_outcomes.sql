-- What serve_report_requests returns, apart from the JSON document itself.
-- uses: dated_requests, format_amounts
SELECT request_id,
       CASE WHEN store IS NULL OR dt IS NULL THEN 'bad_request' WHEN num_txn IS NULL THEN 'no_data' ELSE 'written' END
           AS outcome,
       'summary_' || d.store || strftime(d.dt, '_%Y_%m_%d_') || d.ws || '.json' AS file_name,
       net_sales, len(payment)::INT AS sections, len(actions)::INT AS operators
FROM dated_requests LEFT JOIN format_amounts AS d USING (store, dt, ws)
WHERE status = 'waiting' AND report_type = 'Report' AND ws IS NOT NULL
