-- uses: dated_requests, format_amounts
SELECT request_id, store, dt, d.ws, if(r.ws IS NULL, 'receipt', lower(report_type)) AS kind,
       format(if(kind = 'receipt', '{}_{}_{}.txt', 'summary_{}_{}_{}.json'), store, strftime(dt, '%Y_%m_%d'), d.ws)
           AS file_name,
       net_sales
FROM dated_requests AS r JOIN format_amounts AS d USING (store, dt)
WHERE status = 'waiting' AND (r.ws IS NULL OR (r.ws = d.ws AND report_type IN ('Receipt', 'Report')))
