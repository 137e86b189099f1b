-- uses: dated_requests, log_lines, list_drawers
SELECT request_id,
       (SELECT arg_max(step, line_no) FROM log_lines AS l WHERE l.request_id = r.request_id) AS last_step,
       (SELECT count(*) FROM list_drawers AS d
        WHERE d.store = r.store AND d.dt = r.dt
          AND (r.ws IS NULL OR (d.ws = r.ws AND r.report_type IN ('Receipt', 'Report')))) AS outputs
FROM dated_requests AS r
WHERE status = 'running'
