SELECT row_number() OVER (ORDER BY submitted_at NULLS FIRST, request_id)::INT AS position,
       request_id, store, dt_text, ws, report_type, submitted_at
FROM report_requests
WHERE status = 'waiting'
QUALIFY position <= 100
