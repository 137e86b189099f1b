-- The well-formed lines of every run log, split into the step and its time.
WITH lines AS (
    SELECT request_id, report_type, generate_subscripts(string_split(run_log, E'\r\n'), 1) AS line_no,
           unnest(string_split(run_log, E'\r\n')) AS line
    FROM report_requests
), parts AS (
    SELECT *,
           unnest(regexp_extract(line, '(?s)^(.+) at (\d{4}-\d\d-\d\d \d\d:\d\d:\d\d [+-]\d{4})$', ['step', 'stamp']))
    FROM lines
)
SELECT request_id, report_type, line_no, step, stamp FROM parts WHERE step <> ''
