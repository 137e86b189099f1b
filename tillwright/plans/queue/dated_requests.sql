-- The requests with the date that each names, if it is a real one written yyyy-MM-dd or yyyy/MM/dd.
SELECT *, CASE WHEN regexp_full_match(dt_text, '\d{4}-\d\d-\d\d|\d{4}/\d\d/\d\d') AND dt_text NOT LIKE '0000%'
               THEN try_cast(dt_text AS DATE) END AS dt
FROM report_requests
