-- uses: list_drawers, dated_requests
WITH printed AS (
    SELECT store, dt, ws, request_id, print_by, coalesce(print_at, TIMESTAMP '2024-03-11 06:00:00') AS print_at
    FROM list_drawers LEFT JOIN dated_requests USING (store, dt, ws)
    QUALIFY row_number() OVER (PARTITION BY store, dt, ws ORDER BY submitted_at DESC NULLS LAST, request_id DESC) = 1
)
SELECT *, strftime(dt, '%Y/%m/%d') AS date_text, strftime(print_at, '%Y/%m/%d   at %H:%M:%S') AS print_text
FROM printed
