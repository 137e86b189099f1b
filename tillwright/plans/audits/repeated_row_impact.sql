-- uses: till_rows
WITH sent AS (
    SELECT source, store, dt, count(*) AS row_count, coalesce(sum(amount), 0) AS amount FROM till_rows GROUP BY ALL
), meant AS (
    SELECT source, store, dt, count(*) AS row_count, coalesce(sum(amount), 0) AS amount
    FROM (SELECT DISTINCT * EXCLUDE (loaded_at) FROM till_rows)
    GROUP BY ALL
)
SELECT source, store, dt, sent.row_count AS all_rows, sent.row_count - meant.row_count AS extra_rows,
       sent.amount - meant.amount AS extra_amount
FROM sent JOIN meant USING (source, store, dt)
WHERE extra_rows > 0
