-- uses: till_rows
WITH delays AS (
    SELECT source, store, greatest(date_diff('hour', (dt + 1)::TIMESTAMP, loaded_at) + 1, 0) AS hours FROM till_rows
)
SELECT source, store, count(*) AS row_count, count(*) FILTER (hours > 6) AS late_rows,
       list(hours ORDER BY hours)[(99 * count(*) + 99) // 100] AS hours_for_most, max(hours) AS hours_for_all
FROM delays
GROUP BY ALL
