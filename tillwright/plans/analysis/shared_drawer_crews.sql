-- uses: till_rows
WITH RECURSIVE handled AS (
    SELECT DISTINCT store, date_trunc('week', dt)::DATE AS week_start, dt, ws, emp
    FROM till_rows
    WHERE (source = 'payouts' OR method = 'Cash') AND ws IS NOT NULL AND emp IS NOT NULL
), linked AS (
    SELECT DISTINCT store, week_start, a.emp AS mate, b.emp AS next_mate
    FROM handled AS a JOIN handled AS b USING (store, week_start, dt, ws)
), reached AS (
    SELECT store, week_start, emp, emp AS mate FROM handled
    UNION
    SELECT store, week_start, emp, next_mate FROM reached JOIN linked USING (store, week_start, mate)
)
SELECT store, week_start, emp, min(mate) AS crew, count(DISTINCT mate) AS crew_size,
       count(DISTINCT (dt, ws)) AS crew_drawers
FROM reached JOIN (SELECT * RENAME (emp AS mate) FROM handled) USING (store, week_start, mate)
GROUP BY ALL
