WITH expected AS (
    SELECT store, unnest(generate_series(min(dt), (SELECT max(dt) FROM payments), INTERVAL 1 DAY))::DATE AS dt
    FROM payments
    GROUP BY store
), absent AS (
    SELECT store, dt, dt - row_number() OVER (PARTITION BY store ORDER BY dt)::INT AS stretch
    FROM expected ANTI JOIN payments USING (store, dt)
)
SELECT store, min(dt) AS first_day, max(dt) AS last_day, count(*)::INT AS days,
       max(dt) = (SELECT max(dt) FROM payments) AS ongoing
FROM absent
GROUP BY store, stretch
