-- uses: covering_requests, gross_sales
SELECT store, dt, ws, count(*) FILTER (status IN ('waiting', 'running')) AS open_requests,
       coalesce(gross, 0) AS total_payment
FROM gross_sales LEFT JOIN covering_requests USING (store, dt, ws)
GROUP BY ALL
HAVING count(*) FILTER (status = 'completed') = 0
