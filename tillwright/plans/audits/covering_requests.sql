-- Each drawer with each request that asks for its report.
-- uses: list_drawers, dated_requests
SELECT d.store, d.dt, d.ws, r.status, r.run_at
FROM list_drawers AS d JOIN dated_requests AS r USING (store, dt)
WHERE r.ws IS NULL OR (r.ws = d.ws AND r.report_type IN ('Receipt', 'Report'))
