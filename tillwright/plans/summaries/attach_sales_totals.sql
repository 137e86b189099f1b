-- uses: drawer_summary, closing_totals
SELECT * FROM drawer_summary LEFT JOIN closing_totals USING (store, dt, ws)
