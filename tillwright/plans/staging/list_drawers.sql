-- uses: till_rows
SELECT store, dt, ws,
       count(*) FILTER (source = 'payments') AS payment_rows,
       count(*) FILTER (source = 'payouts') AS payout_rows,
       count(*) FILTER (source = 'invoices') AS invoice_rows,
       count(*) FILTER (source = 'action_log') AS action_rows
FROM till_rows
WHERE ws IS NOT NULL
GROUP BY ALL
