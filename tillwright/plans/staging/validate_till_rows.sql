-- uses: till_rows
SELECT source, store,
       CASE WHEN ws IS NULL THEN 'no_ws'
            WHEN emp IS NULL THEN 'no_emp'
            WHEN source <> 'invoices' AND till_rows.amount IS NULL THEN 'no_amount'
            WHEN source = 'payments' AND method IS NULL THEN 'no_method'
            WHEN source = 'invoices' AND invoice_time IS NULL THEN 'no_time'
            WHEN source = 'action_log' AND coalesce(action_code, '') NOT IN ('1', '2', '3', '9') THEN 'unknown_action'
            ELSE 'ok' END AS verdict,
       count(*) AS row_count, coalesce(sum(till_rows.amount), 0) AS amount
FROM till_rows
GROUP BY ALL
