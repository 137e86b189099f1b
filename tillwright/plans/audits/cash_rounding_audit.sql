WITH judged AS (
    SELECT store, date_trunc('month', dt)::DATE AS month, method, coalesce(payment_discount, 0) AS forgiven,
           CASE WHEN method IS DISTINCT FROM 'Cash' THEN forgiven <> 0
                WHEN pay_amt IS NULL THEN false
                ELSE forgiven NOT BETWEEN -0.025 AND 0.025 OR ((pay_amt - forgiven) * 10000)::HUGEINT % 500 <> 0
           END AS suspect
    FROM payments
    WHERE ws IS NOT NULL
)
SELECT store, month, count(*) FILTER (method = 'Cash') AS cash_rows, -sum(forgiven) AS five_cent_round,
       count(*) FILTER (suspect AND method = 'Cash') AS bad_cash_rows,
       count(*) FILTER (suspect AND method IS DISTINCT FROM 'Cash') AS rounded_other_rows,
       coalesce(sum(forgiven) FILTER (suspect), 0) AS suspect_discount
FROM judged
GROUP BY ALL
