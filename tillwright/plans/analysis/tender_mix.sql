WITH tenders AS (
    SELECT store, date_trunc('week', dt)::DATE AS week_start,
           if(method IN ('Cash', 'Debit', 'Credit', 'Coupon'), method, 'Other') AS tender,
           count(*) AS payment_rows, coalesce(sum(pay_amt), 0) AS amount
    FROM payments
    WHERE ws IS NOT NULL
    GROUP BY ALL
)
SELECT *, amount / nullif(sum(amount) OVER (PARTITION BY store, week_start), 0) AS share,
       sum(amount) OVER (PARTITION BY week_start, tender) / nullif(sum(amount) OVER (PARTITION BY week_start), 0)
           AS chain_share
FROM tenders
