WITH vouchers AS (
    SELECT store, payout_no, count(*) AS line_count, coalesce(sum(line_amt), 0) AS line_sum,
           max(pay_total) AS stated_total, count(DISTINCT pay_total) AS totals
    FROM payouts
    WHERE payout_no IS NOT NULL
    GROUP BY ALL
)
SELECT store, payout_no,
       CASE totals WHEN 0 THEN 'no_total' WHEN 1 THEN 'sum_differs' ELSE 'totals_disagree' END AS problem,
       line_count, line_sum, stated_total, line_sum - stated_total AS difference
FROM vouchers
WHERE totals <> 1 OR line_sum <> stated_total
