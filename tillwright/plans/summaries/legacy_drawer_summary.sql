-- uses: till_rows, drawer_summary
WITH earliest AS (
    SELECT store, dt, ws,
           coalesce(sum(pay_amt), 0) AS retail_sales,
           coalesce(sum(payment_discount), 0) AS five_cent_round,
           retail_sales + five_cent_round - coalesce(sum(tax1), 0) - coalesce(sum(tax2), 0) AS net_sales,
           coalesce(-sum(pay_total), 0) AS payout
    FROM till_rows
    GROUP BY store, dt, ws
)
SELECT earliest.*, earliest.net_sales - today.net_sales AS net_sales_gap, earliest.payout - today.payout AS payout_gap
FROM earliest JOIN drawer_summary AS today USING (store, dt, ws)
