-- uses: till_rows, first_cashier
WITH sums AS (
    SELECT store, dt, ws,
           count(*) FILTER (source = 'invoices') AS num_txn,
           coalesce(sum(pay_amt) FILTER (method IS DISTINCT FROM 'Coupon'), 0) AS retail_sales,
           coalesce(sum(pay_amt) FILTER (method = 'Coupon'), 0) AS coupon,
           coalesce(-sum(payment_discount), 0) AS five_cent_round,
           coalesce(sum(tax1), 0) AS tax1,
           coalesce(sum(tax2), 0) AS tax2,
           coalesce(sum(pay_amt) FILTER (method = 'Cash'), 0) AS cash_amount,
           coalesce(sum(pay_amt) FILTER (method = 'Debit'), 0) AS debit_amount,
           coalesce(sum(pay_amt) FILTER (method = 'Credit'), 0) AS credit_amount,
           coalesce(sum(pay_amt), 0) AS total_payment,
           coalesce(-sum(line_amt), 0) AS payout,
           count(*) FILTER (action_code = '1') AS delete_count,
           coalesce(sum(affected_amt) FILTER (action_code = '1'), 0) AS delete_amount,
           count(*) FILTER (action_code = '2') AS refund_count,
           coalesce(sum(affected_amt) FILTER (action_code = '2'), 0) AS refund_amount,
           count(*) FILTER (action_code = '3') AS void_count,
           coalesce(sum(affected_amt) FILTER (action_code = '3'), 0) AS void_amount,
           count(*) FILTER (action_code = '9') AS discount_count,
           coalesce(sum(affected_amt) FILTER (action_code = '9'), 0) AS discount_amount
    FROM till_rows
    WHERE ws IS NOT NULL
    GROUP BY ALL
)
SELECT store, dt, ws, opener.emp AS first_emp, strftime(opener.first_time, '%H:%M:%S') AS start_time, num_txn,
       retail_sales, coupon, five_cent_round, tax1, tax2,
       retail_sales + five_cent_round - tax1 - tax2 AS net_sales,
       -- DuckDB divides decimals as doubles, so the average is worked out in whole cents.
       (sign(retail_sales) * (((abs(retail_sales) * 10000)::HUGEINT + 50 * num_txn) // nullif(100 * num_txn, 0))
       )::DECIMAL(29, 0) * 0.01 AS avg_txn_amt,
       cash_amount, debit_amount, credit_amount, 0::DECIMAL(29, 4) AS charge_amount, total_payment, payout,
       cash_amount + payout AS cash_in_drawer,
       cash_amount + payout + debit_amount + credit_amount AS total_in_drawer,
       delete_count, delete_amount, refund_count, refund_amount,
       void_count, void_amount, discount_count, discount_amount
FROM sums LEFT JOIN (SELECT * FROM first_cashier WHERE chosen) AS opener USING (store, dt, ws)
