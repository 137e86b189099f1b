-- uses: store_settings, payments_by_method, payouts_by_cashier, gross_sales
-- uses: invoice_stats, first_cashier, action_stats, coupon_totals
SELECT stage, store, dt, count(*) AS row_count, sum(amount) AS amount
FROM (
    SELECT 'payments_by_method' AS stage, store, dt, pay_amt AS amount FROM payments_by_method
    UNION ALL SELECT 'payouts_by_cashier', store, dt, line_amt FROM payouts_by_cashier
    UNION ALL SELECT 'gross_sales', store, dt, gross FROM gross_sales
    UNION ALL SELECT 'invoice_stats', store, dt, tax1 FROM invoice_stats
    UNION ALL SELECT 'action_stats', store, dt, affected_amt FROM action_stats
    UNION ALL SELECT 'coupon_totals', store, dt, coupon FROM coupon_totals
    UNION ALL SELECT 'first_cashier', store, dt, NULL FROM first_cashier
    UNION ALL SELECT 'store_settings', store, NULL, NULL FROM store_settings
)
GROUP BY ALL
