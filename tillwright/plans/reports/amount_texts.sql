-- Per drawer, a map from each amount in its report to the text that is printed for it.
-- uses: report_documents
WITH amounts AS (
    SELECT DISTINCT store, dt, ws, unnest(
        [retail_sales, coupon, five_cent_round, tax1, tax2, net_sales, avg_txn_amt, cash_amount, debit_amount,
         credit_amount, charge_amount, total_payment, payout, cash_in_drawer, total_in_drawer,
         delete_amount, refund_amount, void_amount, discount_amount]
        || [s.total FOR s IN payment]
        || [l.amount FOR l IN flatten([s.lines FOR s IN payment])]
        || [l.amount FOR l IN flatten([o.lines FOR o IN actions])]) AS amount
    FROM report_documents
), in_cents AS (
    SELECT *, (round(amount, 2) * 100)::HUGEINT AS cents FROM amounts WHERE amount IS NOT NULL
)
SELECT store, dt, ws, map_from_entries(list(
           (amount, format('{}{:,}.{:02d}', if(cents < 0, '-', ''), abs(cents) // 100, abs(cents) % 100)))) AS shown
FROM in_cents
GROUP BY ALL
