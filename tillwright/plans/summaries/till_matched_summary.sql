-- uses: attach_sales_totals
SELECT store, dt, ws, cash_amount + debit_amount + credit_amount AS total_payment, -payout AS payout,
       cash_in_drawer, total_in_drawer, -refund_amount AS refund_amount, net_sales,
       ext_net_sales, ext_tax1, ext_tax2, ext_total_sales
FROM attach_sales_totals
