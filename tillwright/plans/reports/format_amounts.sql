-- uses: report_documents, amount_texts
SELECT report_documents.* REPLACE (
           shown[retail_sales] AS retail_sales, shown[coupon] AS coupon, shown[five_cent_round] AS five_cent_round,
           shown[tax1] AS tax1, shown[tax2] AS tax2, shown[net_sales] AS net_sales, shown[avg_txn_amt] AS avg_txn_amt,
           shown[cash_amount] AS cash_amount, shown[debit_amount] AS debit_amount,
           shown[credit_amount] AS credit_amount, shown[charge_amount] AS charge_amount,
           shown[total_payment] AS total_payment, shown[payout] AS payout,
           shown[cash_in_drawer] AS cash_in_drawer, shown[total_in_drawer] AS total_in_drawer,
           shown[delete_amount] AS delete_amount, shown[refund_amount] AS refund_amount,
           shown[void_amount] AS void_amount, shown[discount_amount] AS discount_amount,
           [{'pos': s.pos, 'label': s.label,
             'lines': [{'pos': l.pos, 'label': l.label, 'amount': if(l.label = '', repeat('-', 14), shown[l.amount])}
                       FOR l IN s.lines],
             'total': shown[s.total]} FOR s IN payment] AS payment,
           [{'emp': o.emp,
             'lines': [{'pos': l.pos, 'label': l.label, 'count': l.count, 'amount': shown[l.amount]} FOR l IN o.lines]}
            FOR o IN actions] AS actions,
           strftime(print_at, '%Y/%m/%d   at %H:%M:%S') AS print_at),
       strftime(dt, '%Y/%m/%d') AS date_text
FROM report_documents JOIN amount_texts USING (store, dt, ws)
