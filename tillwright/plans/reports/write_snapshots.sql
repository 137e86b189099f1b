-- uses: format_amounts
SELECT store, date_text, ws, store || strftime(dt, '_%Y_%m_%d_') || ws || '.json' AS file_name,
       header.title AS title, first_emp, num_txn::VARCHAR AS num_txn, payout, net_sales,
       len(payment)::INT AS sections, len(actions)::INT AS operators
FROM format_amounts
