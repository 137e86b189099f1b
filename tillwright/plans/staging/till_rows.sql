-- The rows of all four till tables, each with the name of its table and the amount that stands for it.
SELECT 'payments' AS source, pay_amt AS amount, * FROM payments
UNION ALL BY NAME
SELECT 'payouts' AS source, line_amt AS amount, * FROM payouts
UNION ALL BY NAME
SELECT 'invoices' AS source, tax1 AS amount, * FROM invoices
UNION ALL BY NAME
SELECT 'action_log' AS source, affected_amt AS amount, * FROM action_log
