-- The invoices that reached head office between an hour before and two days after their time of sale.
SELECT * FROM invoices WHERE loaded_at BETWEEN invoice_time - INTERVAL 1 HOUR AND invoice_time + INTERVAL 48 HOUR
