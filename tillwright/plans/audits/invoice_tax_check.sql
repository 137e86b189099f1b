-- uses: stream_first_invoices
WITH takings AS (
    SELECT store, invoice_no, count(*) AS tenders, sum(pay_amt) AS amount FROM payments GROUP BY ALL
), scaled AS (
    -- The implied sales in thirteenths of a ten-thousandth, a whole number.
    SELECT *, (coalesce(tax1, 0) * 10000)::HUGEINT * 100 + (coalesce(tax2, 0) * 10000)::HUGEINT * 260 AS implied
    FROM stream_first_invoices LEFT JOIN takings USING (store, invoice_no)
)
SELECT store, invoice_no, dt, ws, emp, tax1, tax2, coalesce(tenders, 0) AS payment_rows, coalesce(amount, 0) AS paid,
       paid - coalesce(tax1, 0) - coalesce(tax2, 0) AS pre_tax,
       (sign(implied) * ((abs(implied) + 650) // 1300))::DECIMAL(27, 0) * 0.01 AS taxed_sales
FROM scaled
WHERE taxed_sales NOT BETWEEN least(pre_tax, 0) - 0.15 AND greatest(pre_tax, 0) + 0.15
