-- uses: cashier_balance
SELECT store, dt, ws, row_number() OVER (PARTITION BY store, dt, ws ORDER BY is_all, emp NULLS LAST)::INT AS pos,
       is_all, emp, if(is_all, 'SUMMARY:      ALL', concat('CASHIER:   ', emp)) AS label, total
FROM cashier_balance
QUALIFY NOT is_all OR count(*) OVER (PARTITION BY store, dt, ws) > 2
