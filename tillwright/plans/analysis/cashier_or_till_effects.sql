-- uses: till_rows
WITH RECURSIVE cells AS (
    SELECT store, ws, emp, count(*) FILTER (source = 'invoices') AS num_txn,
           count(*) FILTER (action_code = '1') AS deletes
    FROM till_rows
    WHERE ws IS NOT NULL AND emp IS NOT NULL
    GROUP BY ALL
    HAVING num_txn > 0
), fits AS (
    SELECT *, num_txn * (sum(deletes) OVER () / sum(num_txn) OVER ()) AS plain,
           1::DOUBLE AS cashier_factor, 1::DOUBLE AS till_factor, 0 AS step
    FROM cells
    UNION ALL
    SELECT store, ws, emp, num_txn, deletes, plain,
           if(step % 2 = 0, (1 + sum(deletes) OVER cashier) / (1 + sum(plain * till_factor) OVER cashier),
              cashier_factor),
           if(step % 2 = 1, (1 + sum(deletes) OVER till) / (1 + sum(plain * cashier_factor) OVER till), till_factor),
           step + 1
    FROM fits
    WHERE step < 20
    WINDOW cashier AS (PARTITION BY store, emp), till AS (PARTITION BY store, ws)
)
SELECT * EXCLUDE (plain, step), plain * cashier_factor * till_factor AS fitted_deletes
FROM fits
WHERE step = 20
