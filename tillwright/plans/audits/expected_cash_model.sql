-- uses: drawer_summary
WITH fitted AS (
    SELECT store, dt, ws, num_txn, cash_amount,
           sum(cash_amount * num_txn) OVER (PARTITION BY store) / sum(num_txn * num_txn) OVER (PARTITION BY store)
               AS cash_per_txn
    FROM drawer_summary
    WHERE num_txn > 0
), expected AS (
    SELECT *, cash_per_txn * num_txn AS expected_cash, expected_cash - cash_amount AS shortfall FROM fitted
)
SELECT * EXCLUDE (shortfall),
       shortfall > 0.01 AND shortfall > 2 * sqrt(avg(shortfall * shortfall) OVER (PARTITION BY store)) AS is_short
FROM expected
