-- uses: payments_by_method
SELECT store, dt, ws, emp, method,
       concat(E'Store\tDt\tWS\tEmp\tMethod\tPayAmt\n',
              store, E'\t', dt, E'\t', ws, E'\t', emp, E'\t', method, E'\t', pay_amt, E'\n') AS record
FROM payments_by_method
