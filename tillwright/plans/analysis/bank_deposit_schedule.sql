-- uses: drawer_balance
WITH RECURSIVE days AS (
    SELECT store, dt, sum(cash_in_drawer) AS day_cash, row_number() OVER (PARTITION BY store ORDER BY dt) AS day_no
    FROM drawer_balance
    GROUP BY store, dt
), openings AS (
    SELECT store, day_no, 0::DECIMAL(38, 4) AS opening FROM days WHERE day_no = 1
    UNION ALL
    SELECT store, day_no + 1, if(opening + day_cash >= 1000, 0, opening + day_cash)
    FROM openings JOIN days USING (store, day_no)
)
SELECT store, dt, opening, day_cash, if(opening + day_cash >= 1000, opening + day_cash, 0) AS deposit,
       opening + day_cash - deposit AS closing
FROM days JOIN openings USING (store, day_no)
