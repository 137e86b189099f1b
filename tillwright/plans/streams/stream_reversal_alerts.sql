WITH running AS (
    SELECT store, dt, emp, loaded_at AS alerted_at, count(*) OVER so_far AS reversals,
           sum(abs(coalesce(affected_amt, 0))) OVER so_far AS reversal_amount
    FROM action_log
    WHERE action_code IN ('2', '3') AND emp IS NOT NULL
    WINDOW so_far AS (PARTITION BY store, dt, emp ORDER BY loaded_at)
)
SELECT * FROM running
WHERE reversal_amount >= 100
QUALIFY row_number() OVER (PARTITION BY store, dt, emp ORDER BY alerted_at) = 1
