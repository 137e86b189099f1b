-- uses: format_amounts
WITH listed AS (
    SELECT store, dt, ws, flatten([o.lines FOR o IN actions]) AS action_lines,
           [' Num of Txn', ' Start Time', ' Pay Out', ' Retail Sales', ' HST', ' hst5%', ' Net Sales', '5c Rounding',
            'Coupon :'] AS labels,
           [num_txn::VARCHAR, coalesce(start_time, ''), payout, retail_sales, tax1, tax2, net_sales, five_cent_round,
            coupon] AS texts
    FROM format_amounts
), lines AS (
    SELECT store, dt, ws, unnest(range(1, 10 + len(action_lines)))::INT AS pos,
           unnest(labels || [l.label FOR l IN action_lines]) AS label,
           unnest(texts || [concat(l.count, l.amount) FOR l IN action_lines]) AS value
    FROM listed
)
SELECT *,
       label || repeat(' ', 30 - length(label || value)) || value AS line_30,
       label || repeat(' ', 34 - length(label || value)) || value AS line_34,
       label || repeat(' ', 50 - length(label || value)) || value AS line_50
FROM lines
