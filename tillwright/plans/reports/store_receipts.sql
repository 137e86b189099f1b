-- uses: format_amounts
WITH parts AS (
    SELECT d.store, dt, ws, layout, flatten([
               [s.label]
               || flatten([[l.label || repeat(' ', 34 - length(l.label || l.amount)) || l.amount]
                           || CASE WHEN layout = 'xml_spaced' AND l.label = 'Net Cash' THEN [' ']
                                   WHEN l.label IN ('Sales Cash', 'Pay Out') OR l.amount LIKE '-%' THEN []
                                   ELSE [' '] END
                           FOR l IN s.lines])
               || [repeat('-', 35), 'Total' || repeat(' ', 29 - length(s.total)) || s.total, ' ', ' ', ' ']
               FOR s IN payment]) AS texts
    FROM format_amounts AS d JOIN layouts ON layouts.store = lower(d.store)
)
SELECT store, dt, ws, generate_subscripts(texts, 1)::INT AS pos, layout, unnest(texts) AS text
FROM parts
