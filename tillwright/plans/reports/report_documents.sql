-- uses: drawer_summary, store_header, payment_sections, payment_lines, action_lines, attach_print_info
WITH sections AS (
    SELECT s.store, s.dt, s.ws, s.pos, s.label, s.total,
           coalesce(list({'pos': l.pos, 'label': l.label, 'amount': l.amount} ORDER BY l.pos)
                    FILTER (l.pos IS NOT NULL), []) AS lines
    FROM payment_sections AS s
    LEFT JOIN payment_lines AS l ON s.store = l.store AND s.dt = l.dt AND s.ws = l.ws
                                AND s.is_all = l.is_all AND s.emp IS NOT DISTINCT FROM l.emp
    GROUP BY ALL
), payment_parts AS (
    SELECT store, dt, ws, list({'pos': pos, 'label': label, 'lines': lines, 'total': total} ORDER BY pos) AS payment
    FROM sections
    GROUP BY ALL
), operators AS (
    SELECT store, dt, ws, emp,
           list({'pos': pos, 'label': label, 'count': count, 'amount': amount} ORDER BY pos) AS lines
    FROM action_lines
    GROUP BY ALL
), action_parts AS (
    SELECT store, dt, ws, list({'emp': emp, 'lines': lines} ORDER BY emp NULLS LAST) AS actions
    FROM operators
    GROUP BY ALL
)
SELECT drawer_summary.*,
       struct_pack(title, title1, title2, street, city, prov, postal, phone_area, phone_num, tax_number, homepage)
           AS header,
       coalesce(payment, []) AS payment, coalesce(actions, []) AS actions, print_by, print_at
FROM drawer_summary
JOIN attach_print_info USING (store, dt, ws)
LEFT JOIN store_header USING (store)
LEFT JOIN payment_parts USING (store, dt, ws)
LEFT JOIN action_parts USING (store, dt, ws)
