-- uses: format_amounts, justify_lines
WITH laid_out AS (
    SELECT store, dt, ws, list(line_30 ORDER BY pos) AS line FROM justify_lines GROUP BY ALL
)
SELECT store, dt, ws, array_to_string(
    [concat('<center><b>', header.title), concat('<center>', header.street),
     concat('<center>', header.city, ', ', header.prov, ', ', header.postal),
     concat('<center>(', header.phone_area, ')', header.phone_num, ' HST#', header.tax_number),
     '<center>' || repeat('*', 38), coalesce(header.homepage, ''), '<center>' || repeat('*', 38),
     concat('<normal>WS# ', ws, repeat(' ', 17), first_emp),
     '-----Daily Cash Drawer Summary-------', '--------of Date: ' || date_text || '--------', '',
     'Printed on ' || print_at, concat('PRINTED BY: ', print_by), '========== PAYMENT SUMMARY ========']
    || flatten([['', ' ' || s.label]
                || flatten([[l.label || repeat(' ', 30 - length(l.label || l.amount)) || l.amount, '']
                            FOR l IN s.lines])
                || [repeat('-', 35), 'Total' || repeat(' ', 25 - length(s.total)) || s.total, '']
                FOR s IN payment])
    || ['', '=========== SALES SUMMARY =========', line[1], '', line[2], '', line[3], '',
        line[4], line[5], line[6], line[7], '', line[8], '', '', line[9], '', '']
    || flatten([[concat('Operator : ', actions[i].emp)] || ['  ' || l FOR l IN line[2 + 8 * i : 9 + 8 * i]] || ['']
                FOR i IN range(1, 1 + len(actions))])
    || ['', '', '<center>THANK YOU FOR SHOPPING AT', concat('<center>******** ', header.title, ' ********'), '<cut>'],
    E'\n') || E'\n' AS body
FROM format_amounts JOIN laid_out USING (store, dt, ws)
