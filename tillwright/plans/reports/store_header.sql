WITH latest AS (
    SELECT store, if(field_id = 'STANDARD_TC1', 'COMP_HOMEPAGE', field_id) AS name, field_value AS value
    FROM store_params
    QUALIFY seq = max(seq) OVER (PARTITION BY store, name)
)
SELECT store, max(value) FILTER (name = 'COMP_TITLE') AS title, title1, title2,
       max(value) FILTER (name = 'COMP_STREET') AS street,
       max(value) FILTER (name = 'COMP_CITY') AS city,
       max(value) FILTER (name = 'COMP_PROV') AS prov,
       max(value) FILTER (name = 'COMP_POS') AS postal,
       max(value) FILTER (name = 'COMP_PHONE_AREA') AS phone_area,
       max(value) FILTER (name = 'COMP_PHONE_NUM') AS phone_num,
       max(value) FILTER (name = 'GST NUMBER') AS tax_number,
       max(value) FILTER (name = 'COMP_HOMEPAGE') AS homepage
FROM latest FULL JOIN overrides USING (store)
GROUP BY ALL
