-- uses: store_settings
SELECT store, name, value, seq, count(*) OVER (PARTITION BY store, name) AS versions
FROM (SELECT * REPLACE (if(name = 'STANDARD_TC1', 'COMP_HOMEPAGE', name) AS name) FROM store_settings)
QUALIFY seq = max(seq) OVER (PARTITION BY store, name)
