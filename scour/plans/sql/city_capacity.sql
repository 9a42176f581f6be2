-- Hotels and rooms per province and city.
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, loaded_at, line FROM hotel_export_lines WHERE line <> ''
), split AS (
    SELECT *, list_transform(regexp_extract_all(',' || line, ',("(?:[^"]|"")*"|[^,]*)', 1),
                             lambda t: CASE WHEN starts_with(t, '"') THEN replace(t[2:-2], '""', '"') ELSE t END) AS f
    FROM lines
), kinds AS (
    SELECT *, CASE WHEN f[1] = 'SEQ' THEN 'header' WHEN len(f) <> 26 THEN 'malformed' ELSE 'data' END AS kind
    FROM split
), rows AS (
    SELECT file_name, byte_offset, loaded_at,
           list_transform(f, lambda v: CASE WHEN v = 'NULL' THEN NULL ELSE v END) AS v,
           list_count(list_filter(f, lambda x: x = 'NULL')) AS missing
    FROM kinds WHERE kind = 'data'
)
, capacity AS (SELECT v[4] AS province, v[5] AS city, count(*)::BIGINT AS hotel_count, sum(CAST(v[9] AS BIGINT))::BIGINT AS room_total
    FROM rows WHERE v[4] IS NOT NULL AND v[5] IS NOT NULL AND regexp_full_match(v[9], '[0-9]{1,18}')
    GROUP BY 1, 2)
SELECT * FROM capacity ORDER BY province, city
