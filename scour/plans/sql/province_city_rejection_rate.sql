-- Mean city direct rejection rate per province over rows with at most three missing fields.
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
, rates AS (
    SELECT v[4] AS province, CAST(left(v[25], length(v[25]) - 1) AS DECIMAL(30, 12)) / 100 AS rate
    FROM rows WHERE missing <= 3 AND v[4] IS NOT NULL AND regexp_full_match(coalesce(v[25], ''), '[0-9]+(\.[0-9]+)?%')
)
SELECT province, CAST(sum(rate) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS avg_city_rejection_rate
FROM rates GROUP BY province
