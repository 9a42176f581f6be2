-- Hotel rows whose at-most-city-average flag disagrees with the rates.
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
, rated AS (
    SELECT file_name, byte_offset, v[1] AS seq, v[26] AS flag,
           CAST(left(v[23], length(v[23]) - 1) AS DECIMAL(30, 12)) / 100 AS h,
           CAST(left(v[25], length(v[25]) - 1) AS DECIMAL(30, 12)) / 100 AS c
    FROM rows WHERE regexp_full_match(coalesce(v[23], ''), '[0-9]+(\.[0-9]+)?%')
              AND regexp_full_match(coalesce(v[25], ''), '[0-9]+(\.[0-9]+)?%') AND v[26] IN ('0', '1')
)
SELECT file_name, byte_offset, seq, CAST(h AS DECIMAL(12, 6)) AS hotel_rate, CAST(c AS DECIMAL(12, 6)) AS city_rate,
       CAST(flag AS INTEGER) AS flag
FROM rated WHERE (flag = '1') <> (h <= c)
