-- Latest loaded row per hotel.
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
SELECT v[1] AS seq, v[2] AS hotel_name, v[3] AS country, v[4] AS province, v[5] AS city, v[6] AS business_district, v[7] AS star_level, v[8] AS business_unit, v[9] AS room_count, v[10] AS picture_count, v[11] AS score, v[12] AS review_count, v[13] AS city_avg_stayed_nights, v[14] AS total_orders, v[15] AS total_nights, v[16] AS stayed_orders, v[17] AS stayed_nights, v[18] AS direct_orders, v[19] AS direct_nights, v[20] AS direct_stayed_orders, v[21] AS direct_stayed_nights, v[22] AS direct_rejections, v[23] AS direct_rejection_rate, v[24] AS city_direct_orders, v[25] AS city_direct_rejection_rate, v[26] AS rate_at_most_city_avg, loaded_at FROM rows WHERE v[1] IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY v[1] ORDER BY loaded_at DESC, file_name DESC, byte_offset DESC) = 1
