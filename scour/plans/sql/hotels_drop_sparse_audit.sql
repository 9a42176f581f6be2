-- Hotel lines counted by the sparse-row job.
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
SELECT * FROM (
    SELECT 1 AS rule_order, 'header' AS rule, (SELECT count(*) FROM kinds WHERE kind = 'header')::BIGINT AS rows
    UNION ALL SELECT 2, 'data_lines', (SELECT count(*) FROM kinds WHERE kind <> 'header')
    UNION ALL SELECT 3, 'malformed', (SELECT count(*) FROM kinds WHERE kind = 'malformed')
    UNION ALL SELECT 4, 'sparse', (SELECT count(*) FROM rows WHERE missing > 3)
    UNION ALL SELECT 5, 'kept', (SELECT count(*) FROM rows WHERE missing <= 3)
) ORDER BY rule_order
