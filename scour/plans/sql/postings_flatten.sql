-- Flattened feed-A records with a company name.
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, line FROM posting_result_lines
), framed AS (
    SELECT file_name, byte_offset, line,
           CASE WHEN ends_with(s, ',') THEN left(s, length(s) - 1) ELSE s END AS rec
    FROM (SELECT *, rtrim(line, ' ' || chr(9) || chr(13)) AS s FROM lines)
), records AS (
    SELECT *, CASE WHEN json_valid(rec) THEN json_type(rec) = 'OBJECT' ELSE false END AS is_object
    FROM framed WHERE rec NOT IN ('', '[', ']')
), results AS (
    SELECT *, CASE WHEN is_object THEN
                  CASE WHEN json_type(rec, '$.result') = 'OBJECT' THEN json_extract(rec, '$.result')::VARCHAR END
              END AS res
    FROM records
), flat AS (
    SELECT is_object,
           coalesce(json_extract_string(res, '$."公司名称"'), '') AS company_name,
           coalesce(json_extract_string(res, '$."工作城市"'), '') AS city,
           coalesce(json_extract_string(res, '$."工作要求"'), '') AS requirements,
           coalesce(json_extract_string(res, '$."招聘人数"'), '') AS headcount,
           coalesce(json_extract_string(res, '$."工资情况"'), '') AS salary_range,
           coalesce(json_extract_string(res, '$.name'), '') AS title,
           coalesce(json_extract_string(res, '$.detail'), '') AS description
    FROM results
)
SELECT company_name, city, requirements, headcount, salary_range, title, description FROM flat WHERE is_object AND company_name <> ''
