-- Cleaned feed-B postings: framing, strict JSON objects, rules in order, tidy fields.
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, line FROM posting_dump_lines
), framed AS (
    SELECT file_name, byte_offset, line,
           CASE WHEN ends_with(s, ',') THEN left(s, length(s) - 1) ELSE s END AS rec
    FROM (SELECT *, rtrim(line, ' ' || chr(9) || chr(13)) AS s FROM lines)
), records AS (
    SELECT *, CASE WHEN json_valid(rec) THEN json_type(rec) = 'OBJECT' ELSE false END AS is_object
    FROM framed WHERE rec NOT IN ('', '[', ']')
), typed AS (
    SELECT *, CASE WHEN is_object THEN json_type(rec, '$.detail') END AS detail_type
    FROM records
), with_detail AS (
    SELECT *,
           CASE WHEN detail_type = 'OBJECT' THEN json_extract(rec, '$.detail')::VARCHAR
                WHEN detail_type = 'VARCHAR' THEN
                    CASE WHEN json_valid(json_extract_string(rec, '$.detail')) THEN
                        CASE WHEN json_type(json_extract_string(rec, '$.detail')) = 'OBJECT'
                             THEN json_extract_string(rec, '$.detail') END END
           END AS detail
    FROM typed
), fields AS (
    SELECT file_name, byte_offset, line, is_object,
           CASE WHEN is_object THEN json_extract_string(rec, '$.name') END AS title,
           json_extract_string(detail, '$."公司名称"') AS company_name,
           json_extract_string(detail, '$."工作城市"') AS city,
           json_extract_string(detail, '$."工作要求"') AS requirements,
           json_extract_string(detail, '$."招聘人数"') AS headcount,
           json_extract_string(detail, '$."薪资上限"') AS salary_max,
           json_extract_string(detail, '$."薪资下限"') AS salary_min,
           json_extract_string(detail, '$."工作技术"') AS skills,
           json_extract_string(detail, '$."发布时间"') AS posted_on,
           json_extract_string(detail, '$."招聘性别"') AS gender,
           json_extract_string(detail, '$."公司描述"') AS company_intro,
           json_extract_string(detail, '$."学历要求"') AS education
    FROM with_detail
), unbroken AS (
    SELECT file_name, byte_offset, line, is_object,
           regexp_replace(coalesce(title, ''), '[\r\n]', '', 'g') AS title,
           regexp_replace(coalesce(company_name, ''), '[\r\n]', '', 'g') AS company_name,
           regexp_replace(coalesce(city, ''), '[\r\n]', '', 'g') AS city,
           regexp_replace(coalesce(requirements, ''), '[\r\n]', '', 'g') AS requirements,
           regexp_replace(coalesce(headcount, ''), '[\r\n]', '', 'g') AS headcount,
           regexp_replace(coalesce(salary_max, ''), '[\r\n]', '', 'g') AS salary_max,
           regexp_replace(coalesce(salary_min, ''), '[\r\n]', '', 'g') AS salary_min,
           regexp_replace(coalesce(skills, ''), '[\r\n]', '', 'g') AS skills,
           regexp_replace(coalesce(posted_on, ''), '[\r\n]', '', 'g') AS posted_on,
           regexp_replace(coalesce(gender, ''), '[\r\n]', '', 'g') AS gender,
           regexp_replace(coalesce(company_intro, ''), '[\r\n]', '', 'g') AS company_intro,
           regexp_replace(coalesce(education, ''), '[\r\n]', '', 'g') AS education
    FROM fields
), ruled AS (
    SELECT *,
           CASE WHEN NOT is_object THEN 'malformed'
                WHEN list_has_any(['', 'null'], [title, company_name, city, requirements, headcount, salary_max,
                                                 salary_min, skills, posted_on, gender, company_intro, education])
                    THEN 'incomplete'
                WHEN contains(salary_max, '-') OR contains(salary_min, '-') THEN 'negative_salary'
           END AS rule
    FROM unbroken
), clean AS (
    SELECT regexp_replace(title, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS title,
           regexp_replace(company_name, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS company_name,
           regexp_replace(city, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS city,
           regexp_replace(requirements, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS requirements,
           regexp_replace(headcount, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS headcount,
           regexp_replace(salary_max, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary_max,
           regexp_replace(salary_min, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS salary_min,
           regexp_replace(replace(replace(skills, '【', ''), '】', ''), '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS skills,
           regexp_replace(posted_on, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS posted_on,
           regexp_replace(gender, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS gender,
           regexp_replace(company_intro, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS company_intro,
           regexp_replace(education, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') AS education
    FROM ruled WHERE rule IS NULL
)
SELECT * FROM clean
