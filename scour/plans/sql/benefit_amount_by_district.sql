-- Records, total amount and records without amount per district.
WITH lines AS (
    SELECT DISTINCT file_name, byte_offset, line FROM benefit_roll_lines
), texts AS (
    SELECT CASE WHEN starts_with(line, chr(65279)) THEN substr(line, 2) ELSE line END AS t FROM lines
), split AS (
    SELECT string_split(t, ',') AS f FROM texts WHERE t <> ''
), roll AS (
    SELECT CASE WHEN regexp_full_match(f[1], '[0-9]{1,18}') THEN CAST(f[1] AS BIGINT) END AS record_id,
           nullif(f[2], '') AS district, nullif(f[3], '') AS street, nullif(f[4], '') AS community,
           nullif(f[5], '') AS household_head, nullif(f[6], '') AS member_name, nullif(f[7], '') AS masked_id,
           nullif(f[8], '') AS person_category, nullif(f[9], '') AS health_status,
           CASE WHEN regexp_full_match(f[10], '\d{4}/\d{1,2}/\d{1,2}') THEN try_strptime(f[10], '%Y/%m/%d')::DATE END AS record_date,
           CASE WHEN regexp_full_match(f[11], '[0-9]{1,18}') THEN CAST(f[11] AS BIGINT) END AS amount
    FROM split WHERE len(f) = 11
)
SELECT district, count(*)::BIGINT AS records, coalesce(sum(amount), 0)::BIGINT AS amount_total,
       count(*) FILTER (WHERE amount IS NULL)::BIGINT AS amount_missing
FROM roll GROUP BY district
