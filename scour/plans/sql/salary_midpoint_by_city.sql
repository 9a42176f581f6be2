-- Salary midpoint count, mean and range per city.
{curated}
, mids AS (SELECT city, CASE WHEN regexp_full_match(salary_range, '[0-9]{1,18}-[0-9]{1,18}') THEN (CAST(split_part(salary_range, '-', 1) AS BIGINT) + CAST(split_part(salary_range, '-', 2) AS BIGINT)) // 2 END AS m FROM curated)
SELECT city, count(*)::BIGINT AS postings, avg(m)::DOUBLE AS avg_midpoint, min(m) AS min_midpoint, max(m) AS max_midpoint
FROM mids WHERE m IS NOT NULL GROUP BY city
