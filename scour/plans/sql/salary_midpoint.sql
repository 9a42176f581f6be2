-- Truncated salary midpoint of each curated posting.
{curated}
SELECT title, company_name, city, salary_range, CASE WHEN regexp_full_match(salary_range, '[0-9]{1,18}-[0-9]{1,18}') THEN (CAST(split_part(salary_range, '-', 1) AS BIGINT) + CAST(split_part(salary_range, '-', 2) AS BIGINT)) // 2 END AS salary_midpoint FROM curated
