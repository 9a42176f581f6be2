-- Postings, distinct cities and headcount per company.
{curated}
SELECT company_name, count(*)::BIGINT AS postings, count(DISTINCT city)::BIGINT AS city_count,
       coalesce(sum(CASE WHEN regexp_full_match(headcount, '[0-9]{1,18}') THEN CAST(headcount AS BIGINT) END), 0)::BIGINT AS headcount_total
FROM curated GROUP BY company_name
